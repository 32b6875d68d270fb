"""Reports on the passenger register, travel passes, fares and refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.numbers import seeded_uniform
from signalbox.functions.times import parse_iso_date
from signalbox.operators.calendar import explode_date_range
from signalbox.operators.quantiles import approximate_quantiles, exact_quantiles
from signalbox.plans.refunds import REFUND_TOTAL
from signalbox.sources.workspace import checkpoint_rows

NO_AGE_BAND = -1


def clean_register(
    passengers: DataFrame, columns: Sequence[str] = ("id", "name", "value")
) -> DataFrame:
    """Drop rows with null loyalty points, capitalise names and select ``columns`` in order."""
    with_points = passengers.filter(F.col("value").isNotNull())
    return with_points.withColumn("name", F.initcap("name")).select(*columns)


def age_quantiles(
    passengers: DataFrame, percentiles: Sequence[int] = (0, 25, 50, 75, 100)
) -> DataFrame:
    """Return one row per percentile with its approximate age, or no rows if all ages are null."""
    ages = approximate_quantiles(
        "age", [percentile / 100 for percentile in percentiles]
    )
    rows = F.inline(F.arrays_zip(F.lit(list(percentiles)), "ages")).alias(
        "percent", "age"
    )
    summary = passengers.agg(ages.alias("ages"), F.count("age").alias("n_values"))
    return summary.filter(F.col("n_values") > 0).select(rows, "n_values")


def explode_pass_days(passes: DataFrame, seed: int = 42) -> DataFrame:
    """Explode each pass into one row per valid day, with a random ``rnd`` and a unique ``art_id``.

    Reversed date ranges are accepted. An unparseable start or end date produces no rows.
    """
    bounds = (parse_iso_date(F.col(name)) for name in ("start_date", "end_date"))
    return passes.select("pass_id", explode_date_range(*bounds)).withColumns(
        {
            "rnd": seeded_uniform(seed, "pass_id", "day"),
            "art_id": F.monotonically_increasing_id(),
        }
    )


def monthly_churn(bookings: DataFrame) -> DataFrame:
    """Count active, retained, newly active and churned passengers for each month with bookings."""
    month = F.trunc("booking_date", "month").alias("month")
    active_users = bookings.select("user_id", month).dropna().distinct()
    previous_month = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    monthly_counts = (
        active_users.withColumn(
            "stayed", F.add_months(previous_month, 1) == F.col("month")
        )
        .groupBy("month")
        .agg(F.count("*").alias("n_active"), F.count_if("stayed").alias("n_stayed"))
    )
    is_current_month = F.col("ahead") == 0
    return (
        monthly_counts.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", "ahead").alias("month"))
        .agg(
            F.max(F.when(is_current_month, F.col("n_active"))).alias("n_active"),
            F.max(F.when(is_current_month, F.col("n_stayed"))).alias("n_stayed"),
            F.max(F.when(is_current_month, 0).otherwise(F.col("n_active"))).alias(
                "n_before"
            ),
        )
        .filter(F.col("n_active").isNotNull())
        .withColumn("n_came", F.col("n_active") - F.col("n_stayed"))
        .withColumn("n_left", F.col("n_before") - F.col("n_stayed"))
        .drop("n_before")
    )


def refund_statements(report: DataFrame, passengers: DataFrame) -> DataFrame:
    """Aggregate trips, fares and refunds per passenger and month of the report's ``trip_date``."""
    registered = passengers.select(
        F.col("id").alias("user_id"), F.lit(True).alias("is_registered")
    )
    return (
        report.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.trunc("trip_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_trips"),
            F.sum("price").alias("paid"),
            F.sum(REFUND_TOTAL).alias("refunded"),
        )
        .join(registered.distinct(), "user_id", "left")
        .fillna(False, ["is_registered"])
    )


def refunds_by_age_quartile(report: DataFrame, passengers: DataFrame) -> DataFrame:
    """Aggregate fares and refunds by exact age quartile (0 to 3) of the passenger register.

    Unknown ages map to ``NO_AGE_BAND``. Duplicate registrations resolve to the maximum age.
    """
    ages = checkpoint_rows(
        passengers.dropna(subset=["id", "age"])
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.max("age").alias("age"))
    )
    boundaries = exact_quantiles(ages, "age", [0.25, 0.5, 0.75])
    quartile = sum(
        ((F.col("age") >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    age_band = F.when(F.col("age").isNull(), NO_AGE_BAND).otherwise(quartile)
    return (
        report.groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("price").alias("paid"),
            F.sum(REFUND_TOTAL).alias("refunded"),
        )
        .join(ages, "user_id", "left")
        .groupBy(age_band.alias("age_band"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("user_id").alias("n_passengers"),
            F.sum("paid").alias("paid"),
            F.sum("refunded").alias("refunded"),
        )
    )
