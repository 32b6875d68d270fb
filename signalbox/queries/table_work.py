"""Common transformations on the passenger, travel pass and regional revenue tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.numbers import seeded_uniform
from signalbox.functions.text import fill_spaces
from signalbox.operators import quantiles, ranking, reshape
from signalbox.plans import passengers
from signalbox.sources.tables import read_repartitioned_table, read_table

REGIONS = ("coast", "east", "north", "south", "upland", "west")
FISCAL_NAMES = {
    "year": "fiscal_year",
    "quarter": "fiscal_quarter",
    "revenue": "amount",
    "currency": "unit",
}


def passengers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passenger rows with a null ``value`` and capitalise names."""
    return passengers.clean_register(read_table(spark, data_dir, "passengers"))


PASSENGERS_CLEAN_SQL = """
SELECT id, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(name, ' ')], ' ')
               AS name, value
FROM passengers WHERE value IS NOT NULL
"""


def age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, approximate quartiles and maximum of passenger age."""
    return passengers.age_quantiles(read_table(spark, data_dir, "passengers"))


def top_jobs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all but the five most frequent passenger occupations with "Other"."""
    passengers_df = read_table(spark, data_dir, "passengers").select(
        "id", "name", "job"
    )
    return ranking.keep_top_values(passengers_df, "job", 5)


TOP_JOBS_OTHER_SQL = """
SELECT id, name, if(job IN (
    SELECT job FROM passengers WHERE job IS NOT NULL
    GROUP BY job ORDER BY count(*) DESC, job LIMIT 5
), job, 'Other') AS job
FROM passengers
"""


def fill_spaces_rarest_char(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the spaces in each remark with its least frequent non-space character."""
    passengers_df = read_repartitioned_table(spark, data_dir, "passengers")
    return passengers_df.select(
        "id", "remark", fill_spaces(F.col("remark")).alias("filled")
    )


FILL_SPACES_RAREST_CHAR_SQL = """
SELECT id, remark, replace(remark, ' ', coalesce(list_min([
    {'n': length(remark) - length(replace(remark, c, '')), 'place': strpos(remark, c), 'c': c}
    FOR c IN list_distinct(regexp_extract_all(remark, '[^ ]'))
]).c, ' ')) AS filled
FROM passengers
"""


def pass_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode travel passes into daily rows with a seeded random value and a unique row ID."""
    return passengers.explode_pass_days(read_table(spark, data_dir, "pass_periods"))


def random_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sequential ID per log row, each with a seeded random value and its decile."""
    ids = spark.range(read_table(spark, data_dir, "app_logs").count())
    random_values = ids.withColumn("rnd", seeded_uniform(42, "id"))
    bucketed = quantiles.with_quantile_bucket(random_values, "rnd", 10)
    return bucketed.select("id", "rnd", F.col("bucket").cast("double").alias("rnd_new"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ``region_revenue`` columns using the ``FISCAL_NAMES`` mapping."""
    return reshape.rename_columns(
        read_table(spark, data_dir, "region_revenue"), FISCAL_NAMES
    )


RENAME_COLUMNS_SQL = """
SELECT year AS fiscal_year, quarter AS fiscal_quarter, region, revenue AS amount
FROM region_revenue
"""


def revenue_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarterly revenue into one column per region in ``REGIONS``."""
    region_revenue = read_table(spark, data_dir, "region_revenue")
    return reshape.pivot_sums(
        region_revenue, ["year", "quarter"], "region", "revenue", REGIONS
    )


REVENUE_REGION_PIVOT_SQL = f"""
PIVOT region_revenue ON region IN {REGIONS} USING sum(revenue)::BIGINT GROUP BY year, quarter
"""


def revenue_discovered_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarterly revenue into one column per region found in the data, in sorted order."""
    region_revenue = read_table(spark, data_dir, "region_revenue")
    return reshape.pivot_sums(region_revenue, ["year", "quarter"], "region", "revenue")
