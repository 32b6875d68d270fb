"""Per-station least-squares regression of refund on price, without materialising refund lines.

Each refund is ``flat + price * rate``, where the price comes from the booking and the rate from
the trip. A *cell* groups the lines with the same slot, entitlement and flat refund, so it is a
cross product of prices and rates. The two are therefore independent within a cell, and their joint
moments can be derived from the moments of each side.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.operators.joins import skew_join
from signalbox.plans.refunds import (
    SLOT,
    STANDARD_POLICY,
    RefundPolicy,
    booking_terms,
    trip_terms,
)
from signalbox.sources.workspace import materialise_to_parquet


def fit_station_regressions(
    trips: DataFrame,
    bookings: DataFrame,
    min_lines: int = 30,
    policy: RefundPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Fit a regression per station and return its ``n_lines, slope, intercept, rmse, r2``.

    A station needs at least ``min_lines`` refund lines and two distinct prices. Means, slopes and
    errors are computed in three passes over the cells to avoid catastrophic cancellation.
    """
    cells = materialise_to_parquet(
        _aggregate_slot_moments(trips, bookings, policy), "refund-cells"
    )
    price = F.col("price")
    rate = F.col("rate")
    slope = F.col("slope")
    price_dev = price.mean - F.col("mean_price")
    refund_dev = F.col("refund") - F.col("mean_refund")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value) / F.sum("n")

    def mean_squared_error(beta: Column | int) -> Column:
        within_var = (
            price.var * (rate.mean - beta) ** 2 + (price.var + price.mean**2) * rate.var
        )
        return weighted_mean(within_var + (refund_dev - beta * price_dev) ** 2)

    def add_aggregates(station_stats: DataFrame, *aggregates: Column) -> DataFrame:
        joined = skew_join(cells, station_stats, ["station"])
        return joined.groupBy(station_stats.columns).agg(*aggregates)

    means = cells.groupBy("station").agg(
        F.sum("n").alias("n_lines"),
        weighted_mean(price.mean).alias("mean_price"),
        weighted_mean(F.col("refund")).alias("mean_refund"),
        (F.min(price.low) < F.max(price.high)).alias("prices_vary"),
        (F.min("low_refund") < F.max("high_refund")).alias("refunds_vary"),
    )
    covariance = weighted_mean(price.var * rate.mean + price_dev * refund_dev)
    slopes = add_aggregates(
        means.filter(F.col("prices_vary") & (F.col("n_lines") >= min_lines)),
        F.try_divide(covariance, weighted_mean(price.var + price_dev**2)).alias(
            "slope"
        ),
    )
    fits = add_aggregates(
        slopes,
        mean_squared_error(slope).alias("error"),
        mean_squared_error(0).alias("var"),
    )
    return fits.select(
        "station",
        "n_lines",
        "slope",
        (F.col("mean_refund") - slope * F.col("mean_price")).alias("intercept"),
        F.sqrt("error").alias("rmse"),
        F.when(F.col("refunds_vary"), 1 - F.try_divide("error", "var")).alias("r2"),
    )


def _aggregate_slot_moments(
    trips: DataFrame, bookings: DataFrame, policy: RefundPolicy
) -> DataFrame:
    """Return up to four cells per slot, with line count, price/rate moments and refund stats."""
    priced = booking_terms(bookings, policy).filter(F.col("price").isNotNull())
    prices = priced.groupBy(*SLOT, "n_entitled").agg(
        _moments(F.col("price")).alias("price")
    )
    rates = (
        trip_terms(trips, policy)
        .groupBy(*SLOT, "flat_refund")
        .agg(_moments(F.col("percent") / 100 + F.col("n_full")).alias("rate"))
    )
    price = F.col("price")
    rate = F.col("rate")
    flat = F.col("n_entitled") * F.col("flat_refund")
    extremes = [
        flat + price[a] * rate[b] for a, b in product(("low", "high"), repeat=2)
    ]
    return prices.join(rates, SLOT).select(
        "station",
        "price",
        "rate",
        (price.n * rate.n).alias("n"),
        (flat + price.mean * rate.mean).alias("refund"),
        F.least(*extremes).alias("low_refund"),
        F.greatest(*extremes).alias("high_refund"),
    )


def _moments(value: Column) -> Column:
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "var": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return F.struct(
        *(agg_func(value).alias(name) for name, agg_func in agg_funcs.items())
    )
