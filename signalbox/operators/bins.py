"""Deduplicate event bursts by keeping the first event in each time bin, anchored per key.

Bins start at each key's earliest event, so they are neither clock-aligned (``window``) nor
gap-based (``session_window``). Events with a null timestamp form one extra bin.

Events are pre-aggregated into *ticks*: one row per key and whole second. Each task therefore
shuffles a single row per key and second, regardless of event volume or duplicate deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import MICROS_PER_SECOND

# Of the keys with more than HOT_KEY_TICKS ticks, the largest MAX_HOT_KEYS are partitioned by bin.
HOT_KEY_TICKS = 1_000
MAX_HOT_KEYS = 2_000

_WEIGHT_BITS = 31
_MAX_WEIGHT = (1 << _WEIGHT_BITS) - 1
_PACKED_EVENT_BITS = MICROS_PER_SECOND.bit_length() + _WEIGHT_BITS


def first_per_anchored_bin(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    bin_seconds: int,
    include_counts: bool = False,
    hot_key_ticks: int = HOT_KEY_TICKS,
) -> DataFrame:
    """Return one row per key and bin with ``bin_no`` and the earliest event's time and weight.

    Weights must be non-negative 32-bit integers. Timestamp ties are broken by the highest weight.
    ``include_counts`` adds the bin's ``n_events``.

    Anchors for regular keys are computed with a window function, which costs one shuffle. Anchors
    for hot keys are aggregated and broadcast instead, so their ticks are shuffled by bin and
    distributed across all tasks. The events are scanned once.
    """
    ticks = to_ticks(events, keys, time_col, weight_col, include_counts)
    hot_bin = floor_div(F.col("second") - F.col("hot_anchor"), bin_seconds)
    window_anchor = F.min("second").over(Window.partitionBy(*keys, "hot_bin"))
    anchored = (
        ticks.join(
            F.broadcast(_hot_key_anchors(ticks, keys, hot_key_ticks)),
            list(keys),
            "left",
        )
        .withColumn("hot_bin", hot_bin)
        .withColumn("anchor", F.coalesce("hot_anchor", window_anchor))
    )
    return first_per_bin(
        anchored, [*keys, "hot_bin"], time_col, weight_col, bin_seconds
    ).drop("hot_bin")


def to_ticks(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    include_counts: bool = False,
) -> DataFrame:
    """Aggregate to one row per key and ``second``, with ``first`` and optionally ``n_events``.

    ``first`` bit-packs an event's microsecond and weight into one integer whose minimum is the
    earliest event, with ties broken by the highest weight. A struct would give the same ordering
    but force a sort-based aggregation.
    """
    microsecond = F.coalesce(
        F.pmod(F.unix_micros(time_col), F.lit(MICROS_PER_SECOND)), F.lit(0)
    )
    packed = F.shiftleft(microsecond, _WEIGHT_BITS) + (_MAX_WEIGHT - F.col(weight_col))
    ticks = events.groupBy(*keys, F.unix_seconds(time_col).alias("second")).agg(
        F.min(packed).alias("first"), F.count("*").alias("n_events")
    )
    return ticks if include_counts else ticks.drop("n_events")


def first_per_bin(
    ticks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    bin_seconds: int,
) -> DataFrame:
    """Aggregate ticks to one row per key and bin. Each tick must have its key's ``anchor`` second.

    The same second may appear more than once, e.g. when ticks from several loads are combined.
    """
    if bin_seconds < 1:
        raise ValueError("a bin must last at least one second")
    elapsed = F.col("second") - F.col("anchor")
    second_in_bin = F.coalesce(elapsed % bin_seconds, F.lit(0))
    if bin_seconds << _PACKED_EVENT_BITS < 1 << 63:
        sort_key = F.shiftleft(second_in_bin, _PACKED_EVENT_BITS) + F.col("first")
    else:
        sort_key = F.struct(second_in_bin, "first")
    count_cols = _count_columns(ticks)
    bins = ticks.groupBy(*keys, floor_div(elapsed, bin_seconds).alias("bin_no")).agg(
        F.min("second").alias("second"),
        F.min_by("first", sort_key).alias("first"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return bins.select(
        *keys,
        "bin_no",
        _unpack_first_time().alias(time_col),
        (_MAX_WEIGHT - F.col("first").bitwiseAND(_MAX_WEIGHT))
        .cast("int")
        .alias(weight_col),
        *count_cols,
    )


def _hot_key_anchors(
    ticks: DataFrame, keys: Sequence[str], hot_key_ticks: int
) -> DataFrame:
    """Compute ``hot_anchor`` for up to ``MAX_HOT_KEYS`` hot keys.

    This deliberately references every column of ``ticks``. Spark reuses the shuffle exchange for
    the binning only if both branches need the same columns; otherwise it recomputes the events.
    """
    size_cols = ["n_ticks", *_count_columns(ticks)]
    return (
        ticks.groupBy(*keys)
        .agg(
            F.unix_seconds(F.min(_unpack_first_time())).alias("hot_anchor"),
            F.count("*").alias("n_ticks"),
            *(F.sum(name).alias(name) for name in _count_columns(ticks)),
        )
        .filter(F.col("n_ticks") > hot_key_ticks)
        .orderBy(*map(F.desc, size_cols), *keys)
        .limit(MAX_HOT_KEYS)
        .drop(*size_cols)
    )


def _count_columns(ticks: DataFrame) -> list[str]:
    return [name for name in ticks.columns if name == "n_events"]


def _unpack_first_time() -> Column:
    microsecond = F.shiftright("first", _WEIGHT_BITS)
    return F.timestamp_micros(F.col("second") * MICROS_PER_SECOND + microsecond)
