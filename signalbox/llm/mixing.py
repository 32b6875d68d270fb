"""Resample the sources of a corpus to target weights, using only built-in functions.

A word budget is allocated across the sources by capped water-filling. Each source is then repeated
for a whole number of epochs, and a seeded sample of its documents fills the fractional epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.prefix_sums import block_bits, with_prefix_sum
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets each document's repeat count; created by ``plan_mix``.

    ``sources`` has one row per source, with its ``source_size`` and ``target`` in words, its
    ``whole_epochs``, and ``last_draw``, the largest sampling hash that gets one extra repeat.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, repeats`` per input row."""
        return self._with_repeats(self.sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("repeats")).alias("taken"),
            "origin.source",
            "repeats",
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one row per repeat and a 0-based ``epoch`` column.

        An existing ``epoch`` column is overwritten.
        """
        packed = self.docs.select(
            F.struct("*").alias("row"), _source_join_key(), _sampling_hash(self.seed)
        )
        epochs = F.sequence(F.lit(0), F.col("repeats") - 1)
        return (
            self._with_repeats(packed)
            .filter(F.col("repeats") > 0)
            .select("row", F.explode(epochs).alias("epoch"))
            .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
            .select("row.*")
        )

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        extra_repeat = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
        joined = skew_join(df, self.sources, ["origin"], "left")
        return joined.withColumn("repeats", F.col("whole_epochs") + extra_repeat)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id, text, source``) using ``weights`` (``source, weight``).

    The budget is ``share`` times the total word count. Each source's target is capped at
    ``max_epochs`` times its size; if the caps sum to less than the budget, every weighted source
    gets its cap. A source's sampled word count is within half a document of its target, and reruns
    select the same rows.

    Null text counts as zero words. A null source is treated as a separate source. Sources with no
    positive weight or no words are excluded; multiple weights for a source are summed. Rows with
    the same id and text are all counted and are sampled together, as one document.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = materialise_to_parquet(
        docs.select(
            "doc_id", _source_join_key(), size.alias("size"), _sampling_hash(seed)
        ),
        "sizes",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialise_to_parquet(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .join(
            weights.groupBy(_source_join_key()).agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
        .withColumns(
            {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
        ),
        "sources",
    )
    n_words, n_docs = (
        total or 0 for total in sources.groupBy().sum("source_size", "n_docs").first()
    )
    target = F.least(
        "cap", F.col("weight") * _compute_words_per_weight(sources, share * n_words)
    )
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    targets = sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        whole_epochs.alias("whole_epochs"),
    )
    source_plan = targets.join(
        _compute_sampling_cutoffs(sizes, targets, n_docs), "origin", "left"
    )
    return MixPlan(docs, sizes, materialise_to_parquet(source_plan, "mix"), seed)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight to the sources below their caps.

    Each iteration caps the sources that would exceed their cap at the current rate and reallocates
    the remaining budget to the others. The rate never decreases, and is feasible once an iteration
    caps no additional source.
    """
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("cap") < F.col("weight") * rate
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return rate
        rate = max(rate, (budget - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, n_docs: int
) -> DataFrame:
    """Return the sampling hash cutoff that best approximates each source's fractional epoch."""
    sizes_by_hash = sizes.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    block = F.shiftright("draw", 64 - block_bits(n_docs))
    cumulative_sizes = with_prefix_sum(
        sizes_by_hash, F.col("size"), ["origin"], block, ["draw"]
    )
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    return (
        skew_join(cumulative_sizes, targets, ["origin"])
        .filter(F.col("before") + F.col("size") / 2 < remaining_words)
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
