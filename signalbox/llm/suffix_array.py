"""A distributed suffix array with longest common prefixes (LCP), using only built-in functions.

Suffixes are sorted by prefix doubling with discarding (Dementiev et al., 2008): each pass doubles
the length of the sorted prefixes, and processes only the suffixes that are still tied. A rank is the
number of suffixes known to be smaller, so it stays valid while later passes split other ties.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from signalbox.llm.prefix_sums import block_bits, with_prefix_sum
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

# A tie group of up to this many suffixes is sorted in one task, which needs only one shuffle.
MAX_TIE_ROWS = 2_000


def build_suffix_array(
    symbols: DataFrame,
    symbol_cols: Sequence[str],
    carried: Sequence[str] = (),
    max_tie_rows: int = MAX_TIE_ROWS,
) -> DataFrame:
    """Return ``pos, rank, lcp`` and ``carried`` columns for suffixes whose first symbol repeats.

    ``symbols`` is a materialised table of sequences, with one row per symbol. ``seq`` identifies
    the sequence. ``pos`` is consecutive within a sequence and skips at least one value between
    sequences. ``symbol_cols`` define the symbol and its sort order; the first is a 64-bit hash.

    A unique symbol cannot be part of a repeat, so it terminates a suffix just as the end of the
    sequence does. ``rank`` is the zero-based index in the suffix array; equal suffixes are ordered
    by ``pos``. ``lcp`` is the length of the prefix shared with the previous suffix in the array.
    """
    bits = block_bits(symbols.count())
    initial_ranks, max_tie_size = _materialise_suffixes(
        _rank_by_first_symbol(symbols, symbol_cols, bits)
    )
    suffixes = initial_ranks.selectExpr("*", "0 AS shared", "bigint(NULL) AS ahead")
    resolved_by_pass = []
    while max_tie_size > 1 or not resolved_by_pass:
        prefix_length = 2 ** len(resolved_by_pass)
        tied = _with_lookahead_rank(suffixes, prefix_length)
        refined = _split_small_ties(tied.filter(F.col("tie_size") <= max_tie_rows))
        if max_tie_size > max_tie_rows:
            refined_large = _split_large_ties(
                tied.filter(F.col("tie_size") > max_tie_rows), bits
            )
            refined = refined.unionByName(refined_large)
        suffixes, max_tie_size = _materialise_suffixes(
            refined.selectExpr(
                "seq",
                "pos",
                "rank + before AS rank",
                f"if(before > 0, {prefix_length}, shared) AS shared",
                "ahead",
                "count AS tie_size",
            )
        )
        resolved_by_pass.append(
            suffixes.filter("tie_size = 1").select("seq", "pos", "rank", "shared")
        )
    suffix_array = _with_lcp(reduce(DataFrame.union, resolved_by_pass), initial_ranks)
    return (
        suffix_array.join(initial_ranks.select("pos", *carried), "pos")
        if carried
        else suffix_array
    )


def _materialise_suffixes(suffixes: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the suffixes and return them with the size of the largest tie group."""
    observation = Observation()
    materialised = materialise_to_parquet(
        suffixes.observe(observation, F.max("tie_size").alias("largest")), "ranks"
    )
    return materialised, observation.get["largest"] or 0


def _rank_by_first_symbol(
    symbols: DataFrame, symbol_cols: Sequence[str], bits: int
) -> DataFrame:
    repeated = materialise_to_parquet(
        symbols.groupBy(*symbol_cols).count().filter("count > 1"), "repeated"
    )
    block = F.shiftright(symbol_cols[0], 64 - bits)
    ranks = with_prefix_sum(repeated, F.col("count"), [], block, symbol_cols)
    ranked = skew_join(symbols, ranks, symbol_cols)
    return ranked.drop(*symbol_cols).withColumnsRenamed(
        {"before": "rank", "count": "tie_size"}
    )


def _with_lookahead_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Return the suffixes that are still tied, with the rank at ``pos + prefix_length`` as ``ahead``.

    The suffix at that position was either ranked in the previous pass or resolved earlier, in which
    case the suffix halfway to it looked up its rank in the previous pass. Both emit a candidate
    rank. Ranks never decrease, so the maximum is current. A suffix with no more symbols gets a
    sentinel that is below all ranks and increases with ``pos``.
    """
    candidates_expr = f"stack(3, pos, NULL, pos - {prefix_length}, rank, pos - {prefix_length // 2}, ahead) AS (target, note)"
    state_cols = ("seq", "rank", "shared", "tie_size")
    return (
        suffixes.selectExpr("pos", *state_cols, candidates_expr)
        .filter("if(target = pos, tie_size > 1, note >= 0)")
        .groupBy("target")
        .agg(
            *(
                F.expr(f"max(if(target = pos, {name}, NULL)) AS {name}")
                for name in state_cols
            ),
            F.max("note").alias("note"),
        )
        .filter("rank IS NOT NULL")
        .selectExpr(
            "target AS pos",
            *state_cols,
            f"coalesce(note, target - {2**63 - 1}) AS ahead",
        )
    )


def _split_small_ties(suffixes: DataFrame) -> DataFrame:
    """Count rows in the tie group with a lower (``before``) or equal (``count``) lookahead rank."""
    tie_window = Window.partitionBy("rank").orderBy("ahead")
    return suffixes.withColumns(
        {
            "before": F.rank().over(tie_window) - 1,
            "count": F.count("*").over(tie_window) - F.rank().over(tie_window) + 1,
        }
    )


def _split_large_ties(suffixes: DataFrame, bits: int) -> DataFrame:
    """Like ``_split_small_ties``, but aggregate and join to spread a tie group across tasks."""
    groups = suffixes.groupBy("rank", "ahead").count()
    block = F.shiftright("ahead", bits)
    groups = with_prefix_sum(groups, F.col("count"), ["rank"], block, ["ahead"])
    return skew_join(suffixes, groups, ["rank", "ahead"])


def _with_lcp(suffixes: DataFrame, initial_ranks: DataFrame) -> DataFrame:
    """Compute ``lcp`` from ``shared``, the prefix length at which the rank last changed.

    A non-zero LCP lies in ``[shared, 2 * shared)``. If two adjacent suffixes are still adjacent
    after both advance by one position, both pairs mismatch at the same symbol. Only the last pair
    of such a chain is compared symbol by symbol, which bounds the work by O(n log n)
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    is_exact = F.col("shared") <= 1
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"), F.col("pos").alias("other")
    )
    reverse_window = Window.partitionBy("seq").orderBy(F.desc("pos"))
    is_consecutive = [
        F.lag(name).over(reverse_window).eqNullSafe(F.col(name) + 1)
        for name in ("pos", "other")
    ]
    pairs = suffixes.filter(~is_exact).join(predecessors, "rank")
    pairs = materialise_to_parquet(
        pairs.withColumn("is_last", ~(is_consecutive[0] & is_consecutive[1])),
        "neighbours",
    )
    mismatch_pos = F.last("stop", ignorenulls=True).over(reverse_window)
    return (
        pairs.join(
            _find_first_mismatches(pairs.filter("is_last"), initial_ranks),
            "pos",
            "left",
        )
        .select("pos", "rank", (mismatch_pos - F.col("pos")).cast("int").alias("lcp"))
        .union(suffixes.filter(is_exact).select("pos", "rank", "shared"))
    )


def _find_first_mismatches(pairs: DataFrame, initial_ranks: DataFrame) -> DataFrame:
    """For each ``pos``, find the position ``stop`` where its suffix first differs from ``other``."""
    symbol_ids = initial_ranks.select("pos", "rank")
    offset = F.explode(F.sequence("shared", F.col("shared") * 2 - 1)).alias("offset")
    return (
        pairs.select("pos", "other", offset)
        .selectExpr("pos", "pos + offset AS here", "other + offset AS there")
        .join(symbol_ids.toDF("here", "id_here"), "here", "left")
        .join(symbol_ids.toDF("there", "id_there"), "there", "left")
        .filter("(id_here = id_there) IS NOT TRUE")
        .groupBy("pos")
        .agg(F.min("here").alias("stop"))
    )
