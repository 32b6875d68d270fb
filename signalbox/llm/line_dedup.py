"""Remove duplicate runs of lines, keeping the first occurrence, using only built-in functions.

Each document is a sequence of line ids. In the corpus-wide suffix array, all occurrences of a run
are adjacent and form an interval whose longest common prefix (LCP) is their longest shared
extension of the run. The earliest occurrence is kept and the rest are removed. Text is shuffled
only once, for the join with the deletions; all other stages use a few numeric columns per line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.evaluation import with_value
from signalbox.llm.prefix_sums import block_bits, with_prefix_sum
from signalbox.llm.suffix_array import build_suffix_array
from signalbox.llm.tables import document_key, pack_rows
from signalbox.operators.joins import skew_join
from signalbox.sources.workspace import materialise_to_parquet

MIN_LINES = 1
MIN_CHARS = 50
MIN_DOCS = 10

# A one-word line, such as "Yes.", may appear in up to this fraction of documents by chance.
# Each additional word makes a chance match rarer by at least the factor below.
_CHANCE_MATCH_RATE = 0.01
_RARITY_FACTOR_PER_WORD = 10
_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"

# A line id is a 96-bit hash: the collision probability across a trillion lines is 1 in 100,000.
_LINE_ID = ("line_hash", "line_crc")


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Remove runs of lines from ``docs`` (``doc_id, text``) that also start at an earlier position.

    A run qualifies if it has at least ``min_lines`` lines and ``min_chars`` characters, counting
    one line break per line. A run with fewer characters qualifies if its document frequency is too
    high to be chance: at least ``min_docs``, and 1 in 100 documents for a one-word run, 1 in 1,000
    for two words, and so on. A short footer is therefore removed, while a blank line or a closing
    brace is removed only as part of a longer duplicate.

    Lines are split on ``\\n`` and must match exactly. Earlier means a smaller ``doc_id`` (nulls
    last), or a smaller line number in the same document. The first occurrence of every line is
    always kept.

    Every row is returned, with ``removed_lines`` and ``removed_runs`` (see ``find_repeated_runs``),
    which overwrite input columns of the same name. Null text stays null, and text with all lines
    removed becomes empty. Rows with the same id and text are treated as one document and get the
    same result; different texts with the same id are ordered by hash.
    """
    run = F.struct("first_line", "n_lines", "origin_doc_id", "origin_line")
    deletions = (
        _find_duplicate_runs(docs, min_lines, min_chars, min_docs)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(run)).alias("runs"),
            F.sum("new_lines").alias("n_removed"),
        )
    )
    text, runs = F.col("row.text"), F.col("runs")
    row = (
        F.col("row")
        .withField(
            "text", F.when(runs.isNull(), text).otherwise(_remove_runs(text, runs))
        )
        .withField("removed_lines", F.coalesce("n_removed", F.lit(0)))
        .withField("removed_runs", F.coalesce(runs, F.array()))
    )
    joined = skew_join(
        pack_rows(docs), materialise_to_parquet(deletions, "deletions"), ["key"], "left"
    )
    return joined.select(row.alias("row")).select("row.*")


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Return the non-nested runs that ``dedup_lines`` removes, with each run's first occurrence.

    The columns are ``doc_id, first_line, n_lines, origin_doc_id, origin_line``; lines are 0-based.
    """
    return _find_duplicate_runs(docs, min_lines, min_chars, min_docs).select(
        "key.doc_id", "first_line", "n_lines", "origin_doc_id", "origin_line"
    )


def _find_duplicate_runs(
    docs: DataFrame, min_lines: int, min_chars: int, min_docs: int
) -> DataFrame:
    if min(min_lines, min_chars, min_docs) < 1:
        raise ValueError("min_lines, min_chars and min_docs must be at least 1")
    lines = materialise_to_parquet(_index_lines(docs, min_chars), "lines")
    suffixes = build_suffix_array(
        lines, _LINE_ID, carried=["key", "seq", "chars", "words"]
    )
    prefixes = materialise_to_parquet(
        _find_minimal_prefixes(suffixes, min_lines, min_chars), "prefixes"
    )
    occurrences = materialise_to_parquet(_with_lcp_intervals(prefixes), "intervals")
    intervals = occurrences.groupBy("depth", "interval").agg(
        F.min(F.when(F.col("lcp") >= F.col("depth"), F.col("lcp"))).alias("n_lines"),
        F.min("pos").alias("origin"),
        F.min_by("key.doc_id", "pos").alias("origin_doc_id"),
        F.min_by("first_line", "pos").alias("origin_line"),
        F.max("short_words").alias("short_words"),
        F.count_distinct(F.when(F.isnotnull("short_words"), F.col("key"))).alias(
            "holders"
        ),
    )
    n_docs = lines.filter("pos = seq").count()
    chance_matches = (
        n_docs
        * _CHANCE_MATCH_RATE
        / F.pow(F.lit(_RARITY_FACTOR_PER_WORD), F.col("short_words") - 1)
    )
    is_frequent = F.col("holders") >= F.greatest(chance_matches, F.lit(min_docs))
    qualifying = intervals.filter(F.isnull("short_words") | is_frequent)
    matches = skew_join(
        occurrences, qualifying.drop("short_words", "holders"), ["depth", "interval"]
    )
    return _drop_nested_runs(matches.filter("pos > origin"))


def _index_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each line's id, length and word count (if short), with ``pos`` in corpus order."""

    def build_line_struct(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("line_hash"),
            F.crc32(line).alias("line_crc"),
            (F.length(line) + 1).alias("chars"),
            F.when(
                F.length(line) < min_chars, F.regexp_count(line, F.lit(_WORD))
            ).alias("words"),
        )

    lines_with_sentinel = F.concat("lines", F.array(F.lit(None)))
    return (
        docs.filter(F.col("text").isNotNull())
        .select(
            document_key(),
            F.transform(F.split("text", "\n"), build_line_struct).alias("lines"),
        )
        .dropDuplicates(["key"])
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key", F.posexplode(lines_with_sentinel).alias("line_no", "line"))
        .withColumn("pos", F.monotonically_increasing_id())
        .filter(F.col("line").isNotNull())
        .select("key", "pos", (F.col("pos") - F.col("line_no")).alias("seq"), "line.*")
    )


def _find_minimal_prefixes(
    suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return one row per suffix and ``depth`` at which its prefix is a minimal qualifying run.

    A minimal run would be too short without its first line, or without its last. There are at most
    two per line on average, and they cover every run that qualifies by length. Shorter prefixes
    that contain words may qualify by document frequency, so they are also returned, with their word
    count in ``short_words``.
    """
    doc_window = Window.partitionBy("seq").orderBy("pos")
    lookahead_window = (
        Window.partitionBy("seq").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    is_too_short = F.sum("chars").over(lookahead_window) < min_chars
    min_depth = F.greatest(
        F.count("*").over(lookahead_window) + is_too_short.cast("int"), F.lit(min_lines)
    )
    depths = F.sequence(
        F.lit(min_lines), F.greatest("needed", F.lead("needed").over(doc_window))
    )
    n_words = F.aggregate(
        F.slice("words", 1, F.col("depth")), F.lit(0), lambda acc, x: acc + x
    )
    short_words = F.when(F.col("depth") < F.col("needed"), n_words).alias("short_words")
    return (
        suffixes.withColumn("offset", F.sum("chars").over(doc_window) - F.col("chars"))
        .withColumns(
            {
                "needed": min_depth,
                "words": F.collect_list("words").over(lookahead_window),
            }
        )
        .withColumns(
            {"depths": depths, "first_line": (F.col("pos") - F.col("seq")).cast("int")}
        )
        .withColumn("depth", F.explode("depths"))
        .select("key", "first_line", "pos", "rank", "lcp", "depth", short_words)
        .filter("short_words IS DISTINCT FROM 0")
    )


def _with_lcp_intervals(prefixes: DataFrame) -> DataFrame:
    """Assign an id to each suffix array interval whose suffixes share the first ``depth`` lines."""
    starts_interval = (F.col("lcp") < F.col("depth")).cast("int")
    block = F.shiftright("rank", block_bits(prefixes.count()))
    numbered = with_prefix_sum(prefixes, starts_interval, ["depth"], block, ["rank"])
    return numbered.withColumn("interval", F.col("before") + starts_interval).drop(
        "before"
    )


def _drop_nested_runs(runs: DataFrame) -> DataFrame:
    """Drop runs contained in another; ``new_lines`` counts the lines no earlier run covers."""
    doc_window = Window.partitionBy("key").orderBy("first_line", F.desc("n_lines"))
    end = F.col("first_line") + F.col("n_lines")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_lines = end - F.greatest("first_line", prev_max_end)
    return runs.withColumn("new_lines", new_lines).filter(F.col("new_lines") > 0)


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs, lambda run: run.first_line + run.n_lines), 0
        )
        ends = F.array_append(runs.first_line, F.size(lines))
        retained_ranges = F.zip_with(
            starts,
            ends,
            lambda start, end: F.when(start < end, F.sequence(start, end - 1)),
        )
        return F.array_join(
            F.transform(
                F.flatten(F.array_compact(retained_ranges)), lambda i: lines[i]
            ),
            "\n",
        )

    return with_value(F.split(text, "\n"), join_remaining_lines)
