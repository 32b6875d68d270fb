"""Cluster the logs that match no pattern, and propose new patterns for the faults.

Senders surround their messages with boilerplate (tags, severities, advice, tracking numbers), which
is detected from the data. A clause is *boilerplate* if it often co-occurs with known issues but
rarely appears alone. It is *alarming* if it is much more frequent with known issues than elsewhere.
A log's *message* is its longest span without boilerplate or stack frames, and a *cluster* (the
``family`` column) groups messages that differ only in their numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once
from signalbox.functions.text import digit_shape
from signalbox.operators.matching import with_contained_patterns
from signalbox.plans.issues import deduplicate_logs, with_known_issues
from signalbox.sources.workspace import checkpoint_rows, materialise_to_parquet

# A boilerplate clause makes up at least this share of the clauses in logs with known issues, so
# there are at most 1 / MIN_BOILERPLATE_SHARE of them.
MIN_BOILERPLATE_SHARE = 0.001
MAX_BOILERPLATE_ALONE_SHARE = 0.01
MIN_ALARMING_LIFT = 2
MIN_FAULT_ALARM_SHARE = 0.3

# Keywords that always indicate a fault, regardless of the detected boilerplate.
_FAULT_WORDS = (
    r"(?i)\b(?:warn(?:ing)?|error|fatal|exception|fail(?:s|ed|ure)?|crash(?:ed)?|refused|denied"
    r"|timeout|timed out|cannot|could not|unable to)\b"
)

# A clause ends after a line break, closing punctuation or an uppercase word, and before key=value.
_CLAUSE_END = r"(?<=[\n ])(?<=\n|[.!?;:\]] |[A-Z]{4} )|(?= \w+=)"
_STACK_FRAME = r"\n[ \t][^\n]*"
_WORDS = r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?"


def cluster_unmatched_logs(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per cluster of unmatched logs; each log belongs to exactly one cluster.

    ``kind`` is ``variant`` for a case variant of a ``known_issue``, ``fault`` if enough of the logs
    contain a fault keyword or alarming boilerplate (``alarm_share``), and ``routine`` otherwise.
    The first two kinds get an ``issue_name`` and ``issue_affiliate`` ready for the pattern table.
    """
    tagged = with_known_issues(
        deduplicate_logs(logs.filter(F.col("logs").isNotNull())), patterns
    )
    is_known = (F.size("found") > 0).alias("is_known")
    distinct_logs = materialise_to_parquet(
        tagged.select("user_id", "logs", is_known), "distinct-logs"
    )
    boilerplate_keys, alarming_keys = _detect_boilerplate(distinct_logs)
    unmatched = _with_case_variant(
        distinct_logs.filter(~F.col("is_known")), patterns
    ).withColumn("clauses", evaluate_once(_split_clauses(F.col("logs"))))
    has_alarm = F.exists("clauses", lambda clause: clause["key"].isin(alarming_keys))
    messages = unmatched.withColumns(
        {
            "message": _extract_message(F.col("clauses"), boilerplate_keys),
            "is_alarmed": has_alarm | F.col("logs").rlike(_FAULT_WORDS),
        }
    )
    return _with_proposed_patterns(_aggregate_clusters(messages))


def _split_clauses(text: Column) -> Column:
    """Split text into clauses with a hash ``key`` ignoring numbers and surrounding punctuation."""

    def build_clause(segment: Column) -> Column:
        return F.struct(
            segment.alias("text"),
            F.xxhash64(digit_shape(_trim_punctuation(segment))).alias("key"),
        )

    segments = F.split(F.regexp_replace(text, _STACK_FRAME, ""), _CLAUSE_END)
    return F.transform(segments, build_clause)


def _detect_boilerplate(logs: DataFrame) -> tuple[list[int], list[int]]:
    """Return the keys of all boilerplate clauses and the keys of the alarming subset.

    Logs that differ only in their numbers share the same keys, so they are aggregated by template
    and each template is split once.
    """

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_known = F.col("is_known")
    n_clauses = F.size("keys")
    templates = checkpoint_rows(
        logs.groupBy("is_known", F.regexp_replace("logs", "[0-9]+", "0").alias("shape"))
        .count()
        .select(
            "is_known", "count", _split_clauses(F.col("shape"))["key"].alias("keys")
        )
    )
    n_known_logs, n_other_logs, n_known_clauses = templates.agg(
        sum_counts_where(is_known),
        sum_counts_where(~is_known),
        F.sum(F.when(is_known, n_clauses * F.col("count"))),
    ).first()
    if not n_known_logs:
        return [], []
    boilerplate_rows = (
        templates.withColumns({"alone": n_clauses == 1, "key": F.explode("keys")})
        .groupBy("key")
        .agg(
            sum_counts_where(is_known).alias("known"),
            sum_counts_where(~is_known).alias("other"),
            (sum_counts_where(F.col("alone")) / F.sum("count")).alias("alone_share"),
        )
        .filter(F.col("known") >= MIN_BOILERPLATE_SHARE * n_known_clauses)
        .filter(F.col("alone_share") <= MAX_BOILERPLATE_ALONE_SHARE)
        .collect()
    )
    alarming_keys = [
        row.key
        for row in boilerplate_rows
        if row.known * n_other_logs >= MIN_ALARMING_LIFT * row.other * n_known_logs
    ]
    return [row.key for row in boilerplate_rows], alarming_keys


def _with_case_variant(logs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add the ``known_issue`` matched case-insensitively, and the log's casing of its pattern."""

    def extract_spelling(phrase: Column) -> Column:
        start = F.position(F.lower(phrase), "lowered")
        candidate = F.substr("logs", start, F.length(phrase))
        return F.when(F.lower(candidate) == F.lower(phrase), candidate)

    patterns_with_length = patterns.select(
        F.length("issue_name").alias("length"),
        F.lower("issue_name").alias("needle"),
        "*",
    )
    lowercased_logs = logs.withColumn("lowered", F.lower("logs"))
    return (
        with_contained_patterns(
            lowercased_logs, "lowered", patterns_with_length, "needle"
        )
        .withColumn("pattern", F.array_max("found"))
        .withColumns(
            {
                "known_issue": F.col("pattern.issue_name"),
                "name_spelling": extract_spelling(F.col("pattern.issue_name")),
                "phrase_spelling": extract_spelling(F.col("pattern.issue_affiliate")),
            }
        )
    )


def _extract_message(clauses: Column, boilerplate_keys: list[int]) -> Column:
    masked = F.transform(
        clauses,
        lambda clause: F.when(clause["key"].isin(boilerplate_keys), "\n").otherwise(
            clause["text"]
        ),
    )
    return _longest_text(
        F.transform(F.split(F.array_join(masked, ""), "\n"), _trim_punctuation)
    )


def _aggregate_clusters(messages: DataFrame) -> DataFrame:
    cluster_key = F.coalesce("name_spelling", digit_shape(F.col("message"))).alias(
        "family"
    )
    return (
        messages.groupBy(cluster_key, "known_issue", "user_id")
        .agg(
            F.count("*").alias("n_logs"),
            F.count_if("is_alarmed").alias("n_alarmed"),
            F.min("message").alias("example"),
            F.max("message").alias("last_example"),
            F.min("phrase_spelling").alias("phrase_spelling"),
        )
        .groupBy("family", "known_issue")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            F.count("user_id").alias("n_users"),
            (F.sum("n_alarmed") / F.sum("n_logs")).alias("alarm_share"),
            F.min("example").alias("example"),
            (F.min("example") == F.max("last_example")).alias("is_constant"),
            F.min("phrase_spelling").alias("phrase_spelling"),
        )
    )


def _with_proposed_patterns(clusters: DataFrame) -> DataFrame:
    """Classify clusters and propose patterns. Matching is literal, so fault names omit numbers."""
    is_variant = F.col("known_issue").isNotNull()
    fragments = F.transform(F.split("example", "[0-9]+"), _trim_punctuation)
    longest = _longest_text(fragments)
    is_fault = (F.col("alarm_share") >= MIN_FAULT_ALARM_SHARE) & (longest != "")
    first_phrase = F.coalesce(
        F.get(F.filter(fragments, lambda text: text.contains(" ")), 0), longest
    )
    return clusters.select(
        "family",
        F.when(is_variant, "variant")
        .when(is_fault, "fault")
        .otherwise("routine")
        .alias("kind"),
        "known_issue",
        "n_logs",
        "n_users",
        "alarm_share",
        "example",
        F.when(is_variant, F.col("family"))
        .when(is_fault, first_phrase)
        .alias("issue_name"),
        F.when(is_variant, F.coalesce("phrase_spelling", "family"))
        .when(is_fault & F.col("is_constant"), F.col("example"))
        .when(is_fault, longest)
        .alias("issue_affiliate"),
    )


def _trim_punctuation(text: Column) -> Column:
    return F.regexp_extract(text, _WORDS, 0)


def _longest_text(texts: Column) -> Column:
    by_length = F.transform(
        texts, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(by_length)["text"]
