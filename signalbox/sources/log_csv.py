"""Logs as CSV: a ``user_id;logs;dt`` header, quotes around awkward fields, times with offsets.

All readers skip the header wherever it stands, and keep every other record. A good one has a null
``reason``; a bad one names its first fault (``field_count``, ``user_id`` or ``dt``), so that one
bad line never fails a load.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once
from signalbox.functions.text import null_unless_matches
from signalbox.functions.times import parse_log_time
from signalbox.sources.workspace import materialise_to_parquet

HEADER = "user_id;logs;dt"

# Spark reads "" as null unless nullValue is set to another string. These are Unicode noncharacters.
_NO_TEXT_SENTINEL = "\uffff\ufffe\uffff"

# Matches one field, either quoted (with backslash escapes) or unquoted.
_FIELD_REGEX = r'(?:"(?:[^"\\]++|\\(?s:.))*+"|(?!")[^;]*+)'


def read_log_csv(
    spark: SparkSession, path: str, multi_line: bool = False, zone: str | None = None
) -> DataFrame:
    """Read CSV log files as ``file_id, line, user_id, logs, dt, reason``.

    Each line is a separate record, as in ``parse_log_files``, and large files are split across
    tasks. Timestamps without an offset are interpreted in ``zone``, or are invalid if it is None.

    With ``multi_line``, quoted fields such as stack traces may span lines, ``""`` is an empty
    string, and each file is read by one task. An unbalanced quote could then consume any number of
    valid records, so it fails the job, as does any other invalid record that spans lines.
    """
    if multi_line:
        return _read_multi_line(spark, path, zone)
    return _parse_lines(_read_lines(spark, path).filter(_is_record()), zone)


def read_numbered_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files under ``path`` like ``parse_log_files``, splitting large files across tasks.

    Only invalid records have a ``line`` and ``line_no``. Lines are parsed and materialised once,
    along with their position in the file split. Line numbers are then derived from these positions
    and the line counts of preceding splits, so valid records are never shuffled.
    """
    split_start = F.col("_metadata.file_block_start").alias("stretch")
    lines = _read_lines(
        spark, path, split_start, F.monotonically_increasing_id().alias("place")
    )
    is_invalid = F.isnotnull("reason")
    derived_columns = {
        "is_record": _is_record(),
        "line": F.when(is_invalid, F.col("line")),
    }
    lines = materialise_to_parquet(
        _parse_lines(lines, zone=None).withColumns(derived_columns), "log-lines"
    )
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_id").orderBy("stretch")
    )
    offsets = lines.groupBy("file_id", "stretch").agg(
        (last_line_no - F.max("place")).alias("shift")
    )
    records = lines.filter("is_record")
    return (
        records.filter(is_invalid)
        .join(offsets, ["file_id", "stretch"])
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .unionByName(records.filter(~is_invalid), allowMissingColumns=True)
        .select("file_id", "line_no", "line", "user_id", "logs", "dt", "reason")
    )


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse ``file_id, body`` rows into ``file_id, line_no, line, user_id, logs, dt, reason``.

    Each line is parsed independently, so a malformed line cannot corrupt another. Empty fields are
    null. Empty lines and headers are skipped but still count towards the 1-based ``line_no``.
    """
    lines = files.select(
        "file_id", F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1)
    return _parse_lines(lines.filter(_is_record()), zone=None)


def write_log_csv(logs: DataFrame, path: str) -> None:
    """Write logs to a new directory. Read them back using ``read_log_csv`` with ``multi_line``."""
    utc_timestamp = F.to_timestamp_ntz(F.lit("1970-01-01")) + F.unix_micros(
        "dt"
    ) * F.expr("INTERVAL 1 MICROSECOND")
    iso_timestamp = F.concat(
        F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")
    )
    logs.select("user_id", "logs", iso_timestamp.alias("dt")).write.csv(
        path,
        sep=";",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _file_id() -> Column:
    return F.col("_metadata.file_path").alias("file_id")


def _read_lines(spark: SparkSession, path: str, *extra_columns: Column) -> DataFrame:
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return spark.read.text(path, lineSep="\n").select(
        _file_id(), line.alias("line"), *extra_columns
    )


def _is_record() -> Column:
    return ~F.col("line").isin("", HEADER)


def _read_multi_line(spark: SparkSession, path: str, zone: str | None) -> DataFrame:
    records = spark.read.csv(
        path,
        "user_id string, logs string, dt string, misfit string",
        sep=";",
        multiLine=True,
        nullValue=_NO_TEXT_SENTINEL,
        columnNameOfCorruptRecord="misfit",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    fields = F.array(*HEADER.split(";"))
    line = F.coalesce("misfit", F.array_join(fields, ";", "")).alias("line")
    # Spark pads or truncates corrupt records to three fields; add a fourth so they fail validation.
    fields = F.when(F.isnull("misfit"), fields).otherwise(
        F.array_append(fields, F.col("misfit"))
    )
    records = records.select(_file_id(), line, fields.alias("fields"))
    is_invalid_multiline = F.isnotnull("reason") & F.btrim(
        "line", F.lit("\r\n")
    ).contains("\n")
    error = F.raise_error(
        F.concat("file_id", F.lit(" has a bad record that spans lines"))
    )
    parsed = _cast_and_validate_fields(records.filter(F.col("line") != HEADER), zone)
    return parsed.withColumn(
        "reason", F.when(is_invalid_multiline, error).otherwise(F.col("reason"))
    )


def _parse_lines(lines: DataFrame, zone: str | None) -> DataFrame:
    """Split and cast each ``line``. Avoids Spark's CSV parser, which carries state across rows."""
    line = F.col("line")

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(
            F.substr(field, F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1"
        )
        content = F.when(field.startswith('"'), unescaped).otherwise(field)
        return F.when(~field.isin("", '""'), content)

    well_formed_line = F.concat(
        null_unless_matches(line, ";".join([_FIELD_REGEX] * 3)), F.lit(";")
    )
    quoted_fields = F.regexp_extract_all(well_formed_line, F.lit(f"({_FIELD_REGEX});"))
    fields = F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ";"))
    return _cast_and_validate_fields(
        lines.withColumn("fields", evaluate_once(fields)), zone, unquote
    )


def _cast_and_validate_fields(
    records: DataFrame,
    zone: str | None,
    decode: Callable[[Column], Column] = lambda field: field,
) -> DataFrame:
    """Replace ``fields`` (three strings if valid) with typed columns and a failure ``reason``."""
    user_id, logs, dt = (decode(F.get("fields", index)) for index in range(3))
    parsed = records.withColumns({"id_text": user_id, "time_text": dt}).withColumns(
        {
            "user_id": evaluate_once(
                null_unless_matches(F.col("id_text"), "[+-]?[0-9]+").try_cast("bigint")
            ),
            "logs": logs,
            "dt": evaluate_once(parse_log_time(F.col("time_text"), zone)),
        }
    )
    reason = (
        F.when(~F.array_size("fields").eqNullSafe(3), "field_count")
        .when((F.col("id_text") != "") & F.isnull("user_id"), "user_id")
        .when((F.col("time_text") != "") & F.isnull("dt"), "dt")
    )
    return parsed.withColumn("reason", reason).drop("fields", "id_text", "time_text")
