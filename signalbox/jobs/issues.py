"""Log job: read CSV logs and write the daily issue counts and the list of critical issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.plans import issues
from signalbox.sources.day_table import PLAIN_PARQUET, DayTable
from signalbox.sources.log_csv import read_log_csv
from signalbox.sources.workspace import materialise_to_parquet

DAILY_SCHEMA = "issue_name string, dt_trunc date, sum bigint"

_REJECT_COLUMNS = ["file_id", "line", "reason"]


def get_daily_counts_table(output_dir: str) -> DayTable:
    """Return the daily counts table under ``output_dir``."""
    return DayTable(f"{output_dir}/daily_issues", DAILY_SCHEMA, day="dt_trunc")


def store_daily_counts(
    logs: DataFrame, patterns: DataFrame, output_dir: str
) -> DayTable:
    """Count the issues in ``logs`` and overwrite only the days present in the result."""
    table = get_daily_counts_table(output_dir)
    table.replace_days(issues.daily_counts(logs, patterns))
    return table


def store_critical_issues(spark: SparkSession, output_dir: str) -> DataFrame:
    """Overwrite and return the critical issues, with one row per streak across all stored days."""
    path = f"{output_dir}/critical_issues"
    critical_issues = issues.alerts(
        get_daily_counts_table(output_dir).read(spark)
    ).select("issue_name")
    critical_issues.write.options(**PLAIN_PARQUET).parquet(path, mode="overwrite")
    return spark.read.schema(critical_issues.schema).parquet(path)


def rejected_logs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the malformed records rejected by the last run: ``file_id, line, reason``."""
    return spark.read.parquet(f"{output_dir}/rejected_logs")


def run_daily_counts_job(
    logs_path: str,
    patterns: DataFrame,
    output_dir: str,
    multi_line: bool = False,
    zone: str | None = None,
) -> DayTable:
    """Run the first step of the log job: write the rejected CSV records, then the daily counts.

    ``multi_line`` and ``zone`` are passed to ``read_log_csv``. The files are read once, before any
    output is modified. Only rejected records and matches (without log text) are materialised.
    """
    records = read_log_csv(patterns.sparkSession, logs_path, multi_line, zone)
    is_rejected = F.col("reason").isNotNull()
    matches_and_rejects = materialise_to_parquet(
        issues.tag_all_logs(
            records.withColumn("logs", F.when(~is_rejected, F.col("logs"))), patterns
        )
        .filter(is_rejected | F.col("issue_name").isNotNull())
        .withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in _REJECT_COLUMNS}
        )
        .drop("logs"),
        "log-findings",
    )
    rejects = matches_and_rejects.filter(is_rejected).select(_REJECT_COLUMNS)
    rejects.write.options(**PLAIN_PARQUET).parquet(
        f"{output_dir}/rejected_logs", mode="overwrite"
    )
    table = get_daily_counts_table(output_dir)
    table.replace_days(
        issues.daily_counts_from_matches(matches_and_rejects.filter(~is_rejected))
    )
    return table


def run_log_job(
    logs_path: str,
    patterns: DataFrame,
    output_dir: str,
    multi_line: bool = False,
    zone: str | None = None,
) -> DataFrame:
    """Write rejected records, daily counts and critical issues, and return the critical issues."""
    run_daily_counts_job(logs_path, patterns, output_dir, multi_line, zone)
    return store_critical_issues(patterns.sparkSession, output_dir)
