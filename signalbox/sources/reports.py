"""Read and write the rail job's refund and weekday reports as directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.functions.times import WEEKDAYS

REFUND_REPORT_SCHEMA = (
    "user_id string, trip_id string, price double, reimbursement_for_delay_total double"
)
WEEKDAY_CELL_TYPE = (
    "struct<trips_cnt: bigint, user_cnt: bigint, vip_cnt: bigint, standart_cnt: bigint, "
    "econom_cnt: bigint, total_price: double, total_income: double>"
)


def write_report(report: DataFrame, path: str) -> None:
    """Write a report, overwriting any existing one. Null fields are omitted from the output."""
    report.write.json(path, mode="overwrite")


def read_refund_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a refund report, failing on malformed lines so that no refund is silently lost."""
    return spark.read.json(path, REFUND_REPORT_SCHEMA, mode="FAILFAST")


def read_weekday_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a weekday report with a column for each of the seven days. Missing days are null."""
    weekday_ddl = ", ".join(f"{weekday} {WEEKDAY_CELL_TYPE}" for weekday in WEEKDAYS)
    return spark.read.json(path, f"station string, {weekday_ddl}", mode="FAILFAST")
