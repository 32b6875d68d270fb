"""Schemas and Parquet readers for the rail operator's source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from signalbox.sources.files import file_size

# Approximate size of a full Parquet row group.
_ROW_GROUP_BYTES = 128 * 2**20

# Field names and types of the trip and booking records in the raw feeds.
TRIP_FIELDS = {
    "act_arr_time": "string",
    "act_dep_time": "string",
    "platform": "bigint",
    "sked_arr_time": "string",
    "sked_dep_time": "string",
    "station": "string",
    "train_no": "string",
}
BOOKING_FIELDS = {
    "user_id": "string",
    "full_name": "string",
    "station": "string",
    "platform": "int",
    "sked_dep_time": "string",
    "class": "string",
    "price": "double",
}
FEED_FIELDS = {"trips": TRIP_FIELDS, "users": BOOKING_FIELDS}
FEED_TABLES = {"trips": "trip_docs", "users": "booking_docs"}


def list_type(fields: dict[str, str]) -> str:
    """Return the DDL type string for an array of structs with the given fields."""
    fields_ddl = ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
    return f"array<struct<{fields_ddl}>>"


def _documents_schema(feed: str, fields: Collection[str] | None = None) -> str:
    selected_fields = {
        name: FEED_FIELDS[feed][name] for name in fields or FEED_FIELDS[feed]
    }
    return f"doc_id bigint, date string, {feed} {list_type(selected_fields)}, received_on date"


SCHEMAS = {
    "app_logs": "user_id bigint, logs string, dt timestamp, received_on date",
    "issue_patterns": "issue_name string, issue_affiliate string",
    "log_files": "file_id bigint, body string",
    "trip_docs": _documents_schema("trips"),
    "booking_docs": _documents_schema("users"),
    "feed_files": "file_id bigint, feed string, body string",
    "day_keys": "encription_key string, ecription_date date",
    "passengers": "id string, name string, age bigint, job string, value bigint, remark string",
    "pass_periods": "pass_id bigint, holder_id string, start_date string, end_date string",
    "region_revenue": "year bigint, quarter bigint, region string, revenue bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for work that costs far more per row than a shuffle, such as parsing files.

    Spark cannot split a row group, so a single file with only a few row groups would leave most
    cores idle. Only such tables are repartitioned across all cores.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    size = file_size(spark, f"{data_dir}/{name}.parquet")
    return df.repartition(n_cores) if size and size < n_cores * _ROW_GROUP_BYTES else df


def read_documents(
    spark: SparkSession, data_dir: str, feed: str, fields: Collection[str] | None = None
) -> DataFrame:
    """Read a feed's document table, optionally pruning its items to the given ``fields``.

    Spark reads every field of an exploded array once two or more are referenced, so an explicit
    read schema is the only way to prune the unused nested columns.
    """
    reader = spark.read.schema(_documents_schema(feed, fields))
    return reader.parquet(f"{data_dir}/{FEED_TABLES[feed]}.parquet")
