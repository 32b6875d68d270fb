"""Validate delivered JSON files before loading, and discover their actual schema.

Both public functions take the output of ``sources.feed_json.parse_feed_files``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions import json_values
from signalbox.functions.json_values import is_integer, is_number, json_type
from signalbox.sources.workspace import checkpoint_rows

# Nesting levels expanded in each pass over the data. The known fields are three levels deep.
LEVELS_PER_PASS = 3


def validate_files(parsed_files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and its counts ``n_docs``, ``n_items`` and ``n_mistyped``.

    The status is ``empty``, ``malformed`` (not a single JSON array of objects), ``mistyped`` (an
    item has a non-integer platform or a non-numeric price) or ``ok``.
    """

    def extract_items(document: Column) -> Column:
        feed_entries = F.filter(
            json_values.object_entries(document),
            lambda entry: json_values.as_text(entry.key) == F.col("feed"),
        )
        items = json_values.array_elements(
            F.try_element_at(feed_entries, F.lit(-1)).value
        )
        numeric_fields = F.transform(
            items, lambda item: json_values.extract_fields(item, ["platform", "price"])
        )
        return F.coalesce(numeric_fields, F.array())

    def has_type_error(item: Column) -> Column:
        invalid_platform = item.platform.isNotNull() & ~is_integer(item.platform)
        return invalid_platform | (item.price.isNotNull() & ~is_number(item.price))

    error_flags = F.transform(
        F.flatten(F.transform("documents", extract_items)), has_type_error
    )
    files_with_counts = parsed_files.withColumn("faults", error_flags).withColumns(
        {
            "n_docs": F.array_size("documents").cast("bigint"),
            "n_items": F.array_size("faults").cast("bigint"),
            "n_mistyped": F.array_size(F.array_remove("faults", False)).cast("bigint"),
        }
    )
    status = (
        F.when(~F.col("body").rlike(r"[^ \t\r\n]"), "empty")
        .when(F.col("n_docs").isNull(), "malformed")
        .when(F.col("n_mistyped") > 0, "mistyped")
        .otherwise("ok")
    )
    return files_with_counts.withColumn("status", status).drop("documents", "faults")


def discover_schema(parsed_files: DataFrame) -> DataFrame:
    """Return every path and JSON type in each feed, with its value count and file count.

    Paths have the form ``trips[].platform``. Each pass expands a few nesting levels and aggregates
    them to per-file counts; more deeply nested arrays and objects carry over to the next pass.
    """
    pending = parsed_files.select(
        "feed",
        "file_id",
        F.lit(None).cast("string").alias("path"),
        F.lit("object").alias("json_type"),
        F.explode_outer("documents").alias("content"),
        F.lit(1).alias("n_values"),
    )
    pass_results = []
    while True:
        for _ in range(LEVELS_PER_PASS):
            pending = _expand_one_level(pending)
        path_counts = checkpoint_rows(
            pending.filter(F.col("path").isNotNull())
            .groupBy("feed", "file_id", "path", "json_type", "content")
            .agg(F.sum("n_values").alias("n_values"))
        )
        pass_results.append(path_counts.filter(F.col("content").isNull()))
        pending = path_counts.filter(F.col("content").isNotNull())
        if not pending.count():
            break
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )


def _expand_one_level(nodes: DataFrame) -> DataFrame:
    """Add a row per child of each array or object. Only unexpanded containers keep ``content``."""
    path, content = F.col("path"), F.col("content")

    def build_node(node_path: Column, value: Column) -> Column:
        return F.struct(
            node_path.alias("path"),
            json_type(value).alias("kind"),
            value.alias("value"),
        )

    fields = F.transform(
        json_values.object_entries(content),
        lambda field: build_node(
            F.concat_ws(".", path, json_values.as_text(field.key)), field.value
        ),
    )
    elements = F.transform(
        json_values.array_elements(content),
        lambda element: build_node(F.concat(path, F.lit("[]")), element),
    )
    parent = build_node(path, F.lit(None).cast("string")).withField(
        "kind", F.col("json_type")
    )
    expanded_nodes = F.concat(F.array(parent), F.coalesce(fields, elements, F.array()))
    return (
        nodes.select("feed", "file_id", "n_values", F.inline_outer(expanded_nodes))
        .withColumnRenamed("kind", "json_type")
        .withColumn(
            "content",
            F.when(F.col("json_type").isin("array", "object"), F.col("value")),
        )
        .drop("value")
    )
