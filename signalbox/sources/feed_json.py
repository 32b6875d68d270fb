"""Read and write the trip and booking feeds as JSON files.

Each file contains one JSON array of documents, usually spanning many lines. Each document has a
``date`` and an array of items named after the feed: ``trips`` or ``users``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.functions import json_values
from signalbox.functions.evaluation import evaluate_once, with_value
from signalbox.sources.files import read_whole_files
from signalbox.sources.tables import FEED_FIELDS, list_type

# JSON cannot represent non-finite numbers, so exports encode them as strings.
_NON_FINITE = ["NaN", "Infinity", "-Infinity"]


def read_feed(
    spark: SparkSession, path: str, feed: str, id_field: str | None = None
) -> DataFrame:
    """Read feed files as one row per document: ``doc_id``, ``date`` and the item array.

    ``id_field`` names the document's ID field. If omitted, ``doc_id`` is derived from the file
    path and the document's position in the file. Items are cast as in ``feed_documents``. A file
    that is not a complete array of documents fails the job with an error that includes its path.
    """
    documents = _parse_typed_documents(
        feed, ["date", id_field] if id_field else ["date"]
    )
    error = F.raise_error(
        F.concat("file_id", F.lit(" is not a complete JSON array of objects"))
    )
    exploded = read_whole_files(spark, path).select(
        "file_id",
        F.posexplode_outer(F.coalesce(documents, error)).alias("doc_pos", "document"),
    )
    positional_id = F.concat_ws("-", F.md5("file_id"), "doc_pos")
    doc_id = F.col("document")[id_field] if id_field else positional_id
    return exploded.dropna(subset="doc_pos").select(
        doc_id.alias("doc_id"), "document.date", f"document.{feed}"
    )


def write_feed(documents: DataFrame, path: str, id_field: str, n_files: int) -> None:
    """Write documents to a new directory as up to ``n_files`` JSON arrays, hash-partitioned by ID.

    Array brackets and commas are added line by line, so a whole file is never held in memory.
    """
    file_window = Window.partitionBy("file").orderBy(id_field)
    prefix = F.when(F.row_number().over(file_window) == 1, "[").otherwise(",")
    suffix = F.when(F.lead("file").over(file_window).isNull(), "]").otherwise("")
    lines = documents.select(
        id_field,
        F.pmod(F.xxhash64(id_field), F.lit(n_files)).alias("file"),
        F.to_json(F.struct("*")).alias("document"),
    ).select("file", F.concat(prefix, "document", suffix))
    lines.write.partitionBy("file").text(path)


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Parse ``body`` into a new ``documents`` column, an array of ``json_values``.

    The array is null unless the body is a single complete JSON array of objects.
    """
    return files.withColumn("documents", evaluate_once(_parse_untyped_documents()))


def feed_documents(files: DataFrame, feed: str) -> DataFrame:
    """Parse ``file_id, body`` rows into documents: ``file_id, doc_pos, date`` and typed items.

    A numeric field is null unless it holds a number of the declared type; other fields are
    unaffected. A non-object item has null fields, and a non-array item list is null. A file with
    no documents yields one row of nulls, which retains ``body`` if the file could not be parsed.
    """
    return (
        files.withColumn("all", evaluate_once(_parse_typed_documents(feed, ["date"])))
        .withColumn("body", F.when(F.isnull("all"), F.col("body")))
        .select(
            "file_id", "body", F.posexplode_outer("all").alias("doc_pos", "document")
        )
        .select("file_id", "body", "doc_pos", "document.*")
    )


def _parse_untyped_documents() -> Column:
    values = json_values.parse_json_array(F.col("body"))
    return with_value(
        values, lambda array: F.when(F.forall(array, json_values.is_object), array)
    )


def _parse_typed_documents(feed: str, text_fields: list[str]) -> Column:
    """Parse ``body`` in one pass if it matches the schema, falling back to per-value parsing."""
    field_types = FEED_FIELDS[feed]

    def cast_item(item: Column) -> Column:
        return F.struct(
            *(
                _cast_json_value(item[name], data_type).alias(name)
                for name, data_type in field_types.items()
            )
        )

    def cast_document(document: Column) -> Column:
        items = F.transform(
            document[feed],
            lambda item: json_values.extract_fields(item, list(field_types)),
        )
        text_columns = (
            json_values.as_text(document[name]).alias(name) for name in text_fields
        )
        return F.struct(*text_columns, F.transform(items, cast_item).alias(feed))

    def extract_document_fields(document: Column) -> Column:
        return json_values.extract_fields(document, text_fields, [feed])

    ddl_fields = [
        *(f"`{name}`: string" for name in text_fields),
        f"{feed}: {list_type(field_types)}",
    ]
    return F.coalesce(
        json_values.parse_records(F.col("body"), ", ".join(ddl_fields)),
        F.transform(
            F.transform(_parse_untyped_documents(), extract_document_fields),
            cast_document,
        ),
    )


def _cast_json_value(value: Column, data_type: str) -> Column:
    text = json_values.as_text(value)
    if data_type == "string":
        return text
    if data_type == "double":
        return F.when(
            json_values.is_number(value) | text.isin(_NON_FINITE),
            text.try_cast(data_type),
        )
    return F.when(json_values.is_integer(value), text.try_cast(data_type))
