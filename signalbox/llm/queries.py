"""Named queries over a directory of corpus tables; each takes ``(spark, data_dir)``.

Constants ending in ``_SQL`` hold the equivalent DuckDB SQL, used as a reference in tests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import (
    chat,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    mixing,
    quality,
    simhash,
    topk_search,
    toxicity,
)
from signalbox.llm.chat_template import ChatTemplate, read_vocabulary
from signalbox.llm.prefix_sums import with_prefix_sum
from signalbox.llm.tables import read_corpus_table, read_texts
from signalbox.operators.ranking import range_partition_and_sort

SOURCE_WEIGHTS = (5, 2, 1)

# Ordinal grades derived from the quality and toxic flags in the labels table.
JUNK, READABLE, READABLE_AND_CIVIL = range(3)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin in code point order, nulls last."""
    sources = range_partition_and_sort(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    numbered = with_prefix_sum(sources, F.lit(1), [], F.col("range_no"), ["place"])
    weight_index = (F.col("before") % len(SOURCE_WEIGHTS)).cast("int")
    return numbered.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, capped at three epochs."""
    weights = assign_round_robin_weights(
        read_corpus_table(spark, data_dir, "documents")
    )
    return mixing.plan_mix(
        read_texts(spark, data_dir), weights, share=1.0, max_epochs=3
    ).report()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after deduplicating runs of lines, and the removed runs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs.select("doc_id", "text"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score::BIGINT AS score
FROM scored WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding, by quantised inner product."""
    vectors = topk_search.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return topk_search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model to the labelled documents."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") > 0) & (F.col("toxic") > 0), READABLE)
        .when(F.col("quality") > 0, READABLE_AND_CIVIL)
    )
    ratings = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), ratings
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and ``keep`` flag."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return quality_model(spark, data_dir).rate(docs, min_grade=READABLE).drop("text")


def toxicity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability for every toxicity category, and whether it is toxic.

    The categories are the label columns other than ``doc_id`` and ``quality``, in schema order.
    """
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(
        docs, labels, labels.drop("doc_id", "quality").columns
    )
    return model.score(docs).drop("text")


def chat_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's token ids and assistant token mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.format_chats(turns, ChatTemplate(read_vocabulary()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    pages = html_text.extract_text(read_texts(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "title", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, with the item, its position and similarity."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_texts(spark, data_dir), items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_texts(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    return model.identify(docs).select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )
