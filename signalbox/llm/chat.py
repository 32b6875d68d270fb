"""Tokenize conversations into token ids with a loss mask, and verify them by decoding."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalbox.llm.chat_template import ChatTemplate, parse_turns
from signalbox.llm.prefix_sums import with_prefix_sum
from signalbox.operators.joins import skew_join
from signalbox.operators.ranking import range_partition_and_sort
from signalbox.sources.workspace import materialise_to_parquet

PART_BYTES = 2**20

_MARKER_BYTES = 24
_DIGESTS_PER_BATCH = 2**12
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate,
    roles_to_train: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize ``conv_id, turn, role, text`` into ``conv_id, is_split, part, input_ids, loss_mask``.

    The loss mask covers the text of turns by ``roles_to_train``, plus their end-of-turn tokens if
    ``train_on_end`` is set. Each conversation produces one row unless it exceeds ``part_bytes``, in
    which case it is split at turn boundaries into parts of about that size, ordered by ``part``.

    Turns are ordered by ``turn`` (nulls last), then role and text; duplicate rows are preserved.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    entries = turns.select(
        F.struct("conv_id").alias("chat"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "entry"
        ),
        (F.octet_length(role) + F.octet_length(text) + _MARKER_BYTES).alias("bytes"),
    )

    @F.arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def tokenize_parts(parts: pa.Array) -> pa.Array:
        ids, masks = zip(
            *(
                template.assemble(_expand_turns(part), roles_to_train, train_on_end)
                for part in parts
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(ids), pa.array(masks)], ["input_ids", "loss_mask"]
        )

    return (
        _assign_parts(entries, part_bytes)
        .groupBy("chat", "is_split", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("entry.*", "copies"))).alias("entries")
        )
        .withColumn("tokens", tokenize_parts("entries"))
        .select("chat.conv_id", "is_split", "part", "tokens.*")
    )


def compute_chat_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute one digest per conversation using only the token ids and masks from ``format_chats``.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text selected by the
    loss mask, and ``formatted_chars`` is the total decoded length. Hashing is order-dependent, so
    a split conversation's parts are streamed through one task. Unsplit ones are not shuffled.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_struct_array())
        chats = groupby(parts, lambda part: part["conv_id"].as_py())
        rows = (
            (conv_id, *_compute_digest(chat_parts, template))
            for conv_id, chat_parts in chats
        )
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, row_type))

    unsplit = formatted.where(~F.col("is_split"))
    split = formatted.where("is_split").repartition("conv_id")
    split = split.sortWithinPartitions("conv_id", "part")
    return unsplit.mapInArrow(digest_partition, schema).union(
        split.mapInArrow(digest_partition, schema)
    )


def _assign_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``chat, entry, is_split, part`` and ``copies``, the entry's count within that part."""
    sizes = entries.groupBy("chat").agg(F.sum("bytes").alias("bytes"))
    long_chats = materialise_to_parquet(
        sizes.where(F.col("bytes") > part_bytes).select("chat"), "long-chats"
    )
    unsplit = skew_join(entries, long_chats, ["chat"], "left_anti").selectExpr(
        "chat", "entry", "false AS is_split", "0L AS part", "1L AS copies"
    )
    if long_chats.isEmpty():
        return unsplit
    split = _split_into_parts(
        skew_join(entries, long_chats, ["chat"], "left_semi"), part_bytes
    )
    return unsplit.union(split.selectExpr("chat", "entry", "true", "part", "copies"))


def _split_into_parts(entries: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn to the part that contains its first byte.

    Duplicate rows are collapsed into counts, then range-partitioned about evenly and sorted. No
    task processes an entire conversation, even if its turn numbers are all equal or all null.
    """
    distinct = range_partition_and_sort(
        entries.groupBy("chat", "entry", "bytes").count(), "chat", "entry"
    )
    size, count, start, part = map(F.col, ("bytes", "count", "before", "part"))

    def count_copies_before(offset: Column) -> Column:
        return F.least(count, F.greatest(F.ceil((offset - start) / size), F.lit(0)))

    last_start = start + size * (count - 1)
    parts = F.sequence(F.floor(start / part_bytes), F.floor(last_start / part_bytes))
    copies = count_copies_before((part + 1) * part_bytes) - count_copies_before(
        part * part_bytes
    )
    return (
        with_prefix_sum(distinct, size * count, ["chat"], F.col("range_no"), ["place"])
        .withColumn("part", F.explode(parts))
        .withColumn("copies", copies)
        .where(F.col("copies") > 0)
    )


def _expand_turns(part: pa.ListScalar) -> list[tuple[str, str]]:
    return [
        (turn["role"], turn["text"])
        for turn in part.as_py()
        for _ in range(turn["copies"])
    ]


def _compute_digest(parts: Iterator[pa.StructScalar], template: ChatTemplate) -> tuple:
    n_turns, loss_chars, formatted_chars = 0, 0, 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        ids = part["input_ids"].values.to_numpy()
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        formatted = template.decode(ids)
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for text in template.masked_texts(ids, mask):
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
