"""Incrementally loaded Parquet tables with atomic, exactly-once commits.

A load only writes to new directories. Its final step publishes a small manifest in ``_commits``
listing the loads applied so far and the directories that make up each table. Readers use the
latest manifest, so an interrupted load has no effect and can safely be retried.

Tables are split into numbered partitions (*parts*), usually weeks. A load appends to the affected
partitions, and compacts existing rows only once many directories have accumulated. Concurrent
loads on the same store are not supported.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.functions.numbers import floor_div
from signalbox.functions.times import SECONDS_PER_DAY
from signalbox.sources.files import (
    list_names,
    empty_dataframe,
    publish_small_text,
    read_small_text,
)

# Partition for rows with a null timestamp. It sorts after every real week.
UNDATED = 2**31 - 1

# Partition IDs for tables partitioned by a boolean flag.
UNFLAGGED, FLAGGED = 0, 1

# Compaction threshold: this many directories of one generation are merged into one of the next.
FOLDERS_PER_GENERATION = 16

_PART = "store_part"

# Reduces rows to one per key. The result must not depend on how the input is batched.
Combine = Callable[[DataFrame], DataFrame]


def week_partition(epoch_seconds: Column) -> Column:
    """Return the index of the seven-day period containing a timestamp, or ``UNDATED`` if null."""
    return F.coalesce(floor_div(epoch_seconds, 7 * SECONDS_PER_DAY), F.lit(UNDATED))


class WriteResult(NamedTuple):
    """The rows just written to a table and the partitions they were written to."""

    rows: DataFrame
    parts: set[int]


class LoadStore:
    """The latest committed snapshot of the tables under ``root``, plus any pending writes.

    A manifest stores ``loads`` as inclusive ranges of load numbers, and ``tables`` as a nested map
    of table -> partition -> directory -> generation. This keeps it small even after years of
    micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        manifests = [
            name
            for name in list_names(spark, f"{root}/_commits")
            if name.endswith(".json")
        ]
        self._committed = {"version": 0, "loads": [], "tables": {}}
        if manifests:
            self._committed = json.loads(
                read_small_text(spark, f"{root}/_commits/{manifests[-1]}")
            )
        self._pending = copy.deepcopy(self._committed["tables"])

    def has(self, load_no: int) -> bool:
        """Return whether the load has already been committed."""
        return any(start <= load_no <= end for start, end in self._committed["loads"])

    def parts(self, table: str) -> set[int]:
        """Return the IDs of a table's committed partitions."""
        return set(map(int, self._committed["tables"].get(table, {})))

    def read(
        self, table: str, schema: StructType | str, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of a table's committed rows, optionally only ``parts``."""
        committed = self._committed["tables"].get(table, {})
        selected = committed if parts is None else map(str, parts)
        return self._scan(
            [path for part in selected for path in committed.get(part, {})], schema
        )

    def append(
        self, table: str, df: DataFrame, part: Column | None = None
    ) -> WriteResult:
        """Append rows to a table, optionally partitioned by ``part``."""
        return self._append(
            table, df if part is None else _rebalance_by_partition(df, part)
        )

    def append_flagged(self, table: str, df: DataFrame, flag: Column) -> WriteResult:
        """Append rows to the ``FLAGGED`` or ``UNFLAGGED`` partition in one pass with no shuffle."""
        part = F.when(flag, FLAGGED).otherwise(UNFLAGGED)
        return self._append(table, df.withColumn(_PART, part))

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite a small table in full."""
        part_dirs = self._write(table, df)
        self._pending[table] = {
            part: {directory: 0} for part, directory in part_dirs.items()
        }
        return self._as_written(part_dirs, df)

    def merge(
        self, table: str, changes: DataFrame, part: Column | None, combine: Combine
    ) -> WriteResult:
        """Upsert using merge-on-read: only changes are written, and readers must apply ``combine``.

        If ``part`` is None, changes are written as is, with no shuffle. This suits tables that are
        read in full and have few duplicate keys per load. Every ``FOLDERS_PER_GENERATION``
        consecutive loads then form one partition, which bounds how much history a load rewrites.
        """
        if part is None:
            default_part = self._committed["version"] // FOLDERS_PER_GENERATION
            return self._append(table, changes, combine, default_part)
        return self._append(
            table, _rebalance_by_partition(combine(changes), part), combine
        )

    def commit(self, load_no: int) -> None:
        """Atomically commit all pending writes."""
        version = self._committed["version"] + 1
        loads = _add_to_ranges(self._committed["loads"], load_no)
        manifest = json.dumps(
            {"version": version, "loads": loads, "tables": self._pending}
        )
        publish_small_text(
            self._spark, f"{self._root}/_commits/{version:010}.json", manifest
        )
        self._committed = json.loads(manifest)

    def live_folders(self) -> list[str]:
        """List directories in use. A retention job may delete all others and older manifests."""
        parts = (
            part
            for table in self._committed["tables"].values()
            for part in table.values()
        )
        return sorted(
            f"{self._root}/{directory}" for part in parts for directory in part
        )

    def _append(
        self,
        table: str,
        df: DataFrame,
        combine: Combine = lambda df: df,
        default_part: int = 0,
    ) -> WriteResult:
        part_dirs = self._write(table, df, default_part)
        for part, directory in part_dirs.items():
            generations = self._pending.setdefault(table, {}).setdefault(part, {})
            generations[directory] = 0
            self._compact(table, generations, df.drop(_PART).schema, combine)
        return self._as_written(part_dirs, df)

    def _compact(
        self,
        table: str,
        generations: dict[str, int],
        schema: StructType,
        combine: Combine,
    ) -> None:
        """Run tiered compaction on a partition.

        Directory count and write amplification stay logarithmic in the number of appends.
        """
        for generation in range(max(generations.values()) + 1):
            directories = [
                directory for directory, gen in generations.items() if gen == generation
            ]
            if len(directories) >= FOLDERS_PER_GENERATION:
                df = combine(self._scan(directories, schema)).hint("rebalance")
                [compacted_dir] = self._write(table, df).values()
                generations[compacted_dir] = generation + 1
                for directory in directories:
                    del generations[directory]

    def _write(
        self, table: str, df: DataFrame, default_part: int = 0
    ) -> dict[str, str]:
        """Write to new directories and return a map of partition ID to directory.

        Unpartitioned data is assigned to ``default_part``.
        """
        base_dir = f"{table}/{uuid.uuid4().hex}"
        path = f"{self._root}/{base_dir}"
        if _PART not in df.columns:
            df.write.parquet(path)
            return {str(default_part): base_dir}
        df.write.parquet(path, partitionBy=_PART)
        names = (
            name for name in list_names(self._spark, path) if name.startswith(_PART)
        )
        return {name.removeprefix(f"{_PART}="): f"{base_dir}/{name}" for name in names}

    def _as_written(self, part_dirs: dict[str, str], df: DataFrame) -> WriteResult:
        written = self._scan(list(part_dirs.values()), df.drop(_PART).schema)
        return WriteResult(written, set(map(int, part_dirs)))

    def _scan(self, directories: list[str], schema: StructType | str) -> DataFrame:
        if not directories:
            return empty_dataframe(self._spark, schema)
        paths = (f"{self._root}/{directory}" for directory in directories)
        return self._spark.read.schema(schema).parquet(*paths)


def _rebalance_by_partition(df: DataFrame, part: Column) -> DataFrame:
    """Rebalance by partition to avoid small files and split skewed partitions across tasks."""
    return df.withColumn(_PART, part).hint("rebalance", _PART)


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    if ranges and ranges[-1][1] == number - 1:
        return [*ranges[:-1], [ranges[-1][0], number]]
    return [*ranges, [number, number]]
