"""A date-partitioned Parquet table, updated with dynamic partition overwrite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from signalbox.functions.times import Day, parse_date_range
from signalbox.sources.files import list_names, empty_dataframe

# Disable compression and _SUCCESS markers, regardless of the session config.
PLAIN_PARQUET = {
    "compression": "none",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class DayTable:
    """A Parquet table at ``path`` with the given schema, partitioned by the ``day`` column."""

    path: str
    schema: str
    day: str

    def replace_days(self, summary: DataFrame) -> None:
        """Overwrite the date partitions present in ``summary``, leaving all others untouched.

        Each partition is written as one file, so use this for daily summaries, not raw events.
        """
        n_tasks = summary.sparkSession.sparkContext.defaultParallelism
        (
            summary.repartition(n_tasks, self.day)
            .write.options(partitionOverwriteMode="dynamic", **PLAIN_PARQUET)
            .parquet(self.path, mode="overwrite", partitionBy=self.day)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including those with a null partition date."""
        return self._read_folders(spark, self._folders(spark))

    def read_range(self, spark: SparkSession, start: Day, end: Day) -> DataFrame:
        """Read an inclusive date range without listing or opening files in other partitions."""
        min_name, max_name = (
            f"{self.day}={day}" for day in parse_date_range(start, end)
        )
        partitions = [
            name for name in self._folders(spark) if min_name <= name <= max_name
        ]
        return self._read_folders(spark, partitions)

    def _folders(self, spark: SparkSession) -> list[str]:
        return [
            name
            for name in list_names(spark, self.path)
            if name.startswith(f"{self.day}=")
        ]

    def _read_folders(self, spark: SparkSession, partitions: list[str]) -> DataFrame:
        empty = empty_dataframe(spark, self.schema)
        if not partitions:
            return empty
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in partitions)).select(
            empty.columns
        )
