"""``python -m signalbox.llm``: run a named corpus query and write its full result to Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from signalbox.llm import queries
from signalbox.queries.catalog import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, save its result and print the first rows."""
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="signalbox.llm", description="Corpus queries on Spark."
    )
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument(
        "--tables", required=True, help="folder of tables like documents.parquet"
    )
    parser.add_argument(
        "--save-to", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    queries_by_name[args.name](spark, args.tables).write.parquet(args.save_to)
    spark.read.parquet(args.save_to).show(truncate=60)


if __name__ == "__main__":
    main()
