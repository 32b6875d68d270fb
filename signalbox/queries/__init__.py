"""Named queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Constants ending in ``_SQL`` are equivalent DuckDB reference queries over the same tables. They
are written for clarity rather than scale, and the tests compare the Spark results against them.
"""
