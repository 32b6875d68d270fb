"""Known issue patterns. A log matches an issue if it contains ``issue_name``; its occurrence
count is the number of times the full phrase ``issue_affiliate`` appears."""

from pyspark.sql import DataFrame, SparkSession

from signalbox.sources.tables import SCHEMAS

# Default patterns for the log job, mapping each issue name to its full phrase.
STANDARD_PATTERNS = {
    "Database connection failure": "Database connection failure: Error 505. Restarting...",
    "Server timeout": "Server timeout: Issue 102",
    "Memory allocation issue": "Application crash: Memory allocation issue 203. Clean the storage.",
    "Network instability": "Network instability: Packet loss 404",
    "Unauthorized access": "Security breach: Unauthorized access",
    "Service disruption": "Service disruption: Extended maintenance 506",
    "Data corruption": "Data corruption: Integrity check",
    "Performance degradation": "Performance degradation: High CPU usage 808",
    "Disk space error": "Disk space error: Storage limit 12 000 MB",
    "Dependency failure": "Dependency failure: External API 1010",
}


def standard_patterns(spark: SparkSession) -> DataFrame:
    """Return the built-in patterns as a DataFrame."""
    return spark.createDataFrame(
        list(STANDARD_PATTERNS.items()), SCHEMAS["issue_patterns"]
    )


def read_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Read custom patterns from Parquet or a semicolon-delimited ``.csv`` file with a header."""
    reader = spark.read.schema(SCHEMAS["issue_patterns"])
    if path.endswith(".csv"):
        patterns = reader.csv(path, sep=";", header=True, mode="FAILFAST")
        return patterns.fillna("", ["issue_affiliate"])
    return reader.parquet(path)
