"""Fixtures shared by all tests."""

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from signalbox.sources.loads import LoadStore
from tests.awkward_tables import EDGE_CASE_ROWS, write_tables
from tests.random_tables import generate_random_rows

# Jobs on small inputs finish long before the JVM's optimising JIT compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_NULL_OUTPUT_STREAM = "java.io.OutputStream.nullOutputStream"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, with DST, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the rest of the test."""
    original_config = {}

    def set_config(overrides):
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_config.items():
        spark.conf.set(key, value)


@pytest.fixture
def small_cluster_limits(settings):
    """Lower Spark's size thresholds so that a few thousand rows get a terabyte-scale query plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def open_store(spark, tmp_path):
    """Return a function that reopens the test's store, simulating a later job run."""
    return lambda: LoadStore(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a job before a step, or after it with ``afterwards``."""

    @contextmanager
    def inject_failure(target, name, afterwards=False):
        original_step = getattr(target, name)

        def fail(*args):
            if afterwards:
                original_step(*args)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples):
    """Return the directory of the medium-sized sample tables."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Create a directory of small tables with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def random_dir(spark, tmp_path_factory):
    """Create a directory of small random tables with many tied values."""
    return write_tables(tmp_path_factory.mktemp("random"), generate_random_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "awkward_dir", "random_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case, random and empty datasets."""
    return request.getfixturevalue(request.param)
