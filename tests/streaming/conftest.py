"""Fixtures for a landing directory and a streaming job that is restarted for each input batch."""

import uuid

import pyarrow.parquet as pq
import pytest

from signalbox.sources.tables import SCHEMAS
from signalbox.streaming.running import StreamRun, read_source_stream
from tests.building import make_arrow_table


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "job"), state_partitions=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a table's landing directory and reads it as a stream."""

    def write_and_read_stream(table_name, rows, **options):
        landing_dir = tmp_path / "inbox" / table_name
        landing_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            staging_file = tmp_path / f"{uuid.uuid4()}.parquet"
            pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), staging_file)
            staging_file.rename(landing_dir / staging_file.name)
        return read_source_stream(spark, str(landing_dir), table_name, **options)

    return write_and_read_stream
