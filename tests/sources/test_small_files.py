"""Tests for pattern list, report and whole-file I/O. The malformed report is synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from signalbox.sources.files import read_whole_files
from signalbox.sources.patterns import read_patterns
from signalbox.sources.reports import (
    REFUND_REPORT_SCHEMA,
    read_refund_report,
    write_report,
)
from signalbox.sources.tables import read_repartitioned_table
from tests.building import make_df
from tests.comparing import assert_rows, get_final_plan


def test_reads_patterns_from_csv(spark, tmp_path):
    path = tmp_path / "patterns.csv"
    path.write_text('issue_name;issue_affiliate\nJam;"Jam; tray 2"\nBare;\n')
    assert_rows(read_patterns(spark, str(path)), [("Jam", "Jam; tray 2"), ("Bare", "")])


def test_report_round_trip_preserves_nulls_leading_zeros_and_precision(spark, tmp_path):
    report_rows = [("007", "1:0", 0.1 + 0.2, -1e-9), (None, "1:1", None, None)]
    write_report(
        make_df(spark, REFUND_REPORT_SCHEMA, report_rows), str(tmp_path / "report")
    )
    assert_rows(
        read_refund_report(spark, str(tmp_path / "report")), report_rows, tolerance=0
    )


def test_malformed_report_raises(spark, tmp_path):
    (tmp_path / "part.json").write_text('{"user_id": "1", "trip')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_refund_report(spark, str(tmp_path)).collect()


def test_only_single_file_tables_are_repartitioned(spark, awkward_dir, tmp_path):
    single_file_df = read_repartitioned_table(spark, awkward_dir, "log_files")
    assert (
        single_file_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )

    single_file_df.write.parquet(str(tmp_path / "log_files.parquet"))
    assert "Exchange" not in get_final_plan(
        read_repartitioned_table(spark, str(tmp_path), "log_files")
    )


def test_reads_whole_file_as_single_row(spark, tmp_path):
    (tmp_path / "delivery.txt").write_bytes("a\r\n\né".encode())
    assert_rows(read_whole_files(spark, str(tmp_path)).select("body"), [("a\r\n\né",)])
