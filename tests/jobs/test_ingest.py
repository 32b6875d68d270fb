"""Tests for quarantine handling in the ingest jobs. The malformed files are synthetic."""

import gzip
import json
import random

from pyspark.sql import functions as F

from signalbox.jobs import ingest
from signalbox.plans.feed_quality import discover_schema
from signalbox.sources.feed_json import parse_feed_files
from signalbox.sources.files import read_whole_files
from signalbox.sources.log_csv import HEADER
from tests.building import (
    ZONE,
    make_booking,
    make_document,
    make_feed_json,
    make_df,
    make_trip,
)
from tests.comparing import assert_rows

MALFORMED_FILES = [
    (2, '[{"date": "Wed'),
    (3, " \n"),
    (4, "[{}, 5]"),
    (5, "[{}] [{}]"),
    (6, '["{}"]'),
]


def test_malformed_files_are_quarantined_unchanged(spark, tmp_path):
    valid_files = [
        (0, "[]"),
        (1, make_feed_json("trips", [make_document(1, [make_trip(platform="4")])])),
    ]
    files = make_df(
        spark, "file_id bigint, body string", [*valid_files, *MALFORMED_FILES]
    )
    trips, quarantined = ingest.ingest_trip_files(files, str(tmp_path), ZONE)
    assert_rows(trips.select("file_id", "station", "platform"), [(1, "Alder", None)])
    assert_rows(quarantined, MALFORMED_FILES)


def test_only_quarantined_files_retain_body(spark, tmp_path):
    mistyped = make_feed_json("users", [make_document(1, [make_booking(price="12")])])
    bodies = {"ok": "[]", "mistyped": mistyped, "malformed": "<html>", "empty": "\t"}
    files = make_df(
        spark, "feed_files", [(n, "users", b) for n, b in enumerate(bodies.values())]
    )
    accepted, quarantined = ingest.check_feed_files(files, str(tmp_path))
    assert_rows(accepted.select("status", "body"), [("ok", None)])
    assert_rows(quarantined.select("status", "body"), list(bodies.items())[1:])


def test_rerun_with_corrected_files_clears_quarantine(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})

    def ingest_and_count(body):
        outputs = ingest.ingest_log_files(
            make_df(spark, "log_files", [(1, body)]), str(tmp_path)
        )
        return [output.count() for output in outputs]

    assert ingest_and_count("1;a;\nx;b;") == [1, 1]
    assert ingest_and_count("1;a;\n2;b;") == [2, 0]


def test_log_files_split_across_tasks_match_whole_file_reads(spark, tmp_path, settings):
    rng = random.Random(5)
    input_dir = tmp_path / "files"
    templates = [
        "{};é;",
        '{};"a;b";2024-01-10T13:00:00Z',
        "x{};c;",
        '{};"cut off',
        "",
        HEADER,
    ]
    lines = (
        rng.choice(templates).format(n) + rng.choice(["\n", "\r\n"])
        for n in range(2_000)
    )
    body = "".join(lines).encode()
    input_dir.mkdir()
    (input_dir / "large.csv").write_bytes("\ufeff".encode() + body + b"last")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(body))
    (input_dir / "small.csv").write_text("\n\nthird")
    whole_result = ingest.ingest_log_files(
        read_whole_files(spark, str(input_dir)), str(tmp_path / "whole")
    )

    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    split_result = ingest.ingest_log_folder(
        spark, str(input_dir), str(tmp_path / "divided")
    )
    assert len(split_result.accepted.inputFiles()) > 10
    assert_rows(split_result.accepted, whole_result.accepted)
    assert_rows(split_result.quarantined, whole_result.quarantined)
    sentinel_lines = split_result.quarantined.filter(
        "line IN ('third', 'last')"
    ).select("line", "line_no")
    assert_rows(sentinel_lines, [("third", 3), ("last", 2_001)])


def test_empty_log_directory_produces_empty_outputs(spark, tmp_path):
    (tmp_path / "files").mkdir()
    outputs = ingest.ingest_log_folder(
        spark, str(tmp_path / "files"), str(tmp_path / "output")
    )
    assert [output.count() for output in outputs] == [0, 0]


def test_document_over_128_mib_is_read_in_full(spark, tmp_path):
    document = {
        "users": [{"full_name": "n" * 2**20}] * 130,
        "trips": [{"platform": "two"}],
    }
    (tmp_path / "large.json").write_text(json.dumps([document]))
    files = read_whole_files(spark, str(tmp_path / "large.json")).withColumn(
        "feed", F.lit("users")
    )
    output_dir = str(tmp_path / "output")

    # Run the jobs sequentially, since each needs many times the file size in memory.
    bookings = ingest.ingest_booking_files(files, output_dir).accepted
    assert_rows(bookings.groupBy(F.length("full_name")).count(), [(2**20, 130)])
    assert ingest.ingest_trip_files(files, output_dir, ZONE).accepted.count() == 1
    statuses = ingest.check_feed_files(files, output_dir).accepted
    assert_rows(statuses.select("status", "n_items"), [("ok", 130)])
    name_schema = discover_schema(parse_feed_files(files)).filter(
        "path = 'users[].full_name'"
    )
    assert_rows(name_schema.select("json_type", "n_values"), [("string", 130)])
