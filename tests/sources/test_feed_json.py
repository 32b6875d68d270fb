"""Tests for reading and writing feeds as multi-line JSON. The malformed files are synthetic."""

import pytest

from signalbox.plans.feeds import flatten_trips
from signalbox.sources.feed_json import read_feed, write_feed
from signalbox.sources.tables import read_documents
from tests.building import ZONE, make_document, make_feed_json, make_trip
from tests.comparing import assert_rows, rows


@pytest.mark.parametrize("feed", ["trips", "users"])
def test_json_round_trip_preserves_documents(spark, awkward_dir, tmp_path, feed):
    documents_df = read_documents(spark, awkward_dir, feed).drop("received_on")
    write_feed(documents_df, str(tmp_path / feed), "doc_id", n_files=3)
    reloaded_df = read_feed(spark, str(tmp_path / feed), feed, "doc_id")
    comparison_exprs = ["string(doc_id)", "date", f"to_json({feed})"]
    assert rows(reloaded_df.selectExpr(*comparison_exprs)) == rows(
        documents_df.selectExpr(*comparison_exprs)
    )


def test_generated_document_ids_are_unique_and_deterministic(spark, tmp_path, settings):
    for filename in ("a.json", "resent.json"):
        (tmp_path / filename).write_text(
            make_feed_json("trips", [make_document(0, [make_trip(), make_trip()])] * 2)
        )

    def read_trip_ids():
        return rows(
            flatten_trips(read_feed(spark, str(tmp_path), "trips"), ZONE).select(
                "trip_id"
            )
        )

    original_ids = read_trip_ids()
    assert len(set(original_ids)) == 8
    (tmp_path / "nothing.json").write_text("[]", encoding="utf-8-sig")
    settings({"spark.sql.shuffle.partitions": "1"})
    assert read_trip_ids() == original_ids


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    trips = [
        make_trip("Alder"),
        make_trip("Birch", platform="two"),
        make_trip("Cedar", platform=2.5),
    ]
    documents = [
        make_document(0, [*trips, make_trip("Elm", platform=[3])]),
        make_document(0, [make_trip("Fir")]),
    ]
    (tmp_path / "trips.json").write_text(make_feed_json("trips", documents))
    trips_df = flatten_trips(read_feed(spark, str(tmp_path), "trips"), ZONE)
    assert_rows(
        trips_df.select("station", "platform", "arr_delay"),
        [
            ("Alder", 1, 0),
            ("Birch", None, 0),
            ("Cedar", None, 0),
            ("Elm", None, 0),
            ("Fir", 1, 0),
        ],
    )
