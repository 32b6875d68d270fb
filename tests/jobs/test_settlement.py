"""Settlement job tests against hand-computed results. Corrupt input files are synthetic."""

from pyspark.sql import functions as F

from signalbox.jobs import settlement
from tests.building import (
    ZONE,
    time_at,
    make_booking,
    make_document,
    make_feed_json,
    make_df,
    make_trip,
)
from tests.comparing import assert_rows

FILES_SCHEMA = "file_id bigint, body string"

TRIP_FILES = [
    (
        1,
        make_feed_json(
            "trips", [make_document(0, [make_trip(late=10), make_trip("Birch")])]
        ),
    ),
    (
        2,
        make_feed_json(
            "trips",
            [
                make_document(0, [make_trip()], time_at(days=40)),
                make_document(0, [make_trip()], "soon"),
            ],
        ),
    ),
    (3, '[{"date": "Wed'),
]
BOOKING_FILES = [
    (
        4,
        make_feed_json(
            "users",
            [
                make_document(
                    0, [make_booking("ann"), 5, make_booking("bo", price=None)]
                )
            ],
        ),
    ),
    (5, make_feed_json("users", [make_document(0, [make_booking("ann", price=50.0)])])),
    (6, "[]"),
    (7, ""),
]


def test_reconciles_all_files_and_items_after_interrupted_run(spark, tmp_path, stop_at):
    file_dfs = make_df(spark, FILES_SCHEMA, TRIP_FILES), make_df(
        spark, FILES_SCHEMA, BOOKING_FILES
    )
    job_args = (*file_dfs, str(tmp_path), "2024-01-01", "2024-01-31", ZONE)
    with stop_at(settlement, "store_reports"):
        settlement.run_settlement_job(*job_args)
    assert len(list(tmp_path.glob("*/outcome=quarantined"))) == 2

    ledger_df, reports, quarantined_df = settlement.run_settlement_job(*job_args)
    assert_rows(
        ledger_df,
        [
            (1, "trips", False, 0, 0, 1, 1, 15.0),
            (2, "trips", False, 1, 1, 0, 0, 0.0),
            (3, "trips", True, 0, 0, 0, 0, 0.0),
            (4, "users", False, 0, 0, 1, 2, 10.0),
            (5, "users", False, 0, 0, 0, 1, 5.0),
            (6, "users", False, 0, 0, 0, 0, 0.0),
            (7, "users", True, 0, 0, 0, 0, 0.0),
        ],
    )
    assert_rows(
        reports.refunds, [("ann", "1:0:0", 50.0, 15.0), ("bo", "1:0:0", None, None)]
    )
    assert_rows(
        reports.weekdays.select("station", F.col("Wednesday.trips_cnt")), [("Alder", 3)]
    )
    assert_rows(quarantined_df.drop("feed"), [TRIP_FILES[2], BOOKING_FILES[3]])
