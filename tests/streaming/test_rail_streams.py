"""Tests for the trip and booking streaming jobs."""

import dataclasses

from signalbox.sources.loads import LoadStore
from signalbox.streaming import rail
from tests.building import ZONE, time_at, make_booking, make_document, make_trip
from tests.comparing import assert_rows, rows


def test_refund_line_is_emitted_once_when_both_sides_arrive_within_join_window(
    spark, run, deliver
):
    def run_join(day_offset, trips, bookings):
        streams = [
            deliver(
                table_name,
                [
                    make_document(
                        day_offset, items, received=time_at(days=day_offset).date()
                    )
                ],
            )
            for table_name, items in [("trip_docs", trips), ("booking_docs", bookings)]
        ]
        rail.start_refund_lines(*streams, run, ZONE).awaitTermination()
        return rail.read_refund_lines(spark, run)

    early_bookings = [
        make_booking(price=None),
        make_booking("2", "Birch"),
        make_booking("3", "Cedar"),
    ]
    same_batch_match = ("0:0", "0:0", "1", None, None)
    assert_rows(run_join(0, [make_trip(late=10)], early_bookings), [same_batch_match])
    run_join(14, [make_trip("Birch", late=60)], [make_booking("4")])
    assert_rows(
        run_join(15, [make_trip("Cedar")], [make_booking("5")]),
        [
            same_batch_match,
            ("0:1", "14:0", "2", 100.0, 100.0),
            ("14:0", "0:0", "4", 100.0, 10.0),
        ],
    )


def test_bookings_with_skewed_join_key_are_split_across_tasks(
    spark, run, deliver, small_cluster_limits
):
    run = dataclasses.replace(run, state_partitions=8)
    for doc_id in range(8):
        bookings = [make_booking(str(i * 7_919)) for i in range(3_000)]
        booking_docs_df = deliver("booking_docs", [make_document(doc_id, bookings)])
    trip_docs_df = deliver("trip_docs", [make_document(0, [make_trip()])])
    rail.start_refund_lines(trip_docs_df, booking_docs_df, run, ZONE).awaitTermination()

    refund_lines_df = rail.read_refund_lines(spark, run)
    rows_per_file = [
        count
        for _, count in rows(refund_lines_df.groupBy("_metadata.file_path").count())
    ]
    assert sum(rows_per_file) == 24_000
    assert max(rows_per_file) <= 12_000


def test_out_of_order_reports_do_not_overwrite_latest_station_state(
    spark, run, deliver, stop_at
):
    def update_board(documents):
        rail.start_station_board(
            deliver("trip_docs", documents), run, ZONE
        ).awaitTermination()
        return rail.read_station_board(spark, run)

    latest_trip = make_trip(late=60, leaves_late=50, train_no="77")
    with stop_at(LoadStore, "commit", afterwards=True):
        update_board(
            [
                make_document(
                    10,
                    [
                        latest_trip,
                        make_trip("Birch", leaves_late=None),
                        make_trip(None),
                    ],
                )
            ]
        )
    assert_rows(
        update_board(
            [
                make_document(9, [make_trip(leaves_late=50)]),
                make_document(11, [make_trip(late=59)]),
            ]
        ),
        [
            ("Alder", 3, 1, time_at(3_000), "77", 3_000),
            ("Birch", 1, 0, None, None, None),
        ],
    )


def test_processing_time_trigger_picks_up_new_files(spark, run, deliver):
    run = dataclasses.replace(run, every="100 milliseconds", state_on_disk=False)
    query = rail.start_station_board(deliver("trip_docs", []), run, ZONE)
    try:
        for doc_id in (1, 2):
            deliver("trip_docs", [make_document(doc_id, [make_trip()])])
            while not run.store(spark).has(doc_id - 1):
                query.processAllAvailable()
            assert_rows(
                rail.read_station_board(spark, run).select("n_trips"), [(doc_id,)]
            )
    finally:
        query.stop()
