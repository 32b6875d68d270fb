"""Streaming jobs over the trip and booking feeds. Results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalbox.jobs.rail_loads import apply_line_load, read_completed_lines
from signalbox.plans.feeds import flatten_trips
from signalbox.plans.punctuality import is_hour_late
from signalbox.plans.refunds import STANDARD_POLICY, RefundPolicy
from signalbox.sources.loads import LoadStore
from signalbox.streaming.running import StreamRun

_BOARD_SCHEMA = (
    "station string, n_trips bigint, n_hour_late bigint, last_dep_time timestamp, "
    "last_train_no string, last_dep_delay bigint"
)


def start_refund_lines(
    trip_docs: DataFrame,
    booking_docs: DataFrame,
    run: StreamRun,
    zone: str,
    wait_days: int = 14,
    policy: RefundPolicy = STANDARD_POLICY,
) -> StreamingQuery:
    """Append a refund line once its booking and trip have arrived at most ``wait_days`` apart.

    Both sides are buffered in tables that each micro-batch is joined against. A stream-stream
    join would keep all bookings for a departure in one task's state; a batch join can split them.
    """

    def apply_load(store: LoadStore, batch_id: int, batch_df: DataFrame) -> None:
        feeds = batch_df.drop("users"), batch_df.drop("trips")
        apply_line_load(store, batch_id, *feeds, zone, wait_days, policy)

    return run.start(
        trip_docs.unionByName(booking_docs, allowMissingColumns=True), apply_load
    )


def read_refund_lines(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the refund lines written by ``start_refund_lines``."""
    return read_completed_lines(run.store(spark))


def start_station_board(
    trip_docs: DataFrame, run: StreamRun, zone: str
) -> StreamingQuery:
    """Maintain each station's punctuality totals and latest departure; see ``read_station_board``.

    The latest departure is chosen by actual departure time, regardless of when it was reported.
    Ties are broken by the highest document id, then by the highest position within the document.
    """
    trips = flatten_trips(trip_docs, zone, keep=["doc_id", "item_pos"])
    departure = F.struct("act_dep_time", "doc_id", "item_pos", "train_no", "dep_delay")
    board = (
        trips.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_if(is_hour_late()).alias("n_hour_late"),
            F.max(F.when(F.col("act_dep_time").isNotNull(), departure)).alias("latest"),
        )
        .select(
            "station",
            "n_trips",
            "n_hour_late",
            F.col("latest.act_dep_time").alias("last_dep_time"),
            F.col("latest.train_no").alias("last_train_no"),
            F.col("latest.dep_delay").alias("last_dep_delay"),
        )
    )
    return run.start(board, _upsert_stations)


def read_station_board(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the station board maintained by ``start_station_board``."""
    return run.store(spark).read("board", _BOARD_SCHEMA)


def _upsert_stations(store: LoadStore, batch_id: int, changed: DataFrame) -> None:
    """Upsert changed rows by station, treating the row with the most trips as the latest."""
    combined = store.read("board", _BOARD_SCHEMA).unionByName(changed)
    latest = combined.groupBy("station").agg(
        F.max_by(F.struct("*"), "n_trips").alias("row")
    )
    store.replace("board", latest.select("row.*"))
    store.commit(batch_id)
