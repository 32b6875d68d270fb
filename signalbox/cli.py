"""Command-line interface with one subcommand per job. Arguments are validated before Spark starts."""

import argparse
import configparser
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import parse_date_arg
from signalbox.jobs import (
    ingest,
    issue_loads,
    issues,
    rail_loads,
    refund_model,
    refunds,
)
from signalbox.jobs.booking_archive import archive_bookings
from signalbox.jobs.settlement import run_settlement_job
from signalbox.queries.catalog import named_queries
from signalbox.sources.database import Database, read_day_keys
from signalbox.sources.feed_json import read_feed
from signalbox.sources.files import read_whole_files
from signalbox.sources.loads import LoadStore
from signalbox.sources.patterns import read_patterns, standard_patterns
from signalbox.sources.reports import read_refund_report
from signalbox.sources.tables import FEED_FIELDS, read_table
from signalbox.streaming import log_files, logs, rail
from signalbox.streaming.running import StreamRun, read_source_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"signalbox {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    args.run(spark, args).show(truncate=60)


def _run_rail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the refund report and the station weekday report for a date range."""
    paths = (args.trips, args.bookings, args.output)
    return refunds.run_rail_job(
        spark, *paths, args.start_date, args.end_date, args.zone, args.id_field
    ).refunds


def _run_settlement(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write both rail reports and a ledger of all files, quarantining malformed files."""
    feeds = (read_whole_files(spark, path) for path in (args.trips, args.bookings))
    return run_settlement_job(
        *feeds, args.output, args.start_date, args.end_date, args.zone
    ).ledger


def _run_archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive booking_docs with names encrypted using day_keys, and show bookings without a key."""
    tables = (
        read_table(spark, args.tables, name) for name in ("booking_docs", "day_keys")
    )
    return archive_bookings(*tables, args.output).without_key


def _run_backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the refund history month by month, skipping completed months."""
    trip_docs = read_feed(spark, args.trips, "trips", args.id_field)
    booking_docs = read_feed(spark, args.bookings, "users", args.id_field)
    month_range = (args.first_month, args.last_month)
    refunds.backfill_refunds(
        trip_docs,
        booking_docs,
        args.output,
        *month_range,
        args.zone,
        args.months_per_run,
    )
    return refunds.read_refund_history(spark, args.output)


def _run_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the daily issue counts and the list of critical issues from CSV logs."""
    options = {"multi_line": args.multi_line, "zone": args.local_zone}
    critical_issues = issues.run_log_job(
        args.logs, _load_patterns(spark, args), args.output, **options
    )
    if n_rejected := issues.rejected_logs(spark, args.output).count():
        print(
            f"Unreadable records: {n_rejected}, stored in {args.output}/rejected_logs"
        )
    return critical_issues


def _run_training(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the refund model on a refund report, and save it with its predictions and fit summary."""
    return refund_model.run_model_job(spark, args.report, args.output).fit


def _run_scoring(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a refund report with a stored model."""
    report = read_refund_report(spark, args.report)
    return refund_model.run_scoring_job(report, args.model, args.output)


def _ingest_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV log files into a typed table, and show the quarantined lines."""
    return ingest.ingest_log_folder(spark, args.files, args.output).quarantined


def _ingest_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON trip files into a typed table, and show the quarantined files."""
    files = read_whole_files(spark, args.files)
    return ingest.ingest_trip_files(files, args.output, args.zone).quarantined


def _ingest_bookings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON booking files into a typed table, and show the quarantined files."""
    return ingest.ingest_booking_files(
        read_whole_files(spark, args.files), args.output
    ).quarantined


def _check_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate a feed's JSON files, and show those that must be resent."""
    files = read_whole_files(spark, args.files).withColumn("feed", F.lit(args.feed))
    return ingest.check_feed_files(files, args.output).quarantined.drop("body")


def _import_keys(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the daily keys from a database into a new Parquet table, and count them per day."""
    config = configparser.ConfigParser(interpolation=None)
    config.optionxform = str
    with open(args.config, encoding="utf-8") as file:
        config.read_file(file)
    properties = dict(config["database"])
    url = properties.pop("url")
    table = properties.pop("table")
    read_day_keys(spark, Database(url, properties), table).write.parquet(args.output)
    return spark.read.parquet(args.output).groupBy("ecription_date").count()


def _load_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge one load of app_logs into the stored daily issue counts."""
    store = LoadStore(spark, args.output)
    new_logs = read_table(spark, args.tables, "app_logs")
    issue_loads.apply_log_load(
        store, args.load_no, new_logs, _load_patterns(spark, args)
    )
    return issue_loads.read_daily_counts(store)


def _load_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert one load of trip_docs into the table of current trips."""
    store = LoadStore(spark, args.output)
    trip_docs = read_table(spark, args.tables, "trip_docs")
    rail_loads.apply_trip_load(store, args.load_no, trip_docs, args.zone)
    return rail_loads.read_current_trips(store)


def _load_refunds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert one load of trip_docs and booking_docs into the stored refund report."""
    store = LoadStore(spark, args.output)
    feeds = (
        read_table(spark, args.tables, name) for name in ("trip_docs", "booking_docs")
    )
    rail_loads.apply_refund_load(store, args.load_no, *feeds, args.zone)
    return rail_loads.read_current_refund_report(store)


def _stream_dedup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate on-time app_logs records, and route late records to a separate output."""
    run = StreamRun(args.output, args.every)
    logs.start_log_dedup(
        _read_inbox_table(spark, args, "app_logs"), run
    ).awaitTermination()
    return logs.read_deduplicated_logs(spark, run)


def _stream_windows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count matches and users per issue in app_logs over five-minute tumbling windows."""
    run = StreamRun(args.output, args.every)
    patterns = _load_patterns(spark, args)
    logs.start_window_counts(
        _read_inbox_table(spark, args, "app_logs"), patterns, run
    ).awaitTermination()
    return logs.read_window_counts(spark, run)


def _stream_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the daily issue counts and critical issue alerts from app_logs."""
    run = StreamRun(args.output, args.every)
    patterns = _load_patterns(spark, args)
    stream = _read_inbox_table(spark, args, "app_logs")
    logs.start_daily_counts(stream, patterns, run, with_alerts=True).awaitTermination()
    return issue_loads.read_current_alerts(run.store(spark))


def _stream_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest log_files as they arrive, and summarise each file in a ledger."""
    run = StreamRun(args.output, args.every)
    log_files.start_log_file_ingest(
        _read_inbox_table(spark, args, "log_files"), run
    ).awaitTermination()
    return log_files.read_file_ledger(spark, run)


def _stream_refunds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Emit refund lines as trip_docs and booking_docs arrive."""
    run = StreamRun(args.output, args.every)
    feeds = (
        _read_inbox_table(spark, args, name) for name in ("trip_docs", "booking_docs")
    )
    rail.start_refund_lines(*feeds, run, args.zone).awaitTermination()
    return rail.read_refund_lines(spark, run)


def _stream_board(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each station's punctuality totals and latest departure as trip_docs arrive."""
    run = StreamRun(args.output, args.every)
    rail.start_station_board(
        _read_inbox_table(spark, args, "trip_docs"), run, args.zone
    ).awaitTermination()
    return rail.read_station_board(spark, run)


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    result = named_queries()[args.name](spark, args.tables)
    if args.save_to is None:
        return result
    result.write.parquet(args.save_to)
    return spark.read.parquet(args.save_to)


def _load_patterns(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_patterns(spark, args.patterns)
        if args.patterns
        else standard_patterns(spark)
    )


def _read_inbox_table(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return read_source_stream(
        spark, f"{args.inbox}/{table}", table, args.files_per_batch
    )


def _parse_date_arg(text: str) -> dt.date:
    try:
        return parse_date_arg(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _required_arg(help_text: str) -> dict:
    return {"required": True, "help": help_text}


_ARGUMENTS = {
    "start_date": {"type": _parse_date_arg, "help": "first day, as YYYY-MM-DD"},
    "end_date": {"type": _parse_date_arg, "help": "last day, as YYYY-MM-DD"},
    "first_month": {"help": "as YYYY-MM"},
    "last_month": {"help": "as YYYY-MM"},
    "load_no": {
        "type": int,
        "help": "number of the load; one that was applied is skipped",
    },
    "feed": {"choices": FEED_FIELDS},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "--trips": _required_arg("file or folder of the trip feed's JSON"),
    "--bookings": _required_arg("file or folder of the booking feed's JSON"),
    "--zone": _required_arg(
        "zone of the trip feed's times, such as +03:00 or Europe/Helsinki"
    ),
    "--logs": _required_arg("file or folder of CSV logs"),
    "--report": _required_arg("folder of a refund report"),
    "--model": _required_arg("folder of a stored model"),
    "--files": _required_arg("folder of delivered files"),
    "--config": _required_arg(
        "INI file whose [database] has url, table and connection properties"
    ),
    "--tables": _required_arg("folder of tables, each named like app_logs.parquet"),
    "--inbox": _required_arg(
        "folder with a subfolder per table, in which Parquet files land"
    ),
    "--output": _required_arg("folder to write to"),
    "--id-field": {"help": "field that identifies a document, if any"},
    "--months-per-run": {"type": int, "help": "stop after this many months"},
    "--patterns": {"help": "Parquet table or .csv file in place of the built-in list"},
    "--multi-line": {"action": "store_true", "help": "quoted fields may span lines"},
    "--local-zone": {
        "help": "zone of times without an offset; without it they are rejected"
    },
    "--every": {
        "help": "keep running, such as '1 minute'; else take what has arrived and end"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work a backlog off in portions of this size",
    },
    "--save-to": {"help": "new folder to store the whole result in, as Parquet"},
}

_FEED_ARGS = "--trips --bookings --zone --id-field"
_STREAM_ARGS = "--inbox --every --files-per-batch --output"

# Maps each subcommand to its handler and arguments. The handler's docstring is used as help text.
_COMMANDS = {
    "rail": (_run_rail, f"start_date end_date {_FEED_ARGS} --output"),
    "settle": (
        _run_settlement,
        "start_date end_date --trips --bookings --zone --output",
    ),
    "archive": (_run_archive, "--tables --output"),
    "backfill": (
        _run_backfill,
        f"first_month last_month {_FEED_ARGS} --months-per-run --output",
    ),
    "logs": (_run_logs, "--logs --patterns --multi-line --local-zone --output"),
    "train": (_run_training, "--report --output"),
    "score": (_run_scoring, "--report --model --output"),
    "ingest-logs": (_ingest_logs, "--files --output"),
    "ingest-trips": (_ingest_trips, "--files --zone --output"),
    "ingest-bookings": (_ingest_bookings, "--files --output"),
    "check-feed": (_check_feed, "feed --files --output"),
    "keys": (_import_keys, "--config --output"),
    "load-logs": (_load_logs, "load_no --tables --patterns --output"),
    "load-trips": (_load_trips, "load_no --tables --zone --output"),
    "load-refunds": (_load_refunds, "load_no --tables --zone --output"),
    "stream-dedup": (_stream_dedup, _STREAM_ARGS),
    "stream-windows": (_stream_windows, f"{_STREAM_ARGS} --patterns"),
    "stream-alerts": (_stream_alerts, f"{_STREAM_ARGS} --patterns"),
    "stream-files": (_stream_files, _STREAM_ARGS),
    "stream-refunds": (_stream_refunds, f"{_STREAM_ARGS} --zone"),
    "stream-board": (_stream_board, f"{_STREAM_ARGS} --zone"),
    "query": (_run_query, "name --tables --save-to"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalbox", description="Rail and log jobs on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="turn Spark's web page on"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
