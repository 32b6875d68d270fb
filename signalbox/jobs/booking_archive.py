"""Archive all bookings, encrypting passenger names with the daily key."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.plans.day_keys import with_encrypted_names
from signalbox.plans.feeds import flatten_bookings
from signalbox.sources.files import replace_table


class ArchiveResult(NamedTuple):
    """The two tables written by an archive run."""

    bookings: DataFrame
    without_key: DataFrame


def archive_bookings(
    booking_docs: DataFrame, day_keys: DataFrame, output_dir: str
) -> ArchiveResult:
    """Overwrite ``archived_bookings`` and ``bookings_without_key`` under ``output_dir``.

    Neither table contains encryption keys or plaintext names. Names without a key are omitted from
    the archive, so rerun the job once the missing keys have been issued.
    """
    encrypted = with_encrypted_names(flatten_bookings(booking_docs), day_keys)
    bookings = replace_table(encrypted, f"{output_dir}/archived_bookings")
    without_key = bookings.filter(~F.col("has_key")).select(
        "booking_id", "booking_date", "status"
    )
    return ArchiveResult(
        bookings, replace_table(without_key, f"{output_dir}/bookings_without_key")
    )
