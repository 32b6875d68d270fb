"""Tests for archiving bookings with encrypted names. All names and keys are synthetic."""

import hashlib

from pyspark.sql import functions as F

from signalbox.jobs.booking_archive import archive_bookings
from signalbox.queries.bookings import (
    ENCRYPTION_STATUSES_SQL,
    booking_name_encryption_job,
)
from tests.building import time_at, make_booking, make_document, make_df
from tests.comparing import assert_matches_sql, assert_rows


def test_names_decrypt_with_smallest_daily_key_and_no_plaintext_is_stored(
    spark, tmp_path
):
    names = ["Zoë Quill", "Zoë Quill", "", None]
    documents = [make_document(1, [make_booking(full_name=name) for name in names])]
    documents += [
        make_document(2, [make_booking()], time_at(days=1)),
        make_document(3, [make_booking()], "soon"),
    ]
    keys = make_df(
        spark,
        "day_keys",
        [(key, time_at().date()) for key in ("key-b", "Key-é", "Key-é")],
    )
    archive = archive_bookings(
        make_df(spark, "booking_docs", documents), keys, str(tmp_path)
    )

    aes_key = F.lit(hashlib.sha256("Key-é".encode()).digest())
    decrypted = F.aes_decrypt(F.unhex("name_cipher"), aes_key, F.lit("GCM")).cast(
        "string"
    )
    expected = [(f"1:{position}", name) for position, name in enumerate(names)]
    assert_rows(
        archive.bookings.select("booking_id", decrypted),
        [*expected, ("2:0", None), ("3:0", None)],
    )
    assert_rows(
        archive.without_key.drop("booking_date"), [("2:0", "no_key"), ("3:0", "no_key")]
    )
    stored_text = str([output.collect() for output in archive])
    assert not any(
        text in stored_text for text in ("Quill", "Passenger", "Key-é", "key-b")
    )


def test_statuses_match_sql_and_nonces_are_unique(spark, any_dir):
    result = booking_name_encryption_job(spark, any_dir)
    assert_matches_sql(result.drop("name_cipher"), ENCRYPTION_STATUSES_SQL, any_dir)
    ciphertexts = [
        row.name_cipher for row in result.filter("status = 'encrypted'").collect()
    ]
    assert len({bytes.fromhex(ciphertext)[:12] for ciphertext in ciphertexts}) == len(
        ciphertexts
    )
    assert all(ciphertext == ciphertext.lower() for ciphertext in ciphertexts)
