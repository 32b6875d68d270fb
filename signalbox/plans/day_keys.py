"""Encrypt booking names with daily encryption keys and check key coverage of booking dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.functions.text import digest
from signalbox.operators.joins import skew_join


def key_coverage(bookings: DataFrame, day_keys: DataFrame) -> DataFrame:
    """Return the booking count, key count and ``status`` for each day with bookings or keys.

    The status is ``missing`` (no key), ``ambiguous`` (multiple distinct keys), ``unused`` (no
    bookings) or ``ok``. Key values are never included in the output.
    """
    booking_counts = (
        bookings.groupBy(F.col("booking_date").alias("day"))
        .agg(F.count("*").alias("n_bookings"))
        .filter(F.col("day").isNotNull())
    )
    key_counts = day_keys.groupBy(F.col("ecription_date").alias("day")).agg(
        F.count_distinct("encription_key").alias("n_keys")
    )
    status = (
        F.when(F.col("n_keys") == 0, "missing")
        .when(F.col("n_keys") > 1, "ambiguous")
        .when(F.col("n_bookings") == 0, "unused")
        .otherwise("ok")
    )
    return (
        booking_counts.join(key_counts, "day", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def with_encrypted_names(bookings: DataFrame, day_keys: DataFrame) -> DataFrame:
    """Replace ``full_name`` with the encrypted ``name_cipher``, and add ``status`` and ``has_key``.

    Names are encrypted with AES-256-GCM, using the SHA-256 digest of the smallest key for the
    booking date. ``name_cipher`` is the lowercase hex encoding of a random 12-byte nonce, the
    ciphertext and the authentication tag. It is set when the status is ``encrypted``, and null
    for ``no_name`` or ``no_key``.
    """
    daily_secrets = day_keys.groupBy(F.col("ecription_date").alias("booking_date")).agg(
        digest(F.min("encription_key")).alias("secret")
    )
    ciphertext = F.lower(F.hex(F.aes_encrypt("full_name", "secret", F.lit("GCM"))))
    status = F.when(F.isnull("full_name"), "no_name").when(F.isnull("secret"), "no_key")
    return skew_join(bookings, daily_secrets, ["booking_date"], "left").select(
        *(
            ciphertext.alias("name_cipher") if column == "full_name" else column
            for column in bookings.columns
        ),
        status.otherwise("encrypted").alias("status"),
        F.isnotnull("secret").alias("has_key"),
    )
