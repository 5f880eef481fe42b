"""Record-level jobs over the order and quote topics: decoding, codecs and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.config import JOIN_WINDOW_MS, RECORD_FIELDS, materialize
from fxsavings.functions.json_codec import encode_json_object
from fxsavings.functions.keys import is_digit_text_key, key_from_long, key_length_ok, long_from_key
from fxsavings.functions.times import utc_hour
from fxsavings.sources.rate_changelog import rate_changelog
from fxsavings.sources.topics import (
    decode_records,
    distinct_records,
    event_time,
    joinable,
    order_events,
    quarantined_records,
    quote_events,
    record_copies,
)

PAYLOAD = list(RECORD_FIELDS)
DECODED = ["partition", "offset", "ts", "key", *PAYLOAD]


def _both_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_events(spark, tables_dir).unionByName(quote_events(spark, tables_dir))


def order_source_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders topic decoded with its fixed schema, one row per record."""
    return decode_records(order_events(spark, tables_dir)).select(*DECODED)


def quote_source_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider-codes topic of quotes decoded with its fixed schema, one row per record."""
    return decode_records(quote_events(spark, tables_dir)).select(*DECODED)


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and quote records that cannot be decoded, with raw bytes and the reason."""
    return quarantined_records(_both_topics(spark, tables_dir))


def write_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the quarantined records to their own table."""
    record_quarantine(spark, tables_dir).write.parquet(out_path)


def long_key_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary record keys as longs; keys of another length are left out (see the rejects)."""
    records = distinct_records(_both_topics(spark, tables_dir).select("topic", "partition", "offset", "key"))
    return records.where(key_length_ok(F.col("key"))).select(
        "topic", "partition", "offset", long_from_key(F.col("key")).alias("key_long")
    )


def long_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose non-null key is not eight bytes long."""
    records = distinct_records(_both_topics(spark, tables_dir).select("topic", "partition", "offset", "key"))
    return records.where(~key_length_ok(F.col("key"))).select(
        "topic", "partition", "offset", "key", F.octet_length("key").alias("key_bytes")
    )


def long_key_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders re-keyed by their payload orderId as 8 big-endian bytes."""
    decoded = decode_records(order_events(spark, tables_dir))
    return decoded.where(F.col("orderId").isNotNull()).select(
        "partition", "offset", "orderId", key_from_long(F.col("orderId")).alias("key")
    )


def encode_order_values(decoded: DataFrame) -> DataFrame:
    """Decoded records back to JSON topic values; a null record stays a null value."""
    value = encode_json_object({c: F.col(c) for c in PAYLOAD}, null_if=F.col("value_is_null"))
    return decoded.select("partition", "offset", value.alias("value"))


def order_record_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders encoded back into compact JSON values (the inverse of decoding)."""
    return encode_order_values(decode_records(order_events(spark, tables_dir)))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose record key and payload orderId are not both equal and non-null."""
    decoded = decode_records(_both_topics(spark, tables_dir))
    same = F.col("key").isNotNull() & F.col("orderId").isNotNull() & (F.col("key") == F.col("orderId"))
    return decoded.where(~same).select("topic", "partition", "offset", "key", "orderId")


def text_key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose 8-byte key is ASCII digits, read both as a binary long and as a number."""
    records = distinct_records(_both_topics(spark, tables_dir).select("topic", "partition", "offset", "key"))
    return records.where(is_digit_text_key(F.col("key"))).select(
        "topic",
        "partition",
        "offset",
        long_from_key(F.col("key")).alias("key_long"),
        F.col("key").cast("string").cast("long").alias("key_text_value"),
    )


def topic_archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record of the three archives, with how many copies were stored."""
    archives = _both_topics(spark, tables_dir).unionByName(rate_changelog(spark, tables_dir))
    return record_copies(archives)


def write_dedup_archive(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the de-duplicated archives, one folder per topic."""
    topic_archive_dedup(spark, tables_dir).drop("copies").write.partitionBy(
        "topic"
    ).parquet(out_path)


def event_time_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order and quote record with its event time (timestamp to the millisecond)."""
    records = distinct_records(_both_topics(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    return records.select("topic", "partition", "offset", event_time(F.col("timestamp")).alias("event_time"))


def drop_unjoinable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders and quotes that can take part in a join: non-null key and value."""
    decoded = joinable(decode_records(_both_topics(spark, tables_dir)))
    return decoded.select("topic", *DECODED)


def non_eur_orders(spark: SparkSession, tables_dir: str, currency: str = "EUR") -> DataFrame:
    """Decoded orders whose stated currency is not exactly ``currency`` (null included)."""
    decoded = decode_records(order_events(spark, tables_dir))
    return decoded.where(F.col("currency").isNull() | (F.col("currency") != F.lit(currency))).select(
        "partition", "offset", "key", "orderId", "amount", "currency"
    )


# Offsets per block of the running maximum below.  A block is one window
# partition; the table of block maxima has (records / block) rows.
LATENESS_BLOCK = 1_000_000


def late_records(
    envelopes: DataFrame,
    allowance_ms: int = 31_000,
    window_ms: int = JOIN_WINDOW_MS,
    block: int = LATENESS_BLOCK,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Records more than ``window + allowance`` older than the newest earlier record of their partition.

    The running maximum over offsets is computed in two levels so that no task
    holds a whole topic partition: per block of offsets a windowed running
    maximum, plus the maximum of all earlier blocks from a small table of
    block maxima.  ``earlier`` may give the newest time (``newest_ms``) per topic
    partition of records before these.
    """
    records = distinct_records(envelopes.select("topic", "partition", "offset", "timestamp")).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.unix_millis("timestamp").alias("ms"),
        F.floor(F.col("offset") / F.lit(block)).alias("block"),
    )
    block_max = records.groupBy("topic", "partition", "block").agg(F.max("ms").alias("block_max"))
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = block_max.select(
        "topic", "partition", "block", F.max("block_max").over(before).alias("prior_max")
    )
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prev = records.withColumn("in_block_max", F.max("ms").over(in_block)).join(
        prior, ["topic", "partition", "block"], "left"
    )
    newest_before = F.greatest("in_block_max", "prior_max")
    if earlier is not None:
        with_prev = with_prev.join(F.broadcast(earlier.select("topic", "partition", "newest_ms")), ["topic", "partition"], "left")
        newest_before = F.greatest("in_block_max", "prior_max", "newest_ms")
    return (
        with_prev.withColumn("newest_before", newest_before)
        .where(F.col("newest_before") - F.col("ms") > F.lit(window_ms + allowance_ms))
        .select("topic", "partition", "offset", "ts", (F.col("newest_before") - F.col("ms")).alias("lag_ms"))
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, allowance_ms: int = 31_000) -> DataFrame:
    """Order and quote records that arrived after newer records by more than 30 s + the allowance."""
    return late_records(_both_topics(spark, tables_dir), allowance_ms)


def heavy_hitter_keys(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Record keys carrying at least ``min_share`` of the quote records, with counts and share.

    One scan: counts per key bytes with map-side partial aggregation (so a hot
    key costs one row per input split in the shuffle), then a pass over the
    per-key counts for the total.
    """
    quotes = quote_events(spark, tables_dir).select("partition", "offset", "key")
    records = distinct_records(quotes).where(F.col("key").isNotNull())
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("est_count"))
    per_key = materialize(per_key)
    total = per_key.agg(F.sum("est_count")).first()[0] or 0
    return per_key.where(F.col("est_count") >= F.lit(min_share * total)).select(
        "key", "est_count", (F.col("est_count") / F.lit(float(total) if total else 1.0)).alias("share")
    )


def distinct_orders_per_hour_approx(
    spark: SparkSession, tables_dir: str, rsd: float = 0.005
) -> DataFrame:
    """Approximate number of distinct order keys per UTC hour (HyperLogLog++)."""
    records = order_events(spark, tables_dir).where(F.col("key").isNotNull())
    return records.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys")
    )
