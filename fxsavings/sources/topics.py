"""Topic archives: reading, de-duplicating and decoding keyed records.

A topic is a table with the columns of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``).  Archives written by an at-least-once archiver may hold
the same record (same topic, partition and offset) more than once; those
copies are identical and count once.  Retries at new offsets are separate
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    ORDER_EVENTS,
    QUOTE_EVENTS,
    RECORD_FIELDS,
    table_path,
)
from fxsavings.functions.json_codec import with_json_fields
from fxsavings.functions.keys import key_length_ok, long_from_key

KEY_LENGTH = "key_length"

# How records are dealt out to tasks that decode them.
_TASKS_A_CORE = 4
_FEWEST_ROWS = 10_000
_MOST_ROWS = 500_000

# Columns of a decoded order or quote record.
DECODED_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "ts",
    "key",
    "orderId",
    "providerCode",
    "amount",
    "currency",
]


def spread(df: DataFrame) -> DataFrame:
    """Spread an archive with fewer splits than cores over all cores.

    Decoding is the costliest per-record step; an archive stored as one
    unsplittable file would otherwise decode in a single task.  Records are
    hashed on (partition, offset), which is deterministic for task retries
    without the sort a round-robin split needs.  Inputs that already have
    enough splits (any large archive) are left untouched, so this costs
    nothing at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "partition", "offset")
    return df


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch read of a topic archive, projected to the envelope columns.

    ``fmt`` may be any file format holding the envelope, or ``kafka`` with
    the usual ``kafka.bootstrap.servers`` / ``subscribe`` /
    ``startingOffsets`` options (``path`` is then ignored).
    """
    if fmt == "kafka":
        return spread(spark.read.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS))
    return spread(spark.read.format(fmt).options(**options).load(path).select(*ENVELOPE_COLUMNS))


def stream_topic(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Streaming read of a topic: a folder of envelope files, or Kafka."""
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*ENVELOPE_COLUMNS)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, ORDER_EVENTS))


def quote_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, QUOTE_EVENTS))


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset).

    Rows sharing (topic, partition, offset) are byte-identical copies, so a
    whole-row ``distinct`` is the same as keeping one row per identity.  It
    runs as a hash aggregate keyed by the row (no sort), partial before the
    shuffle, so copies inside one input split never cross the network.
    """
    return envelopes.distinct()


def evenly_distinct_records(envelopes: DataFrame, size: int) -> DataFrame:
    """As :func:`distinct_records`, for ``size`` rows with costly steps to follow, such as decoding.

    Left to itself, Spark merges the shuffled rows into about one partition a core.  One
    more than there are cores, and all of them wait for it.  Here every core gets several
    tasks, as long as none has very few or very many rows.
    """
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    tasks = min(size // _FEWEST_ROWS + 1, max(_TASKS_A_CORE * cores, size // _MOST_ROWS + 1))
    return envelopes.repartition(tasks, "partition", "offset").distinct()


def record_copies(envelopes: DataFrame) -> DataFrame:
    """One row per distinct record, with how many rows the archive holds for it."""
    return envelopes.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def with_decoded_payload(envelopes: DataFrame) -> DataFrame:
    """Add the decoded record key and payload (narrow: no shuffle).

    Adds ``key_long`` (null for null or wrongly sized keys), the four payload
    fields, ``value_is_null`` (null bytes or JSON ``null``) and ``error``,
    the first reason the record cannot be decoded, or null.
    """
    key_error = F.when(~key_length_ok(F.col("key")), F.lit(KEY_LENGTH))
    decoded = with_json_fields(envelopes, "value", RECORD_FIELDS, prefix="_p_")
    return decoded.select(
        *envelopes.columns,
        long_from_key(F.col("key")).alias("key_long"),
        F.coalesce(key_error, F.col("_p_error")).alias("error"),
        F.col("_p_is_null").alias("value_is_null"),
        *[F.col(f"_p_{name}").alias(name) for name in RECORD_FIELDS],
    )


def decoded_view(with_payload: DataFrame, *more: str) -> DataFrame:
    """Rows that decode, in the decoded-record layout, with the columns ``more`` names."""
    return with_payload.where(F.col("error").isNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
        F.col("key_long").alias("key"),
        *RECORD_FIELDS,
        "value_is_null",
        *more,
    )


def decode_records(envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Decode order or quote records; undecodable ones are left out.

    Output columns: topic, partition, offset, ts, key, orderId, providerCode,
    amount, currency, value_is_null.
    """
    if distinct:
        envelopes = distinct_records(envelopes)
    return decoded_view(with_decoded_payload(envelopes))


def quarantined_records(envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that cannot be decoded, with raw bytes and the reason."""
    if distinct:
        envelopes = distinct_records(envelopes)
    return (
        with_decoded_payload(envelopes)
        .where(F.col("error").isNotNull())
        .select("topic", "partition", "offset", "key", "value", F.col("error").alias("reason"))
    )


def joinable(decoded: DataFrame) -> DataFrame:
    """Decoded records that can take part in a join: non-null key and value."""
    return decoded.where(F.col("key").isNotNull() & ~F.col("value_is_null"))


def event_time(ts: Column) -> Column:
    """A record's event time: its timestamp truncated to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))
