"""The rate changelog topic: records keyed by currency pair, read from the start.

Each record's key is ``{"FROM_CURRENCY":…,"TO_CURRENCY":…}``; its value is
``{"FROM_CURRENCY":…,"TO_CURRENCY":…,"RATE":"…"}`` or null, a tombstone that
deletes the pair.  Rates stay text here; they are parsed only where a quote
needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import RATE_CHANGELOG, RATE_KEY_FIELDS, RATE_VALUE_FIELDS, table_path
from fxsavings.functions.json_codec import with_json_fields
from fxsavings.sources.topics import distinct_records, read_topic

DECODED_RATE_COLUMNS = [
    "partition",
    "offset",
    "ts",
    "FROM_CURRENCY",
    "TO_CURRENCY",
    "value_from",
    "value_to",
    "RATE",
    "is_delete",
]


def rate_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, RATE_CHANGELOG))


def with_decoded_rate(envelopes: DataFrame) -> DataFrame:
    """Add decoded key and value fields and ``error`` (narrow: no shuffle)."""
    decoded = with_json_fields(envelopes, "key", RATE_KEY_FIELDS, prefix="_k_", required=True)
    decoded = with_json_fields(decoded, "value", RATE_VALUE_FIELDS, prefix="_v_", required=True)
    key_error = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("_k_error").isNotNull(), F.concat(F.lit("key_"), F.col("_k_error")))
        .when(F.col("_k_is_null"), F.lit("null_key"))
    )
    value_error = F.when(
        F.col("_v_error").isNotNull(), F.concat(F.lit("value_"), F.col("_v_error"))
    )
    return decoded.select(
        *envelopes.columns,
        F.coalesce(key_error, value_error).alias("error"),
        F.col("timestamp").alias("ts"),
        F.col("_k_FROM_CURRENCY").alias("FROM_CURRENCY"),
        F.col("_k_TO_CURRENCY").alias("TO_CURRENCY"),
        F.col("_v_FROM_CURRENCY").alias("value_from"),
        F.col("_v_TO_CURRENCY").alias("value_to"),
        F.col("_v_RATE").alias("RATE"),
        F.col("_v_is_null").alias("is_delete"),
    )


def decode_rate_changes(envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed change rows, tombstones and offsets kept; undecodable records left out."""
    if distinct:
        envelopes = distinct_records(envelopes)
    return with_decoded_rate(envelopes).where(F.col("error").isNull()).select(*DECODED_RATE_COLUMNS)


def undecodable_rate_changes(envelopes: DataFrame, distinct: bool = True) -> DataFrame:
    """Changelog records whose key or value is not the expected JSON, with the reason."""
    if distinct:
        envelopes = distinct_records(envelopes)
    return (
        with_decoded_rate(envelopes)
        .where(F.col("error").isNotNull())
        .select("topic", "partition", "offset", "key", "value", F.col("error").alias("reason"))
    )
