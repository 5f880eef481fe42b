"""Building blocks shared by the savings jobs: decoded sides, converted quotes, pairs.

Column naming: order-side columns start with ``o_``, quote-side columns with
``q_``; both sides carry the record ``key``.  Catalyst prunes whatever a job
does not select, down to the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import JOIN_WINDOW_MS, TARGET_CURRENCY
from fxsavings.functions import money
from fxsavings.operators.asof import asof_lookup, current_lookup, rate_intervals
from fxsavings.operators.band_join import band_join
from fxsavings.operators.latest import latest_by_key
from fxsavings.sources.rate_changelog import decode_rate_changes, rate_changelog
from fxsavings.sources.topics import (
    decoded_view,
    distinct_records,
    joinable,
    order_events,
    quote_events,
    with_decoded_payload,
)

PAYLOAD = ["orderId", "providerCode", "amount", "currency"]


@dataclass
class Topics:
    """The three input topics of the savings job, as raw envelopes."""

    orders: DataFrame
    quotes: DataFrame
    rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> Topics:
        return cls(
            orders=order_events(spark, tables_dir),
            quotes=quote_events(spark, tables_dir),
            rates=rate_changelog(spark, tables_dir),
        )


def _side(envelopes: DataFrame, prefix: str, distinct: bool, message: bool = False) -> DataFrame:
    """Joinable decoded records with prefixed columns; optionally de-duplicated.

    ``message`` adds a digest of the value, which tells sendings of one message.
    """
    if distinct:
        envelopes = distinct_records(envelopes)
    digest = ["message"] if message else []
    if message:
        envelopes = envelopes.withColumn("message", F.md5("value"))
    return sided(with_decoded_payload(envelopes), prefix, *digest)


def sided(decoded: DataFrame, prefix: str, *more: str) -> DataFrame:
    """The joinable ones of ``decoded`` records, with the columns of one side of the join."""
    return joinable(decoded_view(decoded, *more)).select(
        F.col("key"),
        F.col("partition").alias(f"{prefix}partition"),
        F.col("offset").alias(f"{prefix}offset"),
        F.col("ts").alias(f"{prefix}ts"),
        F.unix_millis("ts").alias(f"{prefix}ms"),
        *[F.col(c).alias(f"{prefix}{c}") for c in [*PAYLOAD, *more]],
    )


def order_side(envelopes: DataFrame, distinct: bool = False, message: bool = False) -> DataFrame:
    """Orders that can join (non-null key and value), ``o_`` columns plus ``key``.

    Left with copies by default: the band join drops them inside its own
    partitioning.
    """
    return _side(envelopes, "o_", distinct, message)


def quote_side(envelopes: DataFrame, distinct: bool = False, message: bool = False) -> DataFrame:
    """Quotes that can join, ``q_`` columns plus ``q_key``."""
    return _side(envelopes, "q_", distinct, message).withColumnRenamed("key", "q_key")


def rate_changes(topics: Topics) -> DataFrame:
    return decode_rate_changes(topics.rates)


def current_rates_of(changes: DataFrame) -> DataFrame:
    """Current rate per pair: highest offset wins, a winning tombstone deletes the pair."""
    return latest_by_key(
        changes,
        keys=["FROM_CURRENCY", "TO_CURRENCY"],
        order=["offset", "partition"],
        values=["RATE", "ts"],
        deleted="is_delete",
    ).select("FROM_CURRENCY", "TO_CURRENCY", "RATE", F.col("ts").alias("updated_at"))


def _with_parsed_rate(rates: DataFrame) -> DataFrame:
    """Parse each rate text once, on the (small) rate side: ``rate_num``."""
    return rates.withColumn("rate_num", money.rate_value(F.col("RATE")))


def _with_conversion(looked_up: DataFrame) -> DataFrame:
    reason = F.when(F.col("rate").isNull(), F.lit(money.BAD_RATE)).when(
        F.col("q_amount").isNull(), F.lit(money.NULL_AMOUNT)
    )
    return (
        looked_up.withColumnRenamed("rate_num", "rate")
        .withColumn("q_amount_eur", F.col("q_amount") * F.col("rate"))
        .withColumn("conversion_error", reason.otherwise(F.lit(None).cast("string")))
    )


def convert_quotes_asof(
    quotes: DataFrame, changes: DataFrame, target: str = TARGET_CURRENCY, how: str = "inner"
) -> DataFrame:
    """Quotes with the rate in force at their time (``rate``, ``q_amount_eur``).

    ``conversion_error`` is ``bad_rate`` or ``null_amount`` for quotes that
    matched a rate but cannot be converted.
    """
    return convert_quotes_in(quotes, rate_intervals(changes), target, how)


def convert_quotes_in(quotes: DataFrame, periods: DataFrame, target: str = TARGET_CURRENCY, how: str = "inner", at: str = "q_ts") -> DataFrame:
    """As :func:`convert_quotes_asof`, with the ``periods`` in which rates were in force; ``at`` names the time that counts."""
    looked_up = asof_lookup(quotes, _with_parsed_rate(periods), "q_currency", at, target, how=how, carry=("rate_num",))
    return _with_conversion(looked_up)


def convert_quotes_current(
    quotes: DataFrame, changes: DataFrame, target: str = TARGET_CURRENCY, how: str = "inner"
) -> DataFrame:
    """Quotes with the current rate of their pair, whatever their time."""
    return convert_quotes_at(quotes, current_rates_of(changes), target, how)


def convert_quotes_at(quotes: DataFrame, current: DataFrame, target: str = TARGET_CURRENCY, how: str = "inner") -> DataFrame:
    """Quotes converted at the one rate that ``current`` holds for their pair."""
    looked_up = current_lookup(quotes, _with_parsed_rate(current), "q_currency", target, how=how, carry=("rate_num",))
    return _with_conversion(looked_up)


def pair_records(
    orders: DataFrame,
    quotes: DataFrame,
    window_ms: int = JOIN_WINDOW_MS,
    distinct: bool = True,
) -> DataFrame:
    """Every (order, quote) with equal keys and times at most ``window_ms`` apart.

    Both ends are inclusive and the quote may come first.  Adds ``pair_ts``
    (the later of the two times) and ``gap_ms`` (quote minus order).
    """
    joined = band_join(
        orders,
        quotes,
        left_key="key",
        right_key="q_key",
        left_ms="o_ms",
        right_ms="q_ms",
        lower_ms=-window_ms,
        upper_ms=window_ms,
        bucket_ms=2 * window_ms if window_ms > 0 else 1000,
        distinct_left=distinct,
        distinct_right=distinct,
    )
    return joined.withColumn("pair_ts", F.greatest("o_ts", "q_ts")).withColumn(
        "gap_ms", F.col("q_ms") - F.col("o_ms")
    )


def with_saving(pairs: DataFrame) -> DataFrame:
    """Add ``saving`` (double), ``savingAmount`` (rounded) and ``exclusion``."""
    saving = F.col("o_amount") - F.col("q_amount_eur")
    exclusion = (
        F.when(F.col("conversion_error").isNotNull(), F.col("conversion_error"))
        .when(F.col("o_amount").isNull(), F.lit(money.NULL_AMOUNT))
        .when(money.round_saving(saving).isNull(), F.lit(money.NON_FINITE_SAVING))
    )
    return (
        pairs.withColumn("saving", saving)
        .withColumn("savingAmount", money.round_saving(saving))
        .withColumn("exclusion", exclusion)
    )


def savings_pairs(
    topics: Topics,
    window_ms: int = JOIN_WINDOW_MS,
    target: str = TARGET_CURRENCY,
    current: bool = False,
    messages: bool = False,
) -> DataFrame:
    """Pairs of orders and converted quotes that give a published saving.

    Quotes that cannot be converted and orders without an amount are removed
    before the join, so they never enter the shuffle.  ``messages`` adds the
    digests ``o_message`` and ``q_message`` of both values.
    """
    changes = rate_changes(topics)
    quotes = quote_side(topics.quotes, message=messages)
    converted = (
        convert_quotes_current(quotes, changes, target)
        if current
        else convert_quotes_asof(quotes, changes, target)
    )
    converted = converted.where(F.col("conversion_error").isNull())
    orders = order_side(topics.orders, message=messages).where(F.col("o_amount").isNotNull())
    pairs = with_saving(pair_records(orders, converted, window_ms))
    return pairs.where(F.col("exclusion").isNull())


def excluded_savings_pairs(
    topics: Topics,
    window_ms: int = JOIN_WINDOW_MS,
    target: str = TARGET_CURRENCY,
    current: bool = False,
) -> DataFrame:
    """Pairs that meet in the window and match a rate but give no saving, with the reason.

    Reasons: ``bad_rate`` (rate text not a number), ``null_amount`` (order or
    quote) and ``non_finite_saving``.
    """
    changes = rate_changes(topics)
    quotes = quote_side(topics.quotes)
    converted = (
        convert_quotes_current(quotes, changes, target)
        if current
        else convert_quotes_asof(quotes, changes, target)
    )
    pairs = with_saving(pair_records(order_side(topics.orders), converted, window_ms))
    return pairs.where(F.col("exclusion").isNotNull()).select(
        "key",
        "o_partition",
        "o_offset",
        "q_partition",
        "q_offset",
        "o_orderId",
        "o_providerCode",
        "o_amount",
        "q_amount",
        "rate_text",
        F.col("exclusion").alias("reason"),
    )


def record_columns() -> list[Column]:
    """The order and quote record of a pair."""
    return [
        F.col("o_partition").alias("order_partition"),
        F.col("o_offset").alias("order_offset"),
        F.col("q_partition").alias("quote_partition"),
        F.col("q_offset").alias("quote_offset"),
    ]


def saved_columns() -> list[Column]:
    """A savings pair in the layout of the savings table."""
    return [
        *record_columns(),
        F.col("key"),
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        F.col("savingAmount"),
        F.col("o_ts").alias("order_ts"),
    ]


def savings_rows(pairs: DataFrame) -> DataFrame:
    """The published columns of a savings pair."""
    return pairs.select(
        "key",
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        "savingAmount",
    )
