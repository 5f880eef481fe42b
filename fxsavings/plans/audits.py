"""Audits of published savings, and the jobs that correct them.

Savings can be wrong or missing for reasons outside the savings job: a record
came too late for the continuous join, a rate was published with a typing error,
or a producer sent a message twice.  These jobs trace such results, measure them
and repair the table of results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.config import RECORD_FIELDS, RESULTS_TOPIC, SAVING_TYPE, TARGET_CURRENCY, materialize
from fxsavings.functions.json_codec import with_json_fields
from fxsavings.functions.money import rate_value, round_saving
from fxsavings.functions.times import utc_day
from fxsavings.operators.asof import asof_lookup, rate_intervals
from fxsavings.plans.common import (
    Topics,
    convert_quotes_asof,
    order_side,
    pair_records,
    quote_side,
    rate_changes,
    record_columns,
    saved_columns,
    savings_pairs,
    with_saving,
)
from fxsavings.plans.records import late_records
from fxsavings.plans.savings_job import RESULT, SavingsJob, names, unseen
from fxsavings.sources.savings_table import RECORDS, SavingsTable
from fxsavings.sources.sinks import audit_lines, result_records

# Rates come every six hours; one that is older than this has missed an update.
FRESH_MS = 8 * 3_600_000


def savings_pair_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saving with the order, quote and rate records it was computed from."""
    return savings_pairs(Topics.load(spark, tables_dir)).select(
        *record_columns(),
        "rate_partition",
        "rate_offset",
        F.col("o_ts").alias("order_ts"),
        F.col("q_ts").alias("quote_ts"),
        F.col("rate_valid_from").alias("rate_ts"),
        "key",
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        F.col("o_amount").alias("order_amount"),
        F.col("q_providerCode").alias("quote_providerCode"),
        F.col("q_amount").alias("quote_amount"),
        F.col("q_currency").alias("quote_currency"),
        F.col("rate_text").alias("RATE"),
        F.col("q_amount_eur").alias("quote_amount_eur"),
        "savingAmount",
    )


def stale_conversions(topics: Topics, fresh_ms: int = FRESH_MS) -> DataFrame:
    """Converted quotes whose rate was published more than ``fresh_ms`` before them."""
    converted = convert_quotes_asof(quote_side(topics.quotes, distinct=True), rate_changes(topics))
    age = F.col("q_ms") - F.unix_millis("rate_valid_from")
    return converted.where(F.col("conversion_error").isNull() & (age > fresh_ms)).select(
        F.col("q_partition").alias("quote_partition"),
        F.col("q_offset").alias("quote_offset"),
        F.col("q_ts").alias("quote_ts"),
        F.col("q_currency").alias("FROM_CURRENCY"),
        F.col("rate_partition").alias("partition"),
        F.col("rate_offset").alias("offset"),
        F.col("rate_text").alias("RATE"),
        F.col("rate_valid_from").alias("rate_ts"),
        F.col("rate_valid_to").alias("next_ts"),
    )


def rate_gap_alerts(spark: SparkSession, tables_dir: str, fresh_ms: int = FRESH_MS) -> DataFrame:
    """One alert per rate record that quotes were converted with when it was too old."""
    stale = stale_conversions(Topics.load(spark, tables_dir), fresh_ms)
    return stale.groupBy("partition", "offset").agg(
        *[F.any_value(c).alias(c) for c in ("FROM_CURRENCY", "RATE", "rate_ts", "next_ts")],
        F.count(F.lit(1)).alias("stale_quotes"),
        F.min("quote_ts").alias("first_quote_ts"),
        F.max("quote_ts").alias("last_quote_ts"),
    )


def retry_overcount_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily savings as published, and with every message that was sent again counted once.

    Sendings of a message have equal key, value and time, so all their pairs
    give the same saving: one aggregation per pair of messages counts them.
    """
    pairs = savings_pairs(Topics.load(spark, tables_dir), messages=True)
    messages = ["key", "o_ts", "o_message", "q_ts", "q_message"]
    once = pairs.groupBy(*messages).agg(
        F.any_value("pair_ts").alias("pair_ts"),
        F.any_value("savingAmount").alias("saving"),
        F.count(F.lit(1)).alias("n"),
        F.sum("savingAmount").alias("total"),
    )
    return once.groupBy(utc_day(F.col("pair_ts")).alias("day")).agg(
        F.sum("n").alias("pairs"),
        F.sum("total").cast(SAVING_TYPE).alias("total_saving"),
        F.count(F.lit(1)).alias("pairs_once"),
        F.sum("saving").cast(SAVING_TYPE).alias("total_once"),
    )


def _late_savings(topics: Topics, allowance_ms: int) -> DataFrame:
    """Savings with a late order, a late quote or both, with the time of the order."""
    pairs = savings_pairs(topics).select(*saved_columns(), F.col("rate_text").alias("RATE"), "pair_ts")
    for side, records in (("order", topics.orders), ("quote", topics.quotes)):
        late = late_records(records, allowance_ms).select(
            F.col("partition").alias(f"{side}_partition"), F.col("offset").alias(f"{side}_offset"), F.lit(True).alias(f"{side}_late")
        )
        pairs = pairs.join(late, [f"{side}_partition", f"{side}_offset"], "left")
    both = F.col("order_late") & F.col("quote_late")
    late_side = F.when(both, "both").when(F.col("order_late"), "order").when(F.col("quote_late"), "quote")
    return pairs.withColumn("late_side", late_side).where(F.col("late_side").isNotNull())


_SAVED = [*RECORDS, "key", "orderId", "providerCode", "savingAmount"]


def late_savings_repair(spark: SparkSession, tables_dir: str, allowance_ms: int = 31_000) -> DataFrame:
    """Savings that the continuous job may have missed, and which side came too late."""
    return _late_savings(Topics.load(spark, tables_dir), allowance_ms).select(*_SAVED, "late_side")


def publish_late_savings(spark: SparkSession, tables_dir: str, job: SavingsJob) -> None:
    """Publish the late savings that ``job`` has not published, to all of its outputs at once.

    They count as published from then on: a second run finds none, even after a stop at any moment.
    """
    late = _late_savings(Topics.load(spark, tables_dir), 31_000).withColumn("step", F.lit(job.tables.step + 1))
    missing = unseen(late, job.results(), RECORDS).select(names(RESULT)).persist()
    records = result_records(missing).withColumn("topic", F.lit(RESULTS_TOPIC))
    job.tables.commit(add={"results": missing, "optimized-orders": records, "audit-log": audit_lines(missing)})
    missing.unpersist()


def _restated(topics: Topics) -> DataFrame:
    """Pairs whose quote met a bad rate, with the saving at the last good rate before it."""
    rate = rate_value(F.col("RATE"))
    good = rate.isNotNull() & (rate != 0)
    before = Window.partitionBy("FROM_CURRENCY", "TO_CURRENCY").orderBy("offset", "partition").rowsBetween(Window.unboundedPreceding, -1)
    bad = (
        rate_intervals(rate_changes(topics))
        .withColumn("used_rate", F.last(F.when(good, F.col("RATE")), ignorenulls=True).over(before))
        .where(~good)
    )
    quotes = quote_side(topics.quotes).where(F.col("q_amount").isNotNull())
    orders = order_side(topics.orders).where(F.col("o_amount").isNotNull())
    hit = asof_lookup(quotes, bad, "q_currency", "q_ts", TARGET_CURRENCY, carry=("used_rate",))
    at = lambda text: round_saving(F.col("o_amount") - F.col("q_amount") * rate_value(F.col(text)))
    return pair_records(orders, hit).select(
        *record_columns(),
        "key",
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        F.col("rate_text").alias("bad_rate"),
        "used_rate",
        at("rate_text").alias("published_saving"),
        at("used_rate").alias("restated_saving"),
        F.col("o_ts").alias("order_ts"),
    )


def bad_rate_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings spoilt by a rate that is zero or no number, restated with the last good rate."""
    return _restated(Topics.load(spark, tables_dir)).drop("order_ts")


def restate_savings(spark: SparkSession, tables_dir: str, table: SavingsTable) -> None:
    """Put the restated savings into ``table``; those without a good rate stay as they are."""
    restated = _restated(Topics.load(spark, tables_dir)).withColumnRenamed("restated_saving", "savingAmount")
    table.upsert(materialize(restated.where(F.col("savingAmount").isNotNull()).select(*_SAVED, "order_ts")))


def foreign_order_restatement(spark: SparkSession, tables_dir: str, target: str = TARGET_CURRENCY) -> DataFrame:
    """Savings whose order names another currency than ``target``, restated with its amount converted.

    The savings job takes every order's amount as euro.  Here the order converts like
    a quote, at the rate in force at its own time; without a usable rate the
    restated saving is null.
    """
    topics = Topics.load(spark, tables_dir)
    foreign = savings_pairs(topics).where(F.col("o_currency") != target).select(
        *record_columns(), "key", "o_orderId", "o_providerCode", "o_currency", "o_amount", "o_ts", "q_amount_eur", F.col("savingAmount").alias("published_saving")
    )
    rated = asof_lookup(foreign, rate_intervals(rate_changes(topics)), "o_currency", "o_ts", target, how="left")
    euro = F.col("o_amount") * rate_value(F.col("rate_text"))
    return rated.select(
        *RECORDS,
        "key",
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        F.col("o_currency").alias("order_currency"),
        euro.alias("order_amount_eur"),
        "published_saving",
        round_saving(euro - F.col("q_amount_eur")).alias("restated_saving"),
    )


def _by_payload_id(envelopes: DataFrame, prefix: str) -> DataFrame:
    """One side of the join with the payload's ``orderId`` as its key; the record's own key stays as ``raw``."""
    decoded = with_json_fields(envelopes, "value", RECORD_FIELDS, prefix="_p_").where("_p_error is null and _p_orderId is not null")
    return decoded.select(
        F.col("_p_orderId").alias("key"),
        F.col("key").alias(f"{prefix}raw"),
        *[F.col(c).alias(f"{prefix}{c}") for c in ("partition", "offset")],
        F.col("timestamp").alias(f"{prefix}ts"),
        F.unix_millis("timestamp").alias(f"{prefix}ms"),
        *[F.col(f"_p_{c}").alias(f"{prefix}{c}") for c in RECORD_FIELDS],
    )


def miskeyed_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Savings lost because an order and its quote name one ``orderId`` under different record keys, with the cause.

    Pairs under the same 8-byte key are left out: the savings job finds those.
    """
    topics = Topics.load(spark, tables_dir)
    orders = _by_payload_id(topics.orders, "o_").where("o_amount is not null")
    quotes = convert_quotes_asof(_by_payload_id(topics.quotes, "q_").withColumnRenamed("key", "q_key"), rate_changes(topics))
    pairs = with_saving(pair_records(orders, quotes.where("conversion_error is null"))).where("exclusion is null")
    keys = [F.col("o_raw"), F.col("q_raw")]
    either = lambda test: reduce(Column.__or__, map(test, keys))
    found_anyway = F.coalesce((keys[0] == keys[1]) & (F.octet_length(keys[0]) == 8), F.lit(False))
    cause = (
        F.when(either(lambda k: k.isNull()), "null_key")
        .when(either(lambda k: F.octet_length(k) != 8), "key_length")
        .when(either(lambda k: F.hex(k).rlike("^(3[0-9]){8}$")), "text_key")
        .otherwise("other_key")
    )
    return pairs.where(~found_anyway).select(
        *record_columns(),
        keys[0].alias("order_key"),
        keys[1].alias("quote_key"),
        cause.alias("cause"),
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        "savingAmount",
    )
