"""Jobs over the rate changelog: decoding, folding, history, audits and trends.

The changelog holds one record per captured rate-table row, keyed by
currency pair; a null value is a tombstone.  Its size follows the number of
rate changes (pairs x updates), never the order volume, which is why the
per-pair windows below are safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.config import ENVELOPE_COLUMNS, RATES_TOPIC, TARGET_CURRENCY, shared_work_dir
from fxsavings.functions import money
from fxsavings.functions.json_codec import encode_json_object
from fxsavings.functions.times import utc_day
from fxsavings.operators.asof import asof_lookup, rate_intervals
from fxsavings.operators.latest import latest_by_key
from fxsavings.plans.common import Topics, convert_quotes_asof, current_rates_of, quote_side
from fxsavings.sources.rate_changelog import (
    DECODED_RATE_COLUMNS,
    decode_rate_changes,
    rate_changelog,
    undecodable_rate_changes,
)
from fxsavings.sources.rate_history import history_account, keep_rate_history
from fxsavings.sources.rate_table import newest_row_per_pair, rate_table
from fxsavings.sources.topics import distinct_records

PAIR = ["FROM_CURRENCY", "TO_CURRENCY"]


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_rate_changes(rate_changelog(spark, tables_dir))


def rate_changelog_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change rows of the rate topic read from its first offset, tombstones kept."""
    return _changes(spark, tables_dir).select(*DECODED_RATE_COLUMNS)


def rate_changelog_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate records whose key or value is not the expected JSON, with the reason."""
    return undecodable_rate_changes(rate_changelog(spark, tables_dir))


def current_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rate per currency pair: the highest offset wins; a tombstone deletes."""
    return current_rates_of(_changes(spark, tables_dir))


def rate_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every published rate."""
    return rate_intervals(_changes(spark, tables_dir))


def rate_history_upkeep(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Apply the rate topic day by day to a stored history; returns what each day changed."""
    tables = keep_rate_history(spark, path or shared_work_dir(spark, "rate-history"), rate_changelog(spark, tables_dir))
    return history_account(tables)


DEFAULT_INSTANT = dt.datetime(2026, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def rates_in_force(intervals: DataFrame, instant: dt.datetime | str) -> DataFrame:
    t = F.lit(instant).cast("timestamp")
    return intervals.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    ).select(*PAIR, "RATE", "valid_from")


def rate_as_of_instant(
    spark: SparkSession, tables_dir: str, instant: dt.datetime | str = DEFAULT_INSTANT
) -> DataFrame:
    """Rates in force for every pair at ``instant`` (default 2026-03-15 12:00 UTC)."""
    return rates_in_force(rate_history_intervals(spark, tables_dir), instant)


def compact_topic(envelopes: DataFrame) -> DataFrame:
    """Keep only the latest record per key bytes (tombstones included), unchanged.

    Null keys are dropped.  Folding the compacted topic gives the same current
    rates as folding the full topic.
    """
    records = distinct_records(envelopes).where(F.col("key").isNotNull())
    return latest_by_key(
        records,
        keys=["key"],
        order=["offset", "partition"],
        values=["value", "topic", "timestamp", "timestampType"],
    ).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def rate_changelog_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate topic compacted to its latest record per key."""
    return compact_topic(rate_changelog(spark, tables_dir))


def write_compacted_topic(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the compacted rate topic as a new topic archive."""
    rate_changelog_compact(spark, tables_dir).write.parquet(out_path)


def rate_gaps(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest row of the rate table per pair against the current rate of the decoded changelog.

    ``status``: ``match``, ``differs``, ``missing_in_changelog`` or
    ``missing_in_table``.
    """
    table_side = newest_row_per_pair(table).select(*PAIR, F.col("RATE").alias("table_rate"))
    log_side = current_rates_of(changes).select(*PAIR, F.col("RATE").alias("changelog_rate"))
    joined = table_side.join(log_side, PAIR, "full_outer")
    status = (
        F.when(F.col("table_rate").isNull(), F.lit("missing_in_table"))
        .when(F.col("changelog_rate").isNull(), F.lit("missing_in_changelog"))
        .when(F.col("table_rate") == F.col("changelog_rate"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(*PAIR, "table_rate", "changelog_rate", status.alias("status"))


def capture_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency pairs of the rate table and the rate topic, and whether their rates agree."""
    return rate_gaps(rate_table(spark, tables_dir), _changes(spark, tables_dir))


def correcting_records(table: DataFrame, topic: DataFrame) -> DataFrame:
    """The records that bring the rate topic in line with the rate table, ready to be appended to it.

    Each goes to the partition of its pair's earlier records, behind its last offset;
    a pair without any goes where its key hashes.  A pair that the table no
    longer has gets a tombstone.  If nothing differs, there are none.
    """
    changes = decode_rate_changes(topic)
    wrong = rate_gaps(table, changes).where("status <> 'match'")
    ends = topic.groupBy("partition").agg(F.max("offset").alias("end"))
    last, newest = topic.agg(F.max("partition"), F.max("timestamp")).first()
    homes = changes.groupBy(*PAIR).agg(F.max("partition").alias("home"))
    partition = F.coalesce("home", F.pmod(F.xxhash64(*PAIR), F.lit((last or 0) + 1))).cast("int")
    placed = wrong.join(homes, PAIR, "left").withColumn("partition", partition).join(ends, "partition", "left")
    place = F.row_number().over(Window.partitionBy("partition").orderBy(*PAIR))  # a few rows: one a currency pair at most
    value = encode_json_object({**{c: F.col(c) for c in PAIR}, "RATE": F.col("table_rate")})
    return placed.select(
        *PAIR,
        encode_json_object({c: F.col(c) for c in PAIR}).alias("key"),
        F.when(F.col("table_rate").isNotNull(), value).alias("value"),
        F.lit(RATES_TOPIC).alias("topic"),
        "partition",
        (F.coalesce("end", F.lit(-1)) + place).cast("long").alias("offset"),
        (F.lit(newest).cast("timestamp") if newest else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def rate_resync(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Write the records that correct the rate topic to ``topic_path``, and return them."""
    path = topic_path or f"{shared_work_dir(spark, 'rate-resync')}/{RATES_TOPIC}"
    fixes = correcting_records(rate_table(spark, tables_dir), rate_changelog(spark, tables_dir)).persist()
    fixes.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)
    return fixes.select(*PAIR, "key", "value", "topic")


def rate_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: changes, deletions, distinct rate texts and the time span covered."""
    return (
        _changes(spark, tables_dir)
        .groupBy(*PAIR)
        .agg(
            F.count(F.when(~F.col("is_delete"), 1)).alias("changes"),
            F.count(F.when(F.col("is_delete"), 1)).alias("deletes"),
            F.count_distinct(F.when(~F.col("is_delete"), F.col("RATE"))).alias("distinct_rates"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def usable_rates(intervals: DataFrame) -> DataFrame:
    """Intervals whose rate text, trimmed, is a non-zero number, with ``rate``."""
    rate = money.rate_value(F.col("RATE"))
    return intervals.withColumn("rate", rate).where(F.col("rate").isNotNull() & (F.col("rate") != 0))


def rate_change_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change between consecutive usable rates of each pair, in offset order."""
    usable = usable_rates(rate_history_intervals(spark, tables_dir))
    by_pair = Window.partitionBy(*PAIR).orderBy("offset", "partition")
    return (
        usable.withColumn("prev_rate", F.lag("rate").over(by_pair))
        .withColumn("prev_ts", F.lag("valid_from").over(by_pair))
        .where(F.col("prev_rate").isNotNull())
        .select(
            *PAIR,
            "offset",
            F.col("valid_from").alias("ts"),
            "prev_ts",
            "prev_rate",
            "rate",
            (F.col("rate") / F.col("prev_rate") - 1).alias("change"),
        )
    )


def rate_text_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rates that are not numbers or are zero, and how many quotes need them."""
    topics = Topics.load(spark, tables_dir)
    intervals = rate_intervals(decode_rate_changes(topics.rates))
    rate = money.rate_value(F.col("RATE"))
    problems = intervals.withColumn(
        "problem",
        F.when(rate.isNull(), F.lit("not_numeric")).when(rate == 0, F.lit("zero")),
    ).where(F.col("problem").isNotNull())
    quotes = quote_side(topics.quotes, distinct=True)
    needing = (
        asof_lookup(quotes, problems, "q_currency", "q_ts", TARGET_CURRENCY)
        .groupBy(F.col("rate_partition").alias("partition"), F.col("rate_offset").alias("offset"))
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
    return (
        problems.join(needing, ["partition", "offset"], "left")
        .select(
            "partition",
            "offset",
            *PAIR,
            "RATE",
            "problem",
            F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes"),
        )
        .withColumn("needed", F.col("quotes") > 0)
        .select("partition", "offset", *PAIR, "RATE", "problem", "needed", "quotes")
    )


TREND_ORIGIN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _days_since(ts_col, origin: dt.datetime):
    origin_ms = int(origin.timestamp() * 1000)
    return (F.unix_millis(ts_col) - F.lit(origin_ms)) / F.lit(86_400_000.0)


def rate_trend_fit(
    spark: SparkSession, tables_dir: str, origin: dt.datetime = TREND_ORIGIN
) -> DataFrame:
    """Least-squares line ``rate = intercept + slope * days`` per pair (at least 3 rates)."""
    usable = usable_rates(rate_history_intervals(spark, tables_dir)).withColumn(
        "x", _days_since(F.col("valid_from"), origin)
    )
    fit = usable.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("rate", "x").alias("slope"),
        F.regr_intercept("rate", "x").alias("intercept"),
        F.regr_r2("rate", "x").alias("_r2"),
        F.var_pop("rate").alias("_vy"),
    )
    return fit.where(F.col("n") >= 3).select(
        *PAIR,
        "n",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"),
    )


def rate_forecast(
    spark: SparkSession, tables_dir: str, lookback_days: int = 7, origin: dt.datetime = TREND_ORIGIN
) -> DataFrame:
    """Forecast of each pair's rate for the day after its last published rate.

    A least-squares line over the pair's usable rates of the last
    ``lookback_days`` before its last record, evaluated at noon of the next
    day; pairs with fewer than three such rates repeat their last rate.
    Columns: pair, last_ts, last_rate, forecast_day, forecast_rate, n, method.
    """
    usable = usable_rates(rate_history_intervals(spark, tables_dir)).withColumn(
        "x", _days_since(F.col("valid_from"), origin)
    )
    by_pair = Window.partitionBy(*PAIR)
    recent = usable.withColumn("_last_x", F.max("x").over(by_pair)).where(
        F.col("x") >= F.col("_last_x") - lookback_days
    )
    fit = recent.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("rate", "x").alias("slope"),
        F.regr_intercept("rate", "x").alias("intercept"),
        F.max_by(F.struct("valid_from", "rate"), F.struct("offset", "partition")).alias("last"),
    )
    forecast_day = F.date_add(utc_day(F.col("last.valid_from")), 1)
    noon = F.timestamp_seconds(F.unix_date(forecast_day).cast("long") * 86_400 + 43_200)  # UTC
    trend = F.col("intercept") + F.col("slope") * _days_since(noon, origin)
    use_trend = (F.col("n") >= 3) & F.col("slope").isNotNull()
    return fit.select(
        *PAIR,
        F.col("last.valid_from").alias("last_ts"),
        F.col("last.rate").alias("last_rate"),
        forecast_day.alias("forecast_day"),
        F.when(use_trend, trend).otherwise(F.col("last.rate")).alias("forecast_rate"),
        "n",
        F.when(use_trend, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )


def currency_conversion_paths(
    spark: SparkSession, tables_dir: str, target: str = TARGET_CURRENCY
) -> DataFrame:
    """Fewest current-rate conversions from each currency to ``target``, and how many shortest paths.

    A breadth-first search run backwards from ``target`` over the edges of the
    current rates (usable, non-zero rate texts), one join per level; the loop
    ends when a level adds no currency, so it runs at most once per currency.
    """
    current = current_rates(spark, tables_dir)
    edges = usable_rates(current).select(F.col("FROM_CURRENCY").alias("src"), F.col("TO_CURRENCY").alias("dst"))
    edges = edges.cache()
    nodes = (
        current.select(F.col("FROM_CURRENCY").alias("currency"))
        .union(current.select(F.col("TO_CURRENCY").alias("currency")))
        .distinct()
        .where(F.col("currency") != F.lit(target))
    )
    spark_ = current.sparkSession
    reached = spark_.createDataFrame([(target, 0, 1)], "currency string, hops int, paths long")
    frontier = reached
    level = 0
    while True:
        level += 1
        step = (
            frontier.join(edges, frontier.currency == edges.dst)
            .groupBy(F.col("src").alias("currency"))
            .agg(F.sum("paths").alias("paths"))
            .join(reached.select("currency"), "currency", "left_anti")
            .select("currency", F.lit(level).alias("hops"), "paths")
            .cache()
        )
        if step.count() == 0:
            break
        reached = reached.union(step).cache()
        frontier = step
    found = reached.where(F.col("currency") != F.lit(target))
    edges.unpersist()
    return nodes.join(found, "currency", "left").select(
        "currency", F.col("hops").cast("int"), F.col("paths").cast("long")
    )


def cross_rates(periods: DataFrame, target: str = TARGET_CURRENCY) -> DataFrame:
    """Each published rate to ``target`` beside the rates that other pairs imply at its time.

    ``via`` is ``target`` for the reverse pair, or the currency that a route of two pairs
    passes through.  A route counts if all its rates are in force and positive numbers.
    """
    positive = usable_rates(periods).where("rate > 0")
    checked = positive.where(F.col("TO_CURRENCY") == target).select("partition", "offset", "FROM_CURRENCY", "rate", F.col("valid_from").alias("at"))

    def in_force(events: DataFrame, legs: DataFrame, event: str, leg: Column, name: str) -> DataFrame:
        """Add the rate in force at ``at`` of the one of ``legs`` whose ``leg`` equals ``event``."""
        found = asof_lookup(events, legs.withColumns({"FROM_CURRENCY": leg, "TO_CURRENCY": F.lit(target)}), event, "at", target)
        return found.select(*events.columns, money.rate_value(F.col("rate_text")).alias(name))

    reverse = in_force(checked, positive.where(F.col("FROM_CURRENCY") == target), "FROM_CURRENCY", F.col("TO_CURRENCY"), "back")
    reverse = reverse.select(*checked.columns, F.lit(target).alias("via"), (1 / F.col("back")).alias("implied_rate"))

    first = positive.where((F.col("TO_CURRENCY") != target) & (F.col("TO_CURRENCY") != F.col("FROM_CURRENCY")))
    pair = F.to_json(F.array(*PAIR))
    routes = first.select("FROM_CURRENCY", F.col("TO_CURRENCY").alias("via"), pair.alias("first_pair")).distinct()
    legs = in_force(checked.join(routes, "FROM_CURRENCY"), first, "first_pair", pair, "first_rate")
    legs = in_force(legs, positive.where(F.col("TO_CURRENCY") == target), "via", F.col("FROM_CURRENCY"), "last_rate")
    through = legs.select(*checked.columns, "via", (F.col("first_rate") * F.col("last_rate")).alias("implied_rate"))
    return reverse.unionByName(through).drop("at").withColumn("ratio", F.col("rate") / F.col("implied_rate"))


def cross_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rates to euro against those implied by other pairs, with the number of quotes converted with them."""
    topics = Topics.load(spark, tables_dir)
    changes = decode_rate_changes(topics.rates)
    converted = convert_quotes_asof(quote_side(topics.quotes, distinct=True), changes).where("conversion_error is null")
    used = converted.groupBy(F.col("rate_partition").alias("partition"), F.col("rate_offset").alias("offset")).agg(F.count("*").alias("quotes"))
    found = cross_rates(rate_intervals(changes)).join(used, ["partition", "offset"], "left").na.fill(0, ["quotes"])
    return found.select("partition", "offset", "FROM_CURRENCY", "via", "rate", "implied_rate", "ratio", "quotes")
