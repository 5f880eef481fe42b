"""The order-savings jobs and the reports built on their pairs.

Each public function takes ``(spark, tables_dir)`` (plus optional
parameters) and returns a DataFrame; nothing is collected.  The flagship is
:func:`order_savings`: decode the three topics, convert each quote to euro at
the rate in force at its time, pair it with every order of the same record
key at most 30 s away, and round ``order amount - quote amount in euro``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import JOIN_WINDOW_MS, SAVING_TYPE, TARGET_CURRENCY, materialize, shared_work_dir
from fxsavings.functions.money import round_saving
from fxsavings.functions.times import utc_day, utc_hour
from fxsavings.operators.band_join import band_join
from fxsavings.plans.common import (
    Topics,
    convert_quotes_asof,
    convert_quotes_current,
    excluded_savings_pairs,
    order_side,
    pair_records,
    quote_side,
    rate_changes,
    saved_columns,
    savings_pairs,
    savings_rows,
)
from fxsavings.sources.savings_table import SavingsTable


def order_savings(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Saving on each order against each quote, converted at the rate in force at the quote's time.

    Columns: key, orderId, providerCode (the order's), savingAmount.  Every
    pair counts (m orders x n quotes); the order's currency is ignored.
    """
    return savings_rows(savings_pairs(Topics.load(spark, tables_dir), window_ms))


def order_savings_exclusions(
    spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS
) -> DataFrame:
    """Pairs left out of :func:`order_savings`: bad rate text, null amount or non-finite saving."""
    return excluded_savings_pairs(Topics.load(spark, tables_dir), window_ms)


def order_savings_current_rates(
    spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS
) -> DataFrame:
    """Order savings with every quote converted at the current rate of its pair."""
    return savings_rows(savings_pairs(Topics.load(spark, tables_dir), window_ms, current=True))


def _converted_quote_rows(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("conversion_error").isNull()).select(
        F.col("q_partition").alias("partition"),
        F.col("q_offset").alias("offset"),
        F.col("q_ts").alias("ts"),
        F.col("q_key").alias("key"),
        F.col("q_orderId").alias("orderId"),
        F.col("q_providerCode").alias("providerCode"),
        F.col("q_amount_eur").alias("amount"),
        F.lit(TARGET_CURRENCY).alias("currency"),
        "rate",
    )


def quotes_in_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joinable quote converted to euro at the rate in force at its own time."""
    topics = Topics.load(spark, tables_dir)
    quotes = quote_side(topics.quotes, distinct=True)
    return _converted_quote_rows(convert_quotes_asof(quotes, rate_changes(topics)))


def quotes_in_eur_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joinable quote converted to euro at the current rate of its pair."""
    topics = Topics.load(spark, tables_dir)
    quotes = quote_side(topics.quotes, distinct=True)
    return _converted_quote_rows(convert_quotes_current(quotes, rate_changes(topics)))


def _excluded_quote_rows(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("conversion_error").isNotNull()).select(
        F.col("q_partition").alias("partition"),
        F.col("q_offset").alias("offset"),
        F.col("q_ts").alias("ts"),
        F.col("q_key").alias("key"),
        F.col("q_currency").alias("currency"),
        "rate_text",
        F.col("conversion_error").alias("reason"),
    )


def quotes_in_eur_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that matched a rate but cannot be converted (bad rate text, null amount)."""
    topics = Topics.load(spark, tables_dir)
    quotes = quote_side(topics.quotes, distinct=True)
    return _excluded_quote_rows(convert_quotes_asof(quotes, rate_changes(topics)))


def quotes_in_eur_current_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that matched a current rate but cannot be converted."""
    topics = Topics.load(spark, tables_dir)
    quotes = quote_side(topics.quotes, distinct=True)
    return _excluded_quote_rows(convert_quotes_current(quotes, rate_changes(topics)))


def _pair_identity(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("o_partition").alias("order_partition"),
        F.col("o_offset").alias("order_offset"),
        F.col("q_partition").alias("quote_partition"),
        F.col("q_offset").alias("quote_offset"),
        "key",
        F.col("o_ts").alias("order_ts"),
        F.col("q_ts").alias("quote_ts"),
        "pair_ts",
    )


def order_quote_pairs(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """All (order, quote) record pairs with equal keys at most ``window_ms`` apart."""
    topics = Topics.load(spark, tables_dir)
    return _pair_identity(pair_records(order_side(topics.orders), quote_side(topics.quotes), window_ms))


def max_saving_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best saving per order record over all its pairs, with how many pairs reach it.

    Two partial aggregations: pairs per (order record, saving), then per
    order record the largest saving, the total count and the count at the
    largest saving.  No order's pairs are ever gathered in one place.
    """
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    per_value = pairs.groupBy("o_partition", "o_offset", "savingAmount").agg(
        F.count(F.lit(1)).alias("n"),
        F.any_value("key").alias("key"),
        F.any_value("o_orderId").alias("orderId"),
        F.any_value("o_providerCode").alias("providerCode"),
    )
    return per_value.groupBy("o_partition", "o_offset").agg(
        F.any_value("key").alias("key"),
        F.any_value("orderId").alias("orderId"),
        F.any_value("providerCode").alias("providerCode"),
        F.max("savingAmount").alias("best_saving"),
        F.sum("n").alias("quotes"),
        F.max_by("n", "savingAmount").alias("best_quote_providers"),
    ).select(
        F.col("o_partition").alias("partition"),
        F.col("o_offset").alias("offset"),
        "key",
        "orderId",
        "providerCode",
        "best_saving",
        "quotes",
        "best_quote_providers",
    )


def savings_by_provider_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of savings per order provider code (UTC day of the order time)."""
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    return (
        pairs.withColumn("day", utc_day(F.col("o_ts")))
        .groupBy("day", F.col("o_providerCode").alias("providerCode"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("savingAmount").cast(SAVING_TYPE).alias("total_saving"),
            F.count(F.when(F.col("savingAmount") < 0, 1)).alias("negative_pairs"),
            F.count_distinct("o_partition", "o_offset").alias("orders"),
        )
    )


def quote_provider_saving_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quoting provider: pairs, pairs with a positive saving, total and mean saving."""
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    return (
        pairs.groupBy(F.col("q_providerCode").alias("quote_providerCode"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count(F.when(F.col("savingAmount") > 0, 1)).alias("positive_pairs"),
            F.sum("savingAmount").cast(SAVING_TYPE).alias("total_saving"),
        )
        .withColumn("avg_saving", F.col("total_saving").cast("double") / F.col("pairs"))
    )


def savings_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and total of savings by the UTC day of the pair time."""
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    return (
        pairs.withColumn("day", utc_day(F.col("pair_ts")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("savingAmount").cast(SAVING_TYPE).alias("total_saving"),
            F.count(F.when(F.col("savingAmount") < 0, 1)).alias("negative_pairs"),
            F.count(F.when(F.col("savingAmount") == 0, 1)).alias("zero_pairs"),
            F.count_distinct("key").alias("distinct_keys"),
        )
    )


def savings_with_pair_time(pairs: DataFrame) -> DataFrame:
    """Savings rows with pair time and both records' identities (for keyed upserts)."""
    return pairs.select(
        "key",
        F.col("o_orderId").alias("orderId"),
        F.col("o_providerCode").alias("providerCode"),
        "savingAmount",
        "pair_ts",
        F.col("q_partition").alias("quote_partition"),
        F.col("q_offset").alias("quote_offset"),
        F.col("o_partition").alias("order_partition"),
        F.col("o_offset").alias("order_offset"),
    )


def latest_saving_per_key(rows: DataFrame) -> DataFrame:
    """The row with the greatest (pair_ts, quote record, order record) per key.

    Keeps the record identities beside the saving, so the table can take
    further batches by the same rule (see ``outputs.merge_latest``).
    """
    order = F.struct(
        "pair_ts", "quote_partition", "quote_offset", "order_partition", "order_offset"
    )
    kept = ["orderId", "providerCode", "savingAmount", "pair_ts",
            "quote_partition", "quote_offset", "order_partition", "order_offset"]
    return (
        rows.groupBy("key")
        .agg(F.max_by(F.struct(*kept), order).alias("w"))
        .select("key", *[F.col(f"w.{c}").alias(c) for c in kept])
    )


def savings_latest_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest saving per order key, as a consumer of the keyed output holds it."""
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    return latest_saving_per_key(savings_with_pair_time(pairs)).select(
        "key", "orderId", "providerCode", "savingAmount", "pair_ts"
    )


def rate_age_at_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the applied rate at each converted quote's time, in milliseconds."""
    topics = Topics.load(spark, tables_dir)
    converted = convert_quotes_asof(quote_side(topics.quotes, distinct=True), rate_changes(topics))
    return converted.where(F.col("conversion_error").isNull()).select(
        F.col("q_partition").alias("partition"),
        F.col("q_offset").alias("offset"),
        F.col("q_currency").alias("currency"),
        (F.col("q_ms") - F.unix_millis("rate_valid_from")).alias("age_ms"),
    )


def rate_choice_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose rounded saving differs between the as-of rate and today's current rate."""
    topics = Topics.load(spark, tables_dir)
    changes = rate_changes(topics)
    quotes = quote_side(topics.quotes)
    asof = convert_quotes_asof(quotes, changes).where(F.col("conversion_error").isNull())
    both = convert_quotes_current(
        asof.select(
            *[c for c in asof.columns if not c.startswith("rate") and c not in ("q_amount_eur", "conversion_error")],
            F.col("q_amount_eur").alias("q_amount_eur_asof"),
        ),
        changes,
    ).where(F.col("conversion_error").isNull())
    pairs = pair_records(order_side(topics.orders), both)
    asof_saving = round_saving(F.col("o_amount") - F.col("q_amount_eur_asof"))
    current_saving = round_saving(F.col("o_amount") - F.col("q_amount_eur"))
    return (
        pairs.select(
            F.col("o_partition").alias("order_partition"),
            F.col("o_offset").alias("order_offset"),
            F.col("q_partition").alias("quote_partition"),
            F.col("q_offset").alias("quote_offset"),
            "key",
            asof_saving.alias("asof_saving"),
            current_saving.alias("current_saving"),
        )
        .where(
            F.col("asof_saving").isNotNull()
            & F.col("current_saving").isNotNull()
            & (F.col("asof_saving") != F.col("current_saving"))
        )
        .withColumn(
            "difference", (F.col("current_saving") - F.col("asof_saving")).cast(SAVING_TYPE)
        )
    )


def quote_offset_histogram(spark: SparkSession, tables_dir: str, window_ms: int = 120_000) -> DataFrame:
    """Pairs per whole second of (quote time - order time), within +-``window_ms``."""
    topics = Topics.load(spark, tables_dir)
    pairs = pair_records(order_side(topics.orders), quote_side(topics.quotes), window_ms)
    return (
        pairs.groupBy(F.floor(F.col("gap_ms") / 1000).cast("int").alias("offset_s"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


DEFAULT_WIDTHS_S = (5, 10, 20, 30, 45, 60)


def window_width_sweep(
    spark: SparkSession, tables_dir: str, widths_s: tuple[int, ...] = DEFAULT_WIDTHS_S
) -> DataFrame:
    """Pairs, matched orders and matched keys for several join window widths.

    One band join at the widest window.  Its pairs are counted per order and
    width, these counts are added up per key, and those once more.
    """
    topics = Topics.load(spark, tables_dir)
    widths = [int(w) for w in sorted(set(widths_s))]
    pairs = pair_records(order_side(topics.orders), quote_side(topics.quotes), widths[-1] * 1000)
    within = [F.count(F.when(F.abs("gap_ms") <= w * 1000, 1)).alias(f"p{w}") for w in widths]
    per_order = pairs.groupBy("key", "o_partition", "o_offset").agg(*within)
    per_key = per_order.groupBy("key").agg(
        *[F.sum(f"p{w}").alias(f"p{w}") for w in widths],
        *[F.count(F.when(F.col(f"p{w}") > 0, 1)).alias(f"o{w}") for w in widths],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"{c}{w}"), F.lit(0)).alias(f"{c}{w}") for c in "po" for w in widths],
        *[F.count(F.when(F.col(f"p{w}") > 0, 1)).alias(f"k{w}") for w in widths],
    )
    stacked = ", ".join(f"{w}, p{w}, o{w}, k{w}" for w in widths)
    return totals.selectExpr(f"stack({len(widths)}, {stacked}) as (window_s, pairs, orders, keys)")


def join_fanout_by_key(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys producing the most order-quote pairs (ties by smaller key)."""
    topics = Topics.load(spark, tables_dir)
    orders = order_side(topics.orders).select("key", "o_partition", "o_offset", "o_ts", "o_ms")
    quotes = quote_side(topics.quotes).select("q_key", "q_partition", "q_offset", "q_ts", "q_ms")
    per_key_pairs = pair_records(orders, quotes).groupBy("key").agg(F.count(F.lit(1)).alias("pairs"))
    top = per_key_pairs.orderBy(F.desc("pairs"), F.asc("key")).limit(k)
    # Only the records of these few keys are counted, so nothing but the keys is broadcast.
    sides = orders.drop("o_ts", "o_ms").withColumn("is_order", F.lit(True)).union(quotes.drop("q_ts", "q_ms").withColumn("is_order", F.lit(False)))
    records = sides.join(F.broadcast(top), "key").distinct()
    count = lambda is_order: F.count_if(F.col("is_order") == F.lit(is_order))
    return records.groupBy("key", "pairs").agg(count(True).alias("orders"), count(False).alias("quotes")).select("key", "orders", "quotes", "pairs")


def saving_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of savings per quote currency."""
    pairs = savings_pairs(Topics.load(spark, tables_dir))
    q = F.percentile_approx(
        F.col("savingAmount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        pairs.groupBy(F.col("q_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "currency",
            "pairs",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def quote_delay_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of quote-minus-order gaps per order day."""
    topics = Topics.load(spark, tables_dir)
    pairs = pair_records(order_side(topics.orders), quote_side(topics.quotes))
    q = F.percentile_approx(F.col("gap_ms"), [0.05, 0.5, 0.95], accuracy)
    return (
        pairs.groupBy(utc_day(F.col("o_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select(
            "day",
            "pairs",
            F.col("q")[0].cast("long").alias("p05"),
            F.col("q")[1].cast("long").alias("p50"),
            F.col("q")[2].cast("long").alias("p95"),
        )
    )


def unmatched_orders(spark: SparkSession, tables_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Joinable orders without any saving, with ``no_quote`` or ``no_rate``.

    ``no_quote``: no joinable quote of the key within the window at all;
    ``no_rate``: quotes are there but none gives a saving.  One band join of
    the orders against every joinable quote (converted where a rate exists),
    then one aggregation per order record.
    """
    topics = Topics.load(spark, tables_dir)
    quotes = convert_quotes_asof(quote_side(topics.quotes), rate_changes(topics), how="left")
    pairs = band_join(
        order_side(topics.orders),
        quotes,
        left_key="key",
        right_key="q_key",
        left_ms="o_ms",
        right_ms="q_ms",
        lower_ms=-window_ms,
        upper_ms=window_ms,
        bucket_ms=2 * window_ms,
        how="left",
        distinct_left=True,
        distinct_right=True,
    )
    saving = F.col("o_amount") - F.col("q_amount_eur")
    gives_saving = (
        F.col("rate_text").isNotNull()
        & F.col("conversion_error").isNull()
        & F.col("o_amount").isNotNull()
        & round_saving(saving).isNotNull()
    )
    per_order = pairs.groupBy("o_partition", "o_offset").agg(
        F.any_value("o_ts").alias("ts"),
        F.any_value("key").alias("key"),
        F.any_value("o_orderId").alias("orderId"),
        F.any_value("o_providerCode").alias("providerCode"),
        F.count("q_key").alias("quotes_in_window"),
        F.count(F.when(gives_saving, 1)).alias("savings"),
    )
    return per_order.where(F.col("savings") == 0).select(
        F.col("o_partition").alias("partition"),
        F.col("o_offset").alias("offset"),
        "ts",
        "key",
        "orderId",
        "providerCode",
        F.when(F.col("quotes_in_window") > 0, F.lit("no_rate")).otherwise(F.lit("no_quote")).alias("reason"),
    )


def savings_in_range(
    topics: Topics, start: dt.datetime | str, end: dt.datetime | str, window_ms: int = JOIN_WINDOW_MS
) -> DataFrame:
    """Savings of orders with a time in ``[start, end)``, in the layout of the savings table.

    Quotes up to the window outside the range still pair, and rates from before
    ``start`` still apply.
    """
    low, high = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    window = F.expr(f"interval {window_ms / 1000} seconds")
    time = F.col("timestamp")
    near = Topics(
        orders=topics.orders.where((time >= low) & (time < high)),
        quotes=topics.quotes.where((time >= low - window) & (time <= high + window)),
        rates=topics.rates,
    )
    return savings_pairs(near, window_ms).select(*saved_columns())


def order_savings_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Compute the savings of orders in ``[start, end)`` anew and replace that range in the result table.

    ``start`` and ``end`` default to the first and last day of the orders,
    ``table_path`` to a new table.  Returns the rows of the range.
    """
    topics = Topics.load(spark, tables_dir)
    if start is None or end is None:
        days = [utc_day(f("o_ts")).cast("string") for f in (F.min, F.max)]
        low, high = order_side(topics.orders).agg(*days).first()
        start = start or f"{low or '1970-01-01'} 00:00:00 UTC"
        end = end or f"{high or '1970-01-01'} 00:00:00 UTC"
    table = SavingsTable(spark, table_path or shared_work_dir(spark, "savings-table"))
    table.replace_range(savings_in_range(topics, start, end), start, end)
    inside = (F.col("order_ts") >= F.lit(start).cast("timestamp")) & (F.col("order_ts") < F.lit(end).cast("timestamp"))
    return table.read().where(inside).select("key", "orderId", "providerCode", "savingAmount", "order_ts")


def quote_volume_by_currency_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly quotes per currency, and how many of them converted to euro."""
    topics = Topics.load(spark, tables_dir)
    quotes = quote_side(topics.quotes, distinct=True)
    looked = convert_quotes_asof(quotes, rate_changes(topics), how="left")
    converted = F.col("rate_text").isNotNull() & F.col("conversion_error").isNull()
    return (
        looked.groupBy(
            utc_hour(F.col("q_ts")).alias("hour"), F.col("q_currency").alias("currency")
        )
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count(F.when(converted, 1)).alias("converted"),
        )
    )


def classify_unconvertible(quotes: DataFrame, changes: DataFrame, target: str = TARGET_CURRENCY) -> DataFrame:
    """Joinable quotes (``q_`` columns) that do not convert, with the first reason that applies.

    ``null_currency``, ``no_pair`` (no record of the pair at all),
    ``no_rate_at_time``, ``bad_rate`` or ``null_amount``.  Works on batch and
    streaming quotes alike; the rate side is a static DataFrame.
    """
    looked = convert_quotes_asof(quotes, changes, target, how="left")
    pairs_known = (
        changes.where(F.col("TO_CURRENCY") == F.lit(target))
        .select(F.col("FROM_CURRENCY").alias("_pair_from"))
        .distinct()
    )
    reason = (
        F.when(F.col("q_currency").isNull(), F.lit("null_currency"))
        .when(F.col("_pair_from").isNull(), F.lit("no_pair"))
        .when(F.col("rate_text").isNull(), F.lit("no_rate_at_time"))
        .when(F.col("rate").isNull(), F.lit("bad_rate"))
        .when(F.col("q_amount").isNull(), F.lit("null_amount"))
    )
    return (
        looked.join(pairs_known, F.col("q_currency") == F.col("_pair_from"), "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            F.col("q_partition").alias("partition"),
            F.col("q_offset").alias("offset"),
            F.col("q_ts").alias("ts"),
            F.col("q_key").alias("key"),
            F.col("q_currency").alias("currency"),
            "reason",
        )
    )


def unconvertible_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joinable quotes that do not convert to euro, with the first reason that applies."""
    topics = Topics.load(spark, tables_dir)
    return classify_unconvertible(quote_side(topics.quotes, distinct=True), rate_changes(topics))


def saving_outliers(pairs: DataFrame, min_pairs: int = 20, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Flag savings far from the typical saving of their quote provider and quote currency.

    Robust score per group (quote providerCode, quote currency): the modified
    z-score ``0.6745 * (saving - median) / MAD``, with median and median
    absolute deviation from ``percentile_approx``.  A row is an outlier when
    its group has at least ``min_pairs`` pairs, a non-zero MAD and
    ``|score| > threshold``.  Group statistics are two partial aggregations
    (a hot group costs one row per input split) joined back by group key.
    """
    group = ["q_providerCode", "q_currency"]
    saving = F.col("savingAmount").cast("double")
    pairs = materialize(pairs)

    def attach(rows: DataFrame, stats: DataFrame) -> DataFrame:
        renamed = stats.select(*[F.col(c).alias(f"_g_{c}") for c in group], *[c for c in stats.columns if c not in group])
        cond = F.lit(True)
        for c in group:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        return rows.join(renamed, cond).drop(*[f"_g_{c}" for c in group])

    medians = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("group_pairs"),
        F.percentile_approx(saving, 0.5, accuracy).alias("median_saving"),
    )
    with_median = attach(pairs, medians)
    mads = with_median.groupBy(*group).agg(
        F.percentile_approx(F.abs(saving - F.col("median_saving")), 0.5, accuracy).alias("mad_saving")
    )
    scored = attach(with_median, mads)
    score = F.when(
        F.col("mad_saving") > 0,
        F.lit(0.6745) * (saving - F.col("median_saving")) / F.col("mad_saving"),
    )
    return scored.select(
        F.col("o_partition").alias("order_partition"),
        F.col("o_offset").alias("order_offset"),
        F.col("q_partition").alias("quote_partition"),
        F.col("q_offset").alias("quote_offset"),
        "key",
        F.col("q_providerCode").alias("quote_providerCode"),
        F.col("q_currency").alias("quote_currency"),
        "savingAmount",
        "group_pairs",
        "median_saving",
        "mad_saving",
        score.alias("robust_z"),
        (
            (F.col("group_pairs") >= min_pairs) & score.isNotNull() & (F.abs(score) > threshold)
        ).alias("is_outlier"),
    )


def saving_outlier_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every savings pair scored against its quote provider and currency, outliers flagged."""
    return saving_outliers(savings_pairs(Topics.load(spark, tables_dir)))
