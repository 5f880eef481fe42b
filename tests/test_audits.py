"""Audit, correction and load jobs on small hand-made topics, and their laws on whole tables."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from builders import at, orders, payload, quotes, rates
from pyspark.sql import functions as F

from fxsavings.config import RATE_TABLE_SCHEMA
from fxsavings.plans import audits, event_files, ingest, savings
from fxsavings.plans.rates import correcting_records, rate_gaps
from fxsavings.sources.rate_changelog import decode_rate_changes, rate_changelog
from fxsavings.sources.rate_table import rate_table

HOUR = 3_600_000
DAY = 24 * HOUR


def write_tables(spark, folder, order, quote, rate):
    """Topics as a tables folder."""
    for name, topic in (("order_events", order), ("quote_events", quote), ("rate_changelog", rate)):
        topic.frame(spark).write.parquet(f"{folder}/{name}.parquet")
    return folder


def usd(*changes):
    """USD rates at given times in milliseconds."""
    topic = rates()
    for ms, text in changes:
        topic.rate("USD", "EUR", text, at(ms))
    return topic


def one_pair_an_hour(hours, rate):
    order, quote = orders(), quotes()
    for i in range(hours):
        order.add(i, payload(i, "p", 100.0, "EUR"), at(i * HOUR))
        quote.add(i, payload(i, "q", 50.0, "USD"), at(i * HOUR + 1000), partition=1)
    return order, quote, rate


def test_lineage_explains_every_saving(spark, small_dir):
    rows = audits.savings_pair_lineage(spark, small_dir).collect()
    assert collections.Counter((r.key, r.orderId, r.providerCode, r.savingAmount) for r in rows) == collections.Counter(
        tuple(r) for r in savings.order_savings(spark, small_dir).collect()
    )
    known = {(r.partition, r.offset): r for r in spark.read.parquet(f"{small_dir}/rate_changelog.parquet").collect()}
    for r in rows:
        assert known[r.rate_partition, r.rate_offset].timestamp == r.rate_ts <= r.quote_ts
        assert abs(Decimal(r.order_amount - r.quote_amount_eur) - r.savingAmount) <= Decimal("0.00501")


def test_late_and_punctual_savings_are_all_savings(spark, small_dir):
    late = audits.late_savings_repair(spark, small_dir).collect()
    lineage = audits.savings_pair_lineage(spark, small_dir).collect()
    identity = lambda r: (r.order_partition, r.order_offset, r.quote_partition, r.quote_offset)
    assert len({identity(r) for r in late}) == len(late) > 0
    assert {identity(r) for r in late} < {identity(r) for r in lineage}


def test_messages_sent_again_count_once(spark, scratch_dir):
    order, quote, rate = one_pair_an_hour(2, usd((-HOUR, "1")))
    order.add(0, payload(0, "p", 100.0, "EUR"), at(0), partition=1)
    quote.add(0, payload(0, "q", 50.0, "USD"), at(1000))
    quote.add(0, payload(0, "q", 60.0, "USD"), at(1000))
    quote.rows.append(quote.rows[-1])  # stored twice: one record
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, rate)
    (day,) = audits.retry_overcount_daily(spark, tables).collect()
    assert tuple(day) == (dt.date(2026, 3, 10), 7, Decimal("330.00"), 3, Decimal("140.00"))


def test_retry_totals_equal_the_daily_totals(spark, small_dir):
    ours = {r.day: (r.pairs, r.total_saving) for r in audits.retry_overcount_daily(spark, small_dir).collect()}
    assert ours == {r.day: (r.pairs, r.total_saving) for r in savings.savings_daily_totals(spark, small_dir).collect()}


def test_old_rates_raise_one_alert_per_gap(spark, scratch_dir):
    order, quote, rate = one_pair_an_hour(12, usd((1000, "1"), (10 * HOUR, None)))
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, rate)
    (alert,) = audits.rate_gap_alerts(spark, tables).collect()
    assert (alert.offset, alert.stale_quotes, alert.RATE) == (0, 1, "1")  # the quote after exactly 8 hours is fresh
    zone = lambda t: t.astimezone(dt.timezone.utc)
    assert zone(alert.first_quote_ts) == zone(alert.last_quote_ts) == at(9 * HOUR + 1000) and zone(alert.next_ts) == at(10 * HOUR)


def rate_rows(spark, *rows):
    """Rate table rows from (id, from, rate, hour of the last update)."""
    return spark.createDataFrame([(i, at(0), f, "EUR", r, at(h * HOUR)) for i, f, r, h in rows], RATE_TABLE_SCHEMA)


def test_two_polls_add_up_to_one(spark, scratch_dir):
    rows = [(1, "USD", "0.5", 1), (2, "GBP", "1.1", 1), (3, "USD", "0.6", 1), (4, "usd", "0.7", 2), (2, "GBP", " 1,2", 3)]
    rate_rows(spark, *rows).write.parquet(f"{scratch_dir}/exchange_rate.parquet")
    whole = ingest.rate_ingestion(spark, scratch_dir)
    want = {("USD", "0.6"), ("GBP", " 1,2"), ("usd", "0.7")}
    assert {(r.FROM_CURRENCY, r.RATE) for r in whole.collect()} == want
    state = f"{scratch_dir}/state"
    part = ingest.rate_ingestion(spark, scratch_dir, upper=at(2 * HOUR), state_dir=state)
    assert {(r.FROM_CURRENCY, r.RATE) for r in part.collect()} == {("USD", "0.6"), ("GBP", "1.1")}
    rest = ingest.rate_ingestion(spark, scratch_dir, state_dir=state)
    assert {(r.FROM_CURRENCY, r.RATE) for r in rest.collect()} == want
    published = ingest.RateCapture(spark, state).changelog().collect()
    assert len(published) == 5
    usd_records = [bytes(r.value).decode() for r in published if b'"USD"' in bytes(r.key)]
    assert usd_records == [f'{{"FROM_CURRENCY":"USD","TO_CURRENCY":"EUR","RATE":"{r}"}}' for r in ("0.5", "0.6")]
    assert {bytes(r.key).decode() for r in published if r.ID == 4} == {'{"FROM_CURRENCY":"usd","TO_CURRENCY":"EUR"}'}


def test_files_of_one_folder_give_savings(spark, scratch_dir):
    rate_rows(spark, (1, "GBP", "1.17", 1), (2, "XXX", "bad", 1)).write.parquet(f"{scratch_dir}/exchange_rate.parquet")
    line = lambda key, amount, currency: f'{key},{{"orderId":7,"providerCode":"A","amount":{amount},"currency":"{currency}"}}'
    rows = [
        ("events/a/orders.txt", 1, line(7, 100.0, "EUR")),
        ("events/a/orders.txt", 1, line(7, 100.0, "EUR")),
        ("events/a/orders.txt", 2, "no comma"),
        ("events/a/orders.txt", 3, "7,null"),
        ("events/a/provider-codes.txt", 1, line(7, 80.0, "GBP")),
        ("events/a/provider-codes.txt", 2, line(7, 80.0, "EUR")),
        ("events/a/provider-codes.txt", 3, line(7, 80.0, "XXX")),
        ("events/b/provider-codes.txt", 1, line(7, 80.0, "GBP")),
    ]
    spark.createDataFrame(rows, "path string, line_number long, value string").write.parquet(f"{scratch_dir}/producer_lines.parquet")
    out = f"{scratch_dir}/out"
    (row,) = event_files.event_file_savings(spark, scratch_dir, out).collect()
    assert tuple(row) == ("events/a", 1, 1, 7, 7, "A", Decimal("6.40"))
    assert [r.reason for r in spark.read.parquet(f"{out}/excluded").collect()] == ["bad_rate"]
    assert [r.line_number for r in spark.read.parquet(f"{out}/rejected").collect()] == [2]
    assert spark.read.text(f"{out}/audit-log").count() == spark.read.parquet(f"{out}/optimized-orders").count() == 1


def test_foreign_orders_are_restated(spark, scratch_dir):
    order, quote = orders(), quotes()
    for i, currency in enumerate(("EUR", None, "USD", "eur", "GBP")):
        order.add(i, payload(i, "p", 100.0, currency), at(i * HOUR))
        quote.add(i, payload(i, "q", 50.0, "USD"), at(i * HOUR + 1000))
    rate = usd((-HOUR, "0.5"), (2 * HOUR + 500, "0.6")).rate("GBP", "EUR", "x", at(-HOUR))
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, rate)
    found = {r.order_currency: (r.order_amount_eur, str(r.published_saving), r.restated_saving) for r in audits.foreign_order_restatement(spark, tables).collect()}
    # The rate changes between the order in USD and its quote.
    assert found == {"USD": (50.0, "70.00", Decimal("20.00")), "eur": (None, "70.00", None), "GBP": (None, "70.00", None)}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_corrections_bring_the_rate_topic_in_line(spark, request, tables):
    tables = request.getfixturevalue(tables)
    """The topic misses its last days and one pair; another pair was deleted from the table."""
    table = rate_table(spark, tables).where("FROM_CURRENCY <> 'GBP'")
    topic = rate_changelog(spark, tables).where("timestamp < '2026-03-20' and not contains(cast(key as string), 'USD')")
    fixes = correcting_records(table, topic)
    assert fixes.count() == rate_gaps(table, decode_rate_changes(topic)).where("status <> 'match'").count() > 0
    mended = topic.unionByName(fixes.select(topic.columns)).checkpoint()
    assert mended.groupBy("partition", "offset").agg(F.countDistinct("key", "value").alias("n")).where("n > 1").isEmpty()
    assert rate_gaps(table, decode_rate_changes(mended)).where("status <> 'match'").isEmpty()
    assert correcting_records(table, mended).isEmpty()


def test_pairs_under_different_keys_are_found(spark, scratch_dir):
    keys = [(1, 1), (2, b"00000002"), (3, None), (b"abc", b"abc"), (5, 6), (b"00000007", b"00000007")]
    order, quote = orders(), quotes()
    for i, (order_key, quote_key) in enumerate(keys):
        order.add(order_key, payload(i, "p", 100.0, "EUR"), at(i * HOUR))
        quote.add(quote_key, payload(i, "q", 50.0, "USD"), at(i * HOUR + 30_000)).add(quote_key, payload(i, "q", 50.0, "USD"), at(i * HOUR + 30_001))
    order.rows.append(order.rows[1])  # stored twice: one record
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, usd((-HOUR, "1")))
    found = audits.miskeyed_savings(spark, tables).collect()
    assert sorted((r.orderId, r.cause, str(r.savingAmount)) for r in found) == [(i, c, "50.00") for i, c in ((1, "text_key"), (2, "null_key"), (3, "key_length"), (4, "other_key"))]


def test_miskeyed_pairs_are_not_published_ones(spark, small_dir):
    identity = lambda r: (r.order_partition, r.order_offset, r.quote_partition, r.quote_offset)
    lost = [identity(r) for r in audits.miskeyed_savings(spark, small_dir).collect()]
    published = {identity(r) for r in audits.savings_pair_lineage(spark, small_dir).collect()}
    assert len(set(lost)) == len(lost) > 0 and not published & set(lost)
