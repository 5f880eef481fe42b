"""Tables that jobs write beside their results, current-rate savings, and checks of the rate table."""

from __future__ import annotations

import pytest
from builders import at, orders, payload, quotes
from pyspark.sql import functions as F
from test_audits import HOUR, rate_rows, usd, write_tables

from fxsavings.plans import ingest, records, savings
from fxsavings.plans import rates as rate_jobs
from fxsavings.sources.rate_table import ConstraintViolation


def test_archives_and_reports_are_written(spark, scratch_dir):
    """Topics with a stored copy and a record that isn't JSON."""
    order = orders().add(1, payload(1, "p", 1.0, "EUR"), at(0)).add(2, b"{", at(1))
    order.rows.append(order.rows[0])
    tables = write_tables(spark, f"{scratch_dir}/t", order, quotes(), usd((0, "1"), (1, "2")))
    records.write_quarantine(spark, tables, f"{scratch_dir}/bad")
    assert [r.offset for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [1]
    records.write_dedup_archive(spark, tables, f"{scratch_dir}/once")
    assert spark.read.parquet(f"{scratch_dir}/once").where("topic = 'orders'").count() == 2
    rate_jobs.write_compacted_topic(spark, tables, f"{scratch_dir}/compact")
    assert [b'"2"' in bytes(r.value) for r in spark.read.parquet(f"{scratch_dir}/compact").collect()] == [True]
    lines = spark.createDataFrame([("a/orders.txt", 1, "1,x"), ("a/orders.txt", 2, "no comma")], "path string, line_number long, value string")
    for _ in range(2):
        ingest.write_line_records(ingest.ingest_lines(lines), f"{scratch_dir}/topics")
    assert [(bytes(r.key), r.topic) for r in spark.read.parquet(f"{scratch_dir}/topics").collect()] == [(b"1", "orders")] * 2


def test_current_rates_replace_those_in_force(spark, scratch_dir):
    """Two orders with quotes of 50 USD; the rate doubles between them, and GBP loses its rate."""
    order, quote = orders(), quotes()
    for i in range(2):
        order.add(i, payload(i, "p", 100.0, "EUR"), at(i * HOUR))
        quote.add(i, payload(i, "q", 50.0, "USD"), at(i * HOUR)).add(i, payload(i, "q", 50.0, "GBP"), at(i * HOUR))
    rate = usd((-HOUR, "0.5"), (HOUR // 2, "1")).rate("GBP", "EUR", "3", at(-HOUR)).rate("GBP", "EUR", None, at(HOUR // 2))
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, rate)
    amounts = lambda df: sorted((r.key, str(r.savingAmount)) for r in df.collect())
    assert amounts(savings.order_savings(spark, tables)) == [(0, "-50.00"), (0, "75.00"), (1, "50.00")]
    assert amounts(savings.order_savings_current_rates(spark, tables)) == [(0, "50.00"), (1, "50.00")]
    assert savings.quotes_in_eur_current(spark, tables).count() == 2
    assert {r.key for r in savings.rate_choice_divergence(spark, tables).collect()} == {0}


def test_rate_table_constraints(spark, scratch_dir):
    good = rate_rows(spark, (1, "USD", "0.5", 1), (2, "GBP", "1", 1))
    repeated = rate_rows(spark, (1, "USD", "0.5", 1), (1, "GBP", "1", 1))
    nameless = good.withColumn("FROM_CURRENCY", F.when(F.col("ID") > 1, F.col("FROM_CURRENCY")))
    for name, table in (("good", good), ("repeated", repeated), ("nameless", nameless)):
        table.write.parquet(f"{scratch_dir}/{name}/exchange_rate.parquet")
    assert ingest.rate_table_scan(spark, f"{scratch_dir}/good").count() == 2
    for name, broken in (("repeated", r"unique\(ID\)"), ("nameless", r"not_null\(FROM_CURRENCY\)")):
        with pytest.raises(ConstraintViolation, match=broken):
            ingest.rate_table_scan(spark, f"{scratch_dir}/{name}")
