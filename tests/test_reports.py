"""Report queries checked against brute-force computations on the small tables."""

from __future__ import annotations

import collections
import math

import pandas as pd
from builders import at, orders
from explained import plan_text
from pyspark.sql import functions as F

from fxsavings.plans import records, savings
from fxsavings.plans.common import Topics, order_side, pair_records, quote_side, savings_pairs
from fxsavings.sources.topics import order_events, quote_events


def _pairs_pd(spark, tables_dir, window_ms):
    topics = Topics.load(spark, tables_dir)
    pairs = pair_records(order_side(topics.orders), quote_side(topics.quotes), window_ms)
    return pairs.select("key", "o_partition", "o_offset", "gap_ms").toPandas()


def test_window_width_sweep_matches_brute_force(spark, small_dir):
    got = {r.window_s: (r.pairs, r.orders, r.keys) for r in savings.window_width_sweep(spark, small_dir).collect()}
    pairs = _pairs_pd(spark, small_dir, 60_000)
    for w in (5, 10, 20, 30, 45, 60):
        within = pairs[pairs.gap_ms.abs() <= w * 1000]
        want = (len(within), len(within.groupby(["o_partition", "o_offset"])), within.key.nunique())
        assert got[w] == want


def test_offset_histogram_sums_to_pairs(spark, small_dir):
    hist = savings.quote_offset_histogram(spark, small_dir).toPandas()
    pairs = _pairs_pd(spark, small_dir, 120_000)
    want = collections.Counter((pairs.gap_ms // 1000).astype(int))
    assert dict(zip(hist.offset_s, hist.pairs)) == dict(want)


def test_heavy_hitters_match_exact_counts(spark, small_dir):
    quotes = quote_events(spark, small_dir).dropDuplicates(["partition", "offset"]).where(F.col("key").isNotNull())
    counts = quotes.groupBy("key").count().toPandas()
    total = counts["count"].sum()
    heavy = {bytes(k) for k, c in zip(counts.key, counts["count"]) if c >= 0.01 * total}
    got = {bytes(r.key): r.est_count for r in records.heavy_hitter_keys(spark, small_dir).collect()}
    assert set(got) == heavy
    for k, c in zip(counts.key, counts["count"]):
        if bytes(k) in got:
            assert abs(got[bytes(k)] - c) <= 0.001 * total


def _late_brute(frame: pd.DataFrame, limit: int) -> set:
    out = set()
    for (topic, part), g in frame.groupby(["topic", "partition"]):
        newest = None
        for off, ms in zip(g.offset, g.ms):
            if newest is not None and newest - ms > limit:
                out.add((topic, part, off, newest - ms))
            newest = ms if newest is None else max(newest, ms)
    return out


def test_late_records_match_brute_force_in_one_and_many_blocks(spark, small_dir):
    both = order_events(spark, small_dir).unionByName(quote_events(spark, small_dir))
    frame = (
        both.dropDuplicates(["topic", "partition", "offset"])
        .select("topic", "partition", "offset", F.unix_millis("timestamp").alias("ms"))
        .orderBy("topic", "partition", "offset")
        .toPandas()
    )
    want = _late_brute(frame, 61_000)
    for block in (1_000_000, 97):
        got = {(r.topic, r.partition, r.offset, r.lag_ms) for r in records.late_records(both, block=block).collect()}
        assert got == want


def test_saving_quantiles_within_rank_error(spark, small_dir):
    got = savings.saving_quantiles_approx(spark, small_dir).collect()
    pairs = savings_pairs(Topics.load(spark, small_dir)).select(
        "q_currency", F.col("savingAmount").cast("double").alias("s")
    ).toPandas()
    for r in got:
        values = sorted(pairs[pairs.q_currency.eq(r.currency) if r.currency is not None else pairs.q_currency.isna()].s)
        n = len(values)
        assert r.pairs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.currency, q, v)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_orders_per_hour_within_two_percent(spark, small_dir):
    got = {r.hour: r.approx_keys for r in records.distinct_orders_per_hour_approx(spark, small_dir).collect()}
    exact = (
        order_events(spark, small_dir)
        .where(F.col("key").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count_distinct("key").alias("n"))
        .collect()
    )
    assert set(got) == {r.hour for r in exact}
    for r in exact:
        assert abs(got[r.hour] - r.n) <= math.ceil(0.02 * r.n)


def test_outlier_flags_match_brute_force(spark):
    # Made-up savings: one busy provider/currency group with two extreme values,
    # a tiny group, and a group with a null provider.
    rows = [(i, "P", "GBP", float(10 + (i % 7))) for i in range(40)] + [(40, "P", "GBP", 500.0), (41, "P", "GBP", -400.0)]
    rows += [(50 + i, "Q", "USD", float(i)) for i in range(3)]
    rows += [(60 + i, None, "USD", float(i % 5)) for i in range(25)]
    df = spark.createDataFrame(rows, "o_offset long, q_providerCode string, q_currency string, s double").select(
        F.lit(0).alias("o_partition"),
        "o_offset",
        F.lit(0).alias("q_partition"),
        F.col("o_offset").alias("q_offset"),
        F.lit(1).cast("long").alias("key"),
        "q_providerCode",
        "q_currency",
        F.col("s").cast("decimal(38,2)").alias("savingAmount"),
    )
    got = {r.order_offset: r.is_outlier for r in savings.saving_outliers(df).collect()}
    frame = pd.DataFrame(rows, columns=["id", "p", "c", "s"])

    def lower_median(v):
        v = sorted(v)
        return v[math.ceil(0.5 * len(v)) - 1]

    for (p, c), g in frame.groupby(["p", "c"], dropna=False):
        med = lower_median(g.s)
        mad = lower_median((g.s - med).abs())
        for i, s in zip(g.id, g.s):
            z = 0.6745 * (s - med) / mad if mad > 0 else None
            assert got[i] == bool(len(g) >= 20 and z is not None and abs(z) > 3.5)
    assert got[40] and got[41]


def test_earlier_times_do_not_gather_a_topic_partition_in_one_task(spark):
    """The newest times of two earlier records, made up for the test."""
    earlier = spark.createDataFrame([("orders", 0, 10**13), ("orders", 1, 0)], "topic string, partition int, newest_ms long")
    topic = orders().add(1, None, at(0), partition=0).add(2, None, at(0), partition=1).frame(spark)
    late = records.late_records(topic, earlier=earlier)
    assert "BroadcastHashJoin" in plan_text(late) and [r.partition for r in late.collect()] == [0]
