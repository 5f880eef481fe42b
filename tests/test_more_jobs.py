"""More jobs checked against brute force, round trips and their stated laws."""

from __future__ import annotations

import collections
import datetime as dt
import json
import struct
from decimal import Decimal

import numpy as np
import pandas as pd
from explained import plan_text
from pyspark.sql import functions as F

from fxsavings.plans import rates, records, savings
from fxsavings.plans.common import Topics, savings_pairs


def test_conversion_paths_match_breadth_first_search(spark, small_dir):
    current = rates.current_rates(spark, small_dir).toPandas()
    edges = collections.defaultdict(set)
    nodes = set(current.FROM_CURRENCY) | set(current.TO_CURRENCY)
    for f, t, r in zip(current.FROM_CURRENCY, current.TO_CURRENCY, current.RATE):
        text = r.strip()
        try:
            ok = float(text) != 0 and all(c in "0123456789.+-eE" for c in text)
        except ValueError:
            ok = False
        if ok:
            edges[f].add(t)
    want = {}
    for start in nodes - {"EUR"}:
        frontier, seen, hops = {start: 1}, {start}, 0
        found = None
        while frontier and found is None:
            if "EUR" in frontier:
                found = (hops, frontier["EUR"])
                break
            nxt = collections.Counter()
            for node, n in frontier.items():
                for dst in edges[node]:
                    if dst not in seen:
                        nxt[dst] += n
            seen |= set(nxt)
            frontier, hops = dict(nxt), hops + 1
        want[start] = found if found else (None, None)
    got = {r.currency: (r.hops, r.paths) for r in rates.currency_conversion_paths(spark, small_dir).collect()}
    assert got == want


def test_trend_fit_matches_least_squares(spark, small_dir):
    got = {(r.FROM_CURRENCY, r.TO_CURRENCY): r for r in rates.rate_trend_fit(spark, small_dir).collect()}
    usable = rates.usable_rates(rates.rate_history_intervals(spark, small_dir)).toPandas()
    origin = pd.Timestamp("2026-03-01", tz="UTC")
    for (f, t), g in usable.groupby(["FROM_CURRENCY", "TO_CURRENCY"]):
        if len(g) < 3:
            assert (f, t) not in got
            continue
        x = (pd.to_datetime(g.valid_from, utc=True) - origin).dt.total_seconds().to_numpy() / 86400
        y = g.rate.to_numpy()
        slope, intercept = np.polyfit(x, y, 1)
        row = got[(f, t)]
        assert row.n == len(g)
        assert abs(row.slope - slope) <= 1e-9 * max(1, abs(slope)) + 1e-9
        assert abs(row.intercept - intercept) <= 1e-7 * max(1, abs(intercept))


def test_fanout_top_keys_match_brute_force(spark, small_dir):
    got = [(r.key, r.orders, r.quotes, r.pairs) for r in savings.join_fanout_by_key(spark, small_dir, k=5).collect()]
    pairs = savings.order_quote_pairs(spark, small_dir).groupBy("key").count().toPandas()
    orders = records.drop_unjoinable_records(spark, small_dir).toPandas()
    top = sorted(zip(pairs.key, pairs["count"]), key=lambda kv: (-kv[1], kv[0]))[:5]
    want = []
    for key, n in top:
        o = int(((orders.topic == "orders") & (orders.key == key)).sum())
        q = int(((orders.topic == "provider-codes") & (orders.key == key)).sum())
        want.append((key, o, q, n))
    assert sorted(got, key=lambda r: (-r[3], r[0])) == want


def test_backfill_is_the_range_of_the_full_result(spark, small_dir):
    start = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
    got = collections.Counter(tuple(r) for r in savings.order_savings_backfill(spark, small_dir, start, end).collect())
    pairs = savings_pairs(Topics.load(spark, small_dir))
    want = pairs.where((F.col("o_ts") >= F.lit(start)) & (F.col("o_ts") < F.lit(end))).select(
        "key", F.col("o_orderId"), F.col("o_providerCode"), "savingAmount", F.col("o_ts")
    )
    assert got == collections.Counter(tuple(r) for r in want.collect())
    assert sum(got.values()) > 0


def test_fanout_broadcasts_only_the_keys_it_names(spark, small_dir):
    """Decoded records look small to Spark, whatever their number."""
    plan = plan_text(savings.join_fanout_by_key(spark, small_dir))
    assert plan.count("BroadcastExchange") == 1 and plan.count("SortMergeJoin") == 1
