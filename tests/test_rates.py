"""Rate changelog folds, intervals and the rate table capture."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest
from builders import at, rates
from pyspark.sql import functions as F

from fxsavings.operators.asof import rate_intervals
from fxsavings.plans import rates as rate_jobs
from fxsavings.plans.common import current_rates_of
from fxsavings.plans.rates import compact_topic, rates_in_force
from fxsavings.sources.rate_changelog import decode_rate_changes
from fxsavings.sources.rate_table import RATE_TABLE_SCHEMA, Cursor, captured_rows, next_cursor


def _log():
    r = rates()
    r.rate("GBP", "EUR", "1.17", at(0))
    r.rate("GBP", "EUR", "1.19", at(1_000))
    r.rate("DEL", "EUR", "2", at(0))
    r.rate("DEL", "EUR", None, at(2_000))
    r.rate("BACK", "EUR", "3", at(0))
    r.rate("BACK", "EUR", None, at(1_000))
    r.rate("BACK", "EUR", "4", at(3_000))
    r.rate("usd", "EUR", "0.9", at(0))
    return r


def test_current_rates_latest_wins_and_tombstones_delete(spark):
    frame = _log().frame(spark)
    got = {(r.FROM_CURRENCY, r.TO_CURRENCY): r.RATE for r in current_rates_of(decode_rate_changes(frame)).collect()}
    assert got == {("GBP", "EUR"): "1.19", ("BACK", "EUR"): "4", ("usd", "EUR"): "0.9"}
    shuffled = frame.orderBy(F.rand(7)).repartition(3)
    again = {(r.FROM_CURRENCY, r.TO_CURRENCY): r.RATE for r in current_rates_of(decode_rate_changes(shuffled)).collect()}
    assert again == got


def test_compaction_keeps_current_rates(spark):
    frame = _log().frame(spark)
    compacted = compact_topic(frame)
    assert compacted.count() == 4
    full = sorted(current_rates_of(decode_rate_changes(frame)).collect())
    assert sorted(current_rates_of(decode_rate_changes(compacted)).collect()) == full


def test_intervals_close_on_tombstones(spark):
    intervals = rate_intervals(decode_rate_changes(_log().frame(spark)))
    back = sorted(
        (r.RATE, r.valid_from, r.valid_to)
        for r in intervals.where(F.col("FROM_CURRENCY") == "BACK").collect()
    )
    assert [x[0] for x in back] == ["3", "4"]
    assert back[0][2] is not None and back[1][2] is None
    in_force = {r.FROM_CURRENCY: r.RATE for r in rates_in_force(intervals, at(2_500)).collect()}
    assert in_force == {"GBP": "1.19", "usd": "0.9"}


def test_capture_cursor_breaks_ties_by_id(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(microseconds=1)
    rows = [
        (1, t, "A", "EUR", "1", t),
        (2, t, "B", "EUR", "1", t),
        (3, t, "C", "EUR", "1", later),
        (0, t, "D", "EUR", "1", later),
    ]
    table = spark.createDataFrame(rows, RATE_TABLE_SCHEMA)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    cursor = Cursor((t - epoch) // dt.timedelta(microseconds=1), 1)
    got = sorted(r.ID for r in captured_rows(table, cursor).collect())
    assert got == [0, 2, 3]
    nxt = next_cursor(captured_rows(table, cursor))
    assert nxt.id == 3 and nxt.last_update == later


def test_successive_polls_add_up_to_a_full_read(spark, small_dir):
    from fxsavings.plans.ingest import daily_bounds
    from fxsavings.sources.rate_table import rate_table

    table = rate_table(spark, small_dir)
    cursor = None
    seen = []
    for bound in daily_bounds(table)[::5] + [None]:
        rows = captured_rows(table, cursor, bound)
        seen += [r.ID for r in rows.select("ID").collect()]
        cursor = next_cursor(rows) or cursor
    assert sorted(seen) == sorted(r.ID for r in table.select("ID").collect())


def test_cross_rates_equal_a_comparison_of_all_periods(spark, odd_dir):
    """Every rate to EUR against all routes, with the rates in force searched one by one."""
    periods = rate_jobs.rate_history_intervals(spark, odd_dir).where("valid_from < '2026-03-04'")
    number = lambda text: float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text.strip()) else 0.0
    rows = [(r, number(r.RATE)) for r in periods.collect()]
    known = collections.defaultdict(list)
    for r, rate in rows:
        if rate > 0:
            known[r.FROM_CURRENCY, r.TO_CURRENCY].append((r.valid_from, r.valid_to, rate))
    at = lambda pair, t: [rate for start, end, rate in known.get(pair, ()) if start <= t and (end is None or t < end)]
    wanted = {}
    for r, rate in rows:
        if r.TO_CURRENCY == "EUR" and rate > 0:
            own = r.FROM_CURRENCY
            for back in at(("EUR", own), r.valid_from):
                wanted[r.partition, r.offset, "EUR"] = 1 / back
            for a, via in list(known):
                if a == own and via not in (own, "EUR"):
                    for x in at((own, via), r.valid_from):
                        for y in at((via, "EUR"), r.valid_from):
                            wanted[r.partition, r.offset, via] = x * y
    found = {(r.partition, r.offset, r.via): r.implied_rate for r in rate_jobs.cross_rates(periods).collect()}
    assert found == pytest.approx(wanted) and len(found) > 0
