"""Topics moved to more partitions, and the shortlist of providers."""

from __future__ import annotations

from decimal import Decimal
from itertools import groupby

import pytest
from builders import at, orders, payload, quotes
from pyspark.sql import functions as F
from test_audits import HOUR, usd, write_tables

from fxsavings.functions.keys import key_hash
from fxsavings.plans.common import Topics, savings_pairs, savings_rows
from fxsavings.plans.repartitioning import move_records, topic_repartition
from fxsavings.plans.savings import order_savings
from fxsavings.plans.shortlist import provider_shortlist, shortlist
from fxsavings.sources.rate_changelog import rate_changelog
from fxsavings.sources.topics import order_events, quote_events


def test_key_hash_of_known_keys(spark):
    """Published values of the producers' hash, as signed numbers."""
    known = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536, b"a-little-bit-longer-string": -1486304829, b"abc": 479470107}
    rows = spark.createDataFrame([(bytearray(k),) for k in [*known, b""]] + [(None,)], "key binary").select("key", key_hash(F.col("key")).alias("h")).collect()
    found = {None if r.key is None else bytes(r.key): r.h for r in rows}
    assert {k: found[k] for k in known} == {k: v % 2**32 for k, v in known.items()}
    assert found[None] is None and found[b""] == 275646681


def test_moved_topics_keep_order_and_savings(spark, small_dir, scratch_dir):
    moved = topic_repartition(spark, small_dir, 5, scratch_dir).collect()
    stored = order_events(spark, small_dir).unionByName(quote_events(spark, small_dir))
    assert len(moved) == stored.select("topic", "partition", "offset").distinct().count()
    place = lambda r: (r.topic, r.new_partition)
    for _, rows in groupby(sorted(moved, key=lambda r: (place(r), r.new_offset)), place):
        rows = list(rows)
        assert [r.new_offset for r in rows] == list(range(len(rows)))
        assert [(r.offset, r.partition) for r in rows] == sorted((r.offset, r.partition) for r in rows)
    homes = {(bytes(r.key), r.new_partition) for r in moved if r.key is not None}
    assert len(homes) == len({k for k, _ in homes}) and {p for _, p in homes} == set(range(5))
    again = savings_rows(savings_pairs(Topics(order_events(spark, scratch_dir), quote_events(spark, scratch_dir), rate_changelog(spark, small_dir))))
    before = order_savings(spark, small_dir)
    assert again.exceptAll(before).count() == 0 and again.count() == before.count() > 0


def test_offsets_count_on_over_blocks(spark):
    topic = orders()
    for i in range(40):
        topic.add(None if i % 3 == 0 else i, b"{", at(i), partition=i % 2)
    topic.rows += topic.rows[:9]
    columns = ["partition", "offset", "new_partition", "new_offset"]
    rows = lambda block: sorted(map(tuple, move_records(topic.frame(spark), 3, block).select(*columns).collect()))
    assert rows(4) == rows(1000) and len(rows(4)) == 40
    assert move_records(topic.frame(spark).limit(0), 3).count() == 0


def test_shortlist_takes_what_adds_most(spark):
    """The second best provider alone adds less than one that serves other orders."""
    saved = [(1, "a", 10), (2, "a", 10), (1, "b", 9), (2, "b", 9), (3, "c", 5), (3, " c", 5), (1, "c", 12), (1, None, 99), (4, "d", -3), (1, "a", 10)]
    pairs = spark.createDataFrame([(0, o, p, Decimal(s)) for o, p, s in saved], "o_partition int, o_offset long, q_providerCode string, savingAmount decimal(38,2)")
    rows = [tuple(r) for r in shortlist(pairs, 9).collect()]
    assert [r[:4] for r in rows] == [(1, "a", 20, 20), (2, "c", 7, 27)]
    assert [r[4] for r in rows] == pytest.approx([20 / 27, 1])
    assert [tuple(r) for r in shortlist(pairs, 1).collect()] == rows[:1] and shortlist(pairs.limit(0), 3).count() == 0
    assert shortlist(pairs.where("o_offset = 3"), 3).first().quote_providerCode == " c"


def test_shortlist_of_tables(spark, scratch_dir):
    """The quote's provider counts, not the order's."""
    order = orders().add(1, payload(1, "own", 100.0, "EUR"), at(0))
    quote = quotes().add(1, payload(1, "q", 50.0, "USD"), at(1)).add(1, payload(1, "q", 50.0, "USD"), at(2))
    tables = write_tables(spark, f"{scratch_dir}/t", order, quote, usd((-HOUR, "0.5")))
    assert [tuple(r) for r in provider_shortlist(spark, tables).collect()] == [(1, "q", 75, 75, 1.0)]
