"""Keyed text lines, rate capture polls across stops, and incremental savings runs."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F
from fxsavings.plans.ingest import (
    ingest_lines,
    parse_lines,
    parse_rejects,
    rate_capture_resume,
    rejected_lines,
)
from fxsavings.plans.savings import order_savings
from fxsavings.sources.rate_table import rate_table

# Made-up producer lines, with the usual dirt: a byte-order mark, blanks
# around a key, a trailing carriage return, a line without key, an empty
# line and a copy of a line.
LINES = [
    ("events/b1/orders.txt", 1, "﻿00000010,{\"orderId\":10,\"amount\":1.5}"),
    ("events/b1/orders.txt", 2, " 4100 ,{\"orderId\":4100,\"currency\":\"EUR\"}\r"),
    ("events/b1/orders.txt", 3, "{\"orderId\":5,\"amount\":2}"),
    ("events/b1/orders.txt", 4, ""),
    ("events/b1/provider-codes.txt", 1, "12345678,{\"orderId\":12345678,\"amount\":80.0,\"currency\":\"GBP\"}"),
    ("events/b1/provider-codes.txt", 1, "12345678,{\"orderId\":12345678,\"amount\":80.0,\"currency\":\"GBP\"}"),
    ("events/b1/provider-codes.txt", 2, "-42,"),
]


def test_lines_split_at_first_comma(spark):
    lines = spark.createDataFrame(LINES, "path string, line_number long, value string")
    got = {(r.path, r.line_number): r for r in ingest_lines(lines).collect()}
    assert len(got) == 5
    bom = got[("events/b1/orders.txt", 1)]
    assert bytes(bom.key) == "﻿00000010".encode() and bom.topic == "orders"
    assert bytes(got[("events/b1/orders.txt", 2)].value).endswith(b"}\r")
    assert bytes(got[("events/b1/orders.txt", 3)].key) == b'{"orderId":5'
    assert bytes(got[("events/b1/provider-codes.txt", 2)].value) == b""
    assert got[("events/b1/provider-codes.txt", 1)].topic == "provider-codes"
    assert [r.line_number for r in rejected_lines(lines).collect()] == [4]


def test_line_keys_long_and_text(spark):
    lines = spark.createDataFrame(LINES, "path string, line_number long, value string")
    as_long = {r.line_number: r.key for r in parse_lines(lines, "long").where(F.col("topic") == "provider-codes").collect()}
    assert as_long == {1: 3544952156018063160}
    as_text = {(r.path, r.line_number): r.key for r in parse_lines(lines, "text").collect()}
    assert as_text == {("events/b1/provider-codes.txt", 1): 12345678}
    reasons = {(r.path, r.line_number): r.reason for r in parse_rejects(lines, "text").collect()}
    assert reasons[("events/b1/orders.txt", 2)] == "bad_key"
    assert reasons[("events/b1/provider-codes.txt", 2)] == "empty_value"
    assert reasons[("events/b1/orders.txt", 4)] == "no_comma"


def test_capture_resumes_after_a_stop(spark, small_dir, scratch_dir):
    state = f"{scratch_dir}/capture"
    first = rate_capture_resume(spark, small_dir, state_dir=state, stop_after=4)
    polled = {r.poll for r in first.select("poll").distinct().collect()}
    assert polled == {1, 2, 3, 4}
    done = rate_capture_resume(spark, small_dir, state_dir=state)
    ids = [r.ID for r in done.select("ID").collect()]
    assert len(ids) == len(set(ids)) == rate_table(spark, small_dir).count()
    # each row belongs to the first poll whose bound exceeds its LAST_UPDATE
    per_poll = done.groupBy("poll").agg(F.max("LAST_UPDATE").alias("hi"), F.min("LAST_UPDATE").alias("lo"))
    rows = sorted(per_poll.collect())
    for a, b in zip(rows, rows[1:]):
        assert a.hi < b.lo
