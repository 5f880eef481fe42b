"""Key and JSON codecs: decode, encode and their round trips."""

from __future__ import annotations

import collections
import json
import struct

import pytest
from builders import T0, orders, payload
from explained import plan_text
from pyspark.sql import functions as F

from fxsavings.config import RECORD_FIELDS
from fxsavings.functions.json_codec import encode_json_object, with_json_fields
from fxsavings.functions.keys import is_digit_text_key, key_from_long, long_from_key
from fxsavings.plans.records import encode_order_values
from fxsavings.sources.topics import decode_records, quarantined_records


@pytest.mark.parametrize(
    "key",
    [0, -1, 1, 12345678, -(2**63), 2**63 - 1, 4100000000001],
)
def test_long_key_round_trip(spark, key):
    raw = struct.pack(">q", key)
    row = (
        spark.createDataFrame([(bytearray(raw),)], "k binary")
        .select(long_from_key(F.col("k")).alias("l"))
        .select("l", key_from_long(F.col("l")).alias("back"))
        .first()
    )
    assert row.l == key
    assert bytes(row.back) == raw


def test_ascii_digit_key_reads_as_binary_long(spark):
    row = (
        spark.createDataFrame([(bytearray(b"12345678"),)], "k binary")
        .select(long_from_key(F.col("k")).alias("l"), is_digit_text_key(F.col("k")).alias("digits"))
        .first()
    )
    assert row.l == 3544952156018063160
    assert row.digits


def test_other_key_lengths_do_not_decode(spark):
    rows = (
        spark.createDataFrame([(bytearray(b"abc"),), (bytearray(b"0123456789"),), (None,)], "k binary")
        .select(long_from_key(F.col("k")).alias("l"))
        .collect()
    )
    assert [r.l for r in rows] == [None, None, None]


# Payload variants; the malformed ones are made up for this test.
CASES = [
    ('{"orderId":1,"providerCode":"A","amount":80.5,"currency":"GBP"}', (1, "A", 80.5, "GBP"), None),
    ('{"orderId":"1","amount":"80.5"}', (1, None, 80.5, None), None),
    ('{"orderId": 2 , "providerCode": " x ", "currency": "gbp"}', (2, " x ", None, "gbp"), None),
    ('{"orderId":1,"providerCode":"A","amount":1,"currency":"GBP","channel":"web"}', None, "unknown_field"),
    ("{bad", None, "malformed_json"),
    ('{"orderId":1,"providerCode":"ABYP","amou', None, "malformed_json"),
    ("[1,2]", None, "malformed_json"),
    ("", None, "empty_value"),
    ('{"orderId":true}', None, "bad_type"),
    ('{"amount":"abc"}', None, "bad_type"),
    ('{"providerCode":12}', None, "bad_type"),
    ('{"orderId":1.5}', None, "bad_type"),
]


def test_decode_payload_cases(spark):
    o = orders()
    for i, (text, _, _) in enumerate(CASES):
        o.add(i + 1, text, T0, offset=i)
    frame = o.frame(spark)
    decoded = {r.offset: r for r in decode_records(frame).collect()}
    rejected = {r.offset: r.reason for r in quarantined_records(frame).collect()}
    for i, (_, expected, reason) in enumerate(CASES):
        if reason is None:
            row = decoded[i]
            assert (row.orderId, row.providerCode, row.amount, row.currency) == expected
            assert i not in rejected
        else:
            assert rejected[i] == reason
            assert i not in decoded
    assert len(decoded) + len(rejected) == len(CASES)


def test_null_and_literal_null_values_decode_to_null_records(spark):
    o = orders().add(1, None, T0).add(2, "null", T0)
    rows = decode_records(o.frame(spark)).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.value_is_null
        assert (r.orderId, r.providerCode, r.amount, r.currency) == (None, None, None, None)
    encoded = encode_order_values(decode_records(o.frame(spark))).collect()
    assert [r.value for r in encoded] == [None, None]


def test_key_length_is_checked_first(spark):
    o = orders().add(b"abc", "{bad", T0)
    assert [r.reason for r in quarantined_records(o.frame(spark)).collect()] == ["key_length"]


def test_encode_writes_nulls_and_decodes_back(spark):
    o = orders()
    o.add(1, payload(1, None, 80.0, "GBP"), T0, offset=0)
    o.add(2, payload(-5, "Åx\"y", 1e-5, None), T0, offset=1)
    o.add(3, payload(3, "ABCD", 1530.5071715157253, "EUR"), T0, offset=2)
    decoded = decode_records(o.frame(spark))
    encoded = encode_order_values(decoded).orderBy("offset").collect()
    first = bytes(encoded[0].value).decode()
    assert first == '{"orderId":1,"providerCode":null,"amount":80.0,"currency":"GBP"}'
    originals = {r.offset: r for r in decoded.collect()}
    for r in encoded:
        back = json.loads(bytes(r.value).decode())
        orig = originals[r.offset]
        assert (back["orderId"], back["providerCode"], back["amount"], back["currency"]) == (
            orig.orderId,
            orig.providerCode,
            orig.amount,
            orig.currency,
        )
    assert "Å" in bytes(encoded[1].value).decode()


def test_result_json_keeps_two_decimals(spark):
    df = spark.createDataFrame([(1, "X", "6.40"), (2, None, "-17.00")], "k long, p string, s string")
    value = encode_json_object(
        {"orderId": F.col("k"), "providerCode": F.col("p"), "savingAmount": F.col("s").cast("decimal(38,2)")}
    )
    got = [bytes(r.v).decode() for r in df.select(value.alias("v")).orderBy("v").collect()]
    assert got == [
        '{"orderId":1,"providerCode":"X","savingAmount":6.40}',
        '{"orderId":2,"providerCode":null,"savingAmount":-17.00}',
    ]


def test_usual_and_unusual_spelling_decode_alike(spark):
    """Each made-up value as usual, and with a space before it; the plan reads the usual ones with from_json."""
    order = '{"orderId":%s,"providerCode":"%s","amount":%s,"currency":"EUR"}'
    numbers = [("0", "0"), ("1", "0.1"), ("12", "123456789.123456"), ("-3", "-0.0"), ("007", "1"), ("1", "01.5"), ("1", "1e3"), ("9" * 18, "5."), ("9" * 19, "2")]
    values = [order % (i, "p", a) for i, a in numbers] + [order % (1, t, 2) for t in ("", "a b", "\\n", "\\", "é", "x" * 900, '"', "{}")]
    rows = spark.createDataFrame([(n, (space + v).encode()) for n, v in enumerate(values) for space in ("", " ")], "n int, value binary")
    decoded = with_json_fields(rows, "value", RECORD_FIELDS, prefix="p_")
    assert "from_json" in plan_text(decoded) or "jsontostructs" in plan_text(decoded)
    found = collections.defaultdict(list)
    for r in decoded.drop("value").collect():
        found[r.n].append(str(r))
    assert all(a == b for a, b in found.values())


def test_decimal_fields(spark):
    """Amounts as a result topic holds them, and made-up other spellings."""
    texts = ['{"s":6.40}', '{"s":-17.00}', '{"s":12345678901.25}', '{"s": 0.05}', '{"s":"1.5"}', '{"s":null}', '{"s":true}']
    rows = spark.createDataFrame([(n, t.encode()) for n, t in enumerate(texts)], "n int, value binary")
    found = with_json_fields(rows, "value", {"s": "decimal"}, prefix="p_").orderBy("n").collect()
    assert [str(r.p_s) for r in found[:6]] == ["6.40", "-17.00", "12345678901.25", "0.05", "1.50", "None"]
    assert [r.p_error for r in found] == [None] * 6 + ["bad_type"]
