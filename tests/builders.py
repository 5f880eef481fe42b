"""Hand-built topic envelopes and rate records for small test cases."""

from __future__ import annotations

import datetime as dt
import json
import struct

from fxsavings.config import ENVELOPE_SCHEMA, ORDERS_TOPIC, QUOTES_TOPIC, RATES_TOPIC

T0 = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    """T0 plus a number of milliseconds."""
    return T0 + dt.timedelta(milliseconds=ms)


def long_key(k: int | None) -> bytes | None:
    return None if k is None else struct.pack(">q", k)


def payload(order_id, provider, amount, currency) -> bytes:
    return json.dumps(
        {"orderId": order_id, "providerCode": provider, "amount": amount, "currency": currency},
        separators=(",", ":"),
        ensure_ascii=False,
    ).encode()


class TopicBuilder:
    """Collects records of one topic; offsets count up per partition."""

    def __init__(self, topic: str):
        self.topic = topic
        self.rows: list[tuple] = []
        self.next_offset = {0: 0, 1: 0}

    def add(self, key, value, ts: dt.datetime, partition: int = 0, offset: int | None = None):
        if offset is None:
            offset = self.next_offset[partition]
        self.next_offset[partition] = max(self.next_offset[partition], offset + 1)
        if isinstance(key, int):
            key = long_key(key)
        if isinstance(value, str):
            value = value.encode()
        self.rows.append((key, value, self.topic, partition, offset, ts, 0))
        return self

    def frame(self, spark):
        return spark.createDataFrame(self.rows, ENVELOPE_SCHEMA)


def orders() -> TopicBuilder:
    return TopicBuilder(ORDERS_TOPIC)


def quotes() -> TopicBuilder:
    return TopicBuilder(QUOTES_TOPIC)


class RateBuilder(TopicBuilder):
    def __init__(self):
        super().__init__(RATES_TOPIC)

    def rate(self, src: str, dst: str, rate: str | None, ts: dt.datetime, partition: int = 0):
        key = json.dumps({"FROM_CURRENCY": src, "TO_CURRENCY": dst}, separators=(",", ":")).encode()
        value = (
            None
            if rate is None
            else json.dumps(
                {"FROM_CURRENCY": src, "TO_CURRENCY": dst, "RATE": rate}, separators=(",", ":")
            ).encode()
        )
        return self.add(key, value, ts, partition)


def rates() -> RateBuilder:
    return RateBuilder()
