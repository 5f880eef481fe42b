"""Order savings on hand-built records: the walk-through scenario and edge cases."""

from __future__ import annotations

from decimal import Decimal

from builders import T0, at, orders, payload, quotes, rates

from fxsavings.plans.common import Topics, excluded_savings_pairs, savings_pairs, savings_rows


def _savings(spark, o, q, r):
    topics = Topics(orders=o.frame(spark), quotes=q.frame(spark), rates=r.frame(spark))
    return sorted(
        (row.key, row.orderId, row.providerCode, row.savingAmount)
        for row in savings_rows(savings_pairs(topics)).collect()
    )


def _seed_rates():
    r = rates()
    r.rate("EUR", "GBP", "0.85", at(-60_000))
    r.rate("GBP", "EUR", "1.17", at(-60_000))
    return r


def test_walk_through_before_and_after_rate_update(spark):
    # The two-step demo: 100 EUR order, 80 GBP quote 10 s later, at 1.17 and
    # again after the rate moved to 1.19; the first result stays.
    r = _seed_rates()
    r.rate("GBP", "EUR", "1.19", at(60_000))
    o = orders().add(12345678, payload(12345678, "ABCD", 100.00, "EUR"), at(0))
    o.add(12345678, payload(12345678, "ABCD", 100.00, "EUR"), at(120_000))
    q = quotes().add(12345678, payload(12345678, "ABCD", 80.00, "GBP"), at(10_000))
    q.add(12345678, payload(12345678, "ABCD", 80.00, "GBP"), at(130_000))
    got = _savings(spark, o, q, r)
    assert got == [
        (12345678, 12345678, "ABCD", Decimal("4.80")),
        (12345678, 12345678, "ABCD", Decimal("6.40")),
    ]


def _one_case(spark, quote_rows, order_rows=None, extra_rates=()):
    r = rates()
    for src, rate in [("GBP", "1.17"), ("ONE", "1"), ("ZRO", "0.000000"), ("UPD", "1.17"), ("DEL", "1.17")]:
        r.rate(src, "EUR", rate, at(-100_000))
    r.rate("EUR", "GBP", "0.85", at(-100_000))
    r.rate("EUR", "INV", "2", at(-100_000))
    r.rate("UPD", "EUR", "1.19", at(5_000))
    r.rate("DEL", "EUR", None, at(5_000))
    for args in extra_rates:
        r.rate(*args)
    o = orders()
    for key, amount, ms, *rest in order_rows or [(1, 100.0, 0)]:
        currency = rest[0] if rest else "EUR"
        o.add(key, payload(key, "ORD", amount, currency), at(ms))
    q = quotes()
    for key, amount, currency, ms, *rest in quote_rows:
        oid = rest[0] if rest else key
        q.add(key, payload(oid, "QUO", amount, currency), at(ms))
    return [s for _, _, _, s in _savings(spark, o, q, r)]


def test_window_bounds_are_inclusive_both_ways(spark):
    assert _one_case(spark, [(1, 80.0, "GBP", 30_000)]) == [Decimal("6.40")]
    assert _one_case(spark, [(1, 80.0, "GBP", 30_001)]) == []
    assert _one_case(spark, [(1, 80.0, "GBP", -30_000)]) == [Decimal("6.40")]
    assert _one_case(spark, [(1, 80.0, "GBP", -30_001)]) == []


def test_every_pair_counts(spark):
    got = _one_case(
        spark,
        [(1, 80.0, "GBP", 0), (1, 70.0, "GBP", 0)],
        order_rows=[(1, 100.0, 0), (1, 100.0, 0)],
    )
    assert got == sorted([Decimal("6.40")] * 2 + [Decimal("18.10")] * 2)


def test_quotes_without_exact_rate_are_dropped(spark):
    assert _one_case(spark, [(1, 80.0, "EUR", 0)]) == []
    assert _one_case(spark, [(1, 80.0, "INV", 0)]) == []
    assert _one_case(spark, [(1, 80.0, "gbp", 0), (1, 80.0, None, 0)]) == []


def test_order_currency_is_ignored_and_negative_savings_kept(spark):
    assert _one_case(spark, [(1, 80.0, "GBP", 0)], order_rows=[(1, 100.0, 0, "USD")]) == [Decimal("6.40")]
    assert _one_case(spark, [(1, 100.0, "GBP", 0)]) == [Decimal("-17.00")]


def test_zero_rate_saves_whole_order(spark):
    assert _one_case(spark, [(1, 80.0, "ZRO", 0)]) == [Decimal("100.00")]


def test_rounding_half_away_from_zero_on_double_text(spark):
    assert _one_case(spark, [(1, 0.0, "ONE", 0)], order_rows=[(1, 1.005, 0)]) == [Decimal("1.01")]
    assert _one_case(spark, [(1, 1.005, "ONE", 0)], order_rows=[(1, 0.0, 0)]) == [Decimal("-1.01")]
    assert _one_case(spark, [(1, 99.995, "ONE", 0)]) == [Decimal("0.00")]


def test_rate_in_force_at_quote_time_and_tombstones(spark):
    got = _one_case(spark, [(1, 80.0, "UPD", 1_000), (1, 80.0, "UPD", 5_000)], order_rows=[(1, 100.0, 20_000)])
    assert got == [Decimal("4.80"), Decimal("6.40")]
    assert _one_case(spark, [(1, 80.0, "DEL", 1_000), (1, 80.0, "DEL", 6_000)]) == [Decimal("6.40")]


def test_record_key_joins_not_payload_id(spark):
    got = _one_case(spark, [(1, 80.0, "GBP", 0, 999)])
    assert got == [Decimal("6.40")]


def test_null_keys_never_join(spark):
    o = orders().add(None, payload(1, "ORD", 100.0, "EUR"), T0)
    q = quotes().add(None, payload(1, "QUO", 80.0, "GBP"), T0)
    assert _savings(spark, o, q, _seed_rates()) == []


def test_archive_copies_count_once(spark):
    o = orders().add(7, payload(7, "ORD", 100.0, "EUR"), T0, offset=3)
    o.add(7, payload(7, "ORD", 100.0, "EUR"), T0, offset=3)
    q = quotes().add(7, payload(7, "QUO", 80.0, "GBP"), T0, offset=5)
    q.add(7, payload(7, "QUO", 80.0, "GBP"), T0, offset=5)
    q.add(7, payload(7, "QUO", 80.0, "GBP"), T0, offset=6)  # a retry: a separate record
    assert _savings(spark, o, q, _seed_rates()) == [(7, 7, "ORD", Decimal("6.40"))] * 2


def test_bad_rate_and_null_amount_are_reported_not_emitted(spark):
    r = _seed_rates()
    r.rate("BAD", "EUR", "1,17", at(-1_000))
    o = orders().add(1, payload(1, "ORD", 100.0, "EUR"), T0)
    o.add(2, payload(2, "ORD", None, "EUR"), T0)
    q = quotes().add(1, payload(1, "QUO", 80.0, "BAD"), T0)
    q.add(2, payload(2, "QUO", 80.0, "GBP"), T0)
    q.add(3, payload(3, "QUO", 80.0, "BAD"), T0)  # bad rate, no order: never evaluated
    topics = Topics(orders=o.frame(spark), quotes=q.frame(spark), rates=r.frame(spark))
    assert savings_rows(savings_pairs(topics)).count() == 0
    reasons = sorted((x.key, x.reason) for x in excluded_savings_pairs(topics).collect())
    assert reasons == [(1, "bad_rate"), (2, "null_amount")]
