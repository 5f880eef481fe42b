"""Plan checks: no cartesian products or Python in the hot path; pruned scans."""

from __future__ import annotations

import pytest

from fxsavings.plans import rates, records, savings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [savings.order_savings, savings.quotes_in_eur, savings.unmatched_orders, records.late_arrival_report, rates.rate_text_validation],
)
def test_no_cartesian_nested_loop_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_rates_are_broadcast_and_scans_pruned(spark, small_dir):
    df = savings.order_savings(spark, small_dir)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    formatted = df._jdf.queryExecution().simpleString()
    assert "timestampType" not in formatted.split("ReadSchema")[1].split("\n")[0]
