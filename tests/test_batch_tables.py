"""Tables extended in steps, the stored rate history, and savings published day by day."""

from __future__ import annotations

import collections

import pytest
from builders import at, orders, quotes, rates
from explained import plan_text
from fxsavings.plans.rates import rate_history_intervals
from fxsavings.plans.savings import savings_daily_totals
from fxsavings.sources.batch_tables import BatchTables

DAY = 24 * 3_600_000


def test_many_batches_need_few_folders(spark, scratch_dir):
    tables = BatchTables(spark, scratch_dir, texts=("log",))
    for n in range(20):
        rows = spark.range(n, n + 1).coalesce(1)
        tables.commit(add={"all": rows, "log": rows.selectExpr("cast(id as string)")}, replace={"last": rows}, batch=n)
    again = BatchTables(spark, scratch_dir, texts=("log",))
    assert again.holds(19) and not again.holds(20) and len(again.folders("all")) == 2 + 4
    assert sorted(r.id for r in again.read("all", "id long").collect()) == list(range(20))
    assert sorted(int(r.value) for r in again.read("log", "value string").collect()) == list(range(20))
    assert [r.id for r in again.read("last", "id long").collect()] == [19]
    assert again.read("none", "id long").collect() == []


def test_rows_written_ahead_belong_to_a_table_after_the_commit(spark, scratch_dir):
    """Seven folders without a column are merged with one that has it."""
    tables = BatchTables(spark, scratch_dir)
    for n in range(7):
        tables.commit(add={"all": spark.range(n, n + 1)})
    folders = tables.write({"all": spark.range(7, 8).selectExpr("id", "'x' as note")})
    schema = "id long, note string"
    assert tables.read("all", schema).count() == 7
    assert [tuple(r) for r in tables.written(folders["all"], schema).collect()] == [(7, "x")]
    tables.commit(add=folders)
    assert len(tables.folders("all")) == 1
    assert {tuple(r) for r in tables.read("all", schema).collect()} == {(n, "x" if n == 7 else None) for n in range(8)}


def test_joins_with_a_table_not_yet_written_are_left_out(spark, scratch_dir):
    nothing = BatchTables(spark, scratch_dir).read("none", "id long")
    rest = spark.range(3).join(nothing, "id", "left_anti")
    assert "Join" not in plan_text(rest) and rest.count() == 3


def fail_on(patch, tables, name):
    """The next write of one table stops the job, after others were written."""
    write = tables._write

    def stop(table, rows):
        if table == name:
            raise RuntimeError("stopped")
        return write(table, rows)

    patch.setattr(tables, "_write", stop)
