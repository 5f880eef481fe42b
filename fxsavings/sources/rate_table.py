"""The SQL rate table: full scans, constraint checks and incremental capture.

The table is read over JDBC in production (partitioned on ``ID``) or from a
file snapshot.  Incremental capture follows the ``timestamp+incrementing``
rule: a row is new when its ``(LAST_UPDATE, ID)`` is greater than the saved
cursor and ``LAST_UPDATE`` lies below a fixed upper bound chosen before the
read, so a poll is repeatable and successive polls add up to one full read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import RATE_TABLE, RATE_TABLE_SCHEMA, table_path
from fxsavings.operators.latest import latest_by_key

RATE_COLUMNS = [f.name for f in RATE_TABLE_SCHEMA.fields]


def rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate table from a file snapshot inside a tables directory."""
    return spark.read.parquet(table_path(tables_dir, RATE_TABLE)).select(*RATE_COLUMNS)


def rate_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "EXCHANGE_RATE",
    properties: dict[str, str] | None = None,
    num_partitions: int = 1,
    lower_id: int | None = None,
    upper_id: int | None = None,
) -> DataFrame:
    """The rate table over JDBC, split on ``ID`` when bounds are given.

    Filters on ``LAST_UPDATE`` and ``ID`` placed on the result reach the
    database as pushed predicates.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions > 1 and lower_id is not None and upper_id is not None:
        reader = (
            reader.option("partitionColumn", "ID")
            .option("lowerBound", str(lower_id))
            .option("upperBound", str(upper_id))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load().select(*RATE_COLUMNS)


class ConstraintViolation(RuntimeError):
    """The rate table breaks one of its declared constraints."""


def validate_rate_table(rows: DataFrame) -> DataFrame:
    """Check NOT NULL on every column and uniqueness of ``ID``; raise naming the check.

    One aggregation pass; the uniqueness test compares the row count with the
    number of distinct ids.
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ID").alias("ids"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in RATE_COLUMNS],
    ).first()
    for c in RATE_COLUMNS:
        if stats[f"null_{c}"]:
            raise ConstraintViolation(f"not_null({c}): {stats[f'null_{c}']} null values")
    if stats["ids"] < stats["rows"]:
        raise ConstraintViolation(f"unique(ID): {stats['rows'] - stats['ids']} repeated ids")
    return rows


def newest_row_per_pair(rows: DataFrame) -> DataFrame:
    """Per exact (FROM_CURRENCY, TO_CURRENCY), the row with the greatest (LAST_UPDATE, ID)."""
    return latest_by_key(
        rows,
        keys=["FROM_CURRENCY", "TO_CURRENCY"],
        order=["LAST_UPDATE", "ID"],
        values=["RATE", "EXCHANGE_RATE_DATE"],
    )


@dataclass(frozen=True)
class Cursor:
    """Position of the capture: the greatest (LAST_UPDATE, ID) already captured.

    ``last_update_us`` is LAST_UPDATE in microseconds since the epoch (UTC),
    so the cursor does not depend on any local time zone.
    """

    last_update_us: int
    id: int

    @property
    def last_update(self) -> dt.datetime:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            microseconds=self.last_update_us
        )


def after_cursor(cursor: Cursor | None) -> Column:
    """Rows strictly after the cursor in (LAST_UPDATE, ID) order."""
    if cursor is None:
        return F.lit(True)
    t = F.timestamp_micros(F.lit(cursor.last_update_us))
    return (F.col("LAST_UPDATE") > t) | ((F.col("LAST_UPDATE") == t) & (F.col("ID") > F.lit(cursor.id)))


def captured_rows(
    rows: DataFrame, cursor: Cursor | None = None, upper: dt.datetime | None = None
) -> DataFrame:
    """Rows inserted or updated after ``cursor`` and below ``upper`` (exclusive)."""
    cond = after_cursor(cursor)
    if upper is not None:
        cond = cond & (F.col("LAST_UPDATE") < F.lit(upper).cast("timestamp"))
    return rows.where(cond)


def next_cursor(captured: DataFrame) -> Cursor | None:
    """The greatest (LAST_UPDATE, ID) among captured rows; None when there are none."""
    row = captured.agg(
        F.max(F.struct(F.unix_micros("LAST_UPDATE").alias("t"), F.col("ID").alias("i"))).alias("m")
    ).first()
    if row is None or row["m"] is None:
        return None
    return Cursor(int(row["m"]["t"]), int(row["m"]["i"]))
