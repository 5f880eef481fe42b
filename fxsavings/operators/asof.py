"""Validity intervals of a changelog and the as-of lookup of events into them.

A rate record is valid from its own timestamp until the next record of its
pair (in offset order), tombstone or not; the last one stays valid.  Looking
up "the rate in force at time t" is then an equi-join on the pair plus the
range condition ``valid_from <= t < valid_to``.

To keep that join cheap and skew-proof, intervals are exploded into the day
buckets they overlap and the join key becomes ``(pair, day)``: each event
probes only the few intervals of its own day instead of the pair's whole
history.  The interval side is broadcast only when its row count is below a
limit that is checked before planning; beyond it the same join runs as a
shuffle join, where adaptive execution splits a hot (pair, day) on the event
side while the interval side of that key stays tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# Largest exploded interval table that is broadcast (rows).  Rate histories
# grow with time and the number of pairs, not with event volume: ten years of
# 50 pairs updated every six hours is about 750,000 rows.
BROADCAST_ROW_LIMIT = 2_000_000


def rate_intervals(changes: DataFrame) -> DataFrame:
    """One row per non-tombstone change with ``valid_from`` and ``valid_to``.

    ``changes`` holds decoded changelog rows (pair columns, ``partition``,
    ``offset``, ``ts``, ``RATE``, ``is_delete``).  Records of a pair share one
    partition; offsets order them.  A tombstone closes the previous interval
    and opens none.  The window runs per pair over the rate history, whose
    size depends on the number of rate changes, never on order volume.
    """
    by_pair = Window.partitionBy("FROM_CURRENCY", "TO_CURRENCY").orderBy("offset", "partition")
    return (
        changes.withColumn("valid_to", F.lead("ts").over(by_pair))
        .where(~F.col("is_delete"))
        .select(
            "partition",
            "offset",
            "FROM_CURRENCY",
            "TO_CURRENCY",
            "RATE",
            F.col("ts").alias("valid_from"),
            "valid_to",
        )
    )


def _day(ms_col):
    return F.floor(ms_col / F.lit(DAY_MS)).cast("long")


def asof_lookup(
    events: DataFrame,
    intervals: DataFrame,
    event_currency: str,
    event_ts: str,
    target: str,
    how: str = "inner",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Attach to each event the interval of pair (event currency, ``target``) covering its time.

    Adds ``rate_text``, ``rate_valid_from``, ``rate_valid_to``,
    ``rate_partition``, ``rate_offset`` and the interval columns named in
    ``carry``.  With ``how="left"`` events without an interval are kept with
    nulls.  Currencies match as exact text.
    """
    iv = intervals.where(F.col("TO_CURRENCY") == F.lit(target)).select(
        F.col("FROM_CURRENCY").alias("_r_currency"),
        F.col("RATE").alias("rate_text"),
        F.col("valid_from").alias("rate_valid_from"),
        F.col("valid_to").alias("rate_valid_to"),
        F.col("partition").alias("rate_partition"),
        F.col("offset").alias("rate_offset"),
        *carry,
    )
    start_day = _day(F.unix_millis("rate_valid_from"))
    closed_day = F.greatest(start_day, _day(F.unix_millis("rate_valid_to")))
    # The last day any interval starts or ends: later events can only fall into
    # open-ended intervals, so their bucket is clamped to it and open intervals
    # are exploded up to it.
    still_open = F.col("rate_valid_to").isNull()
    last, closed_rows, n_open, open_starts = iv.agg(
        F.coalesce(F.max(closed_day), F.lit(0)),
        F.coalesce(F.sum(F.when(~still_open, closed_day - start_day + 1)), F.lit(0)),
        F.count(F.when(still_open, 1)),
        F.coalesce(F.sum(F.when(still_open, start_day)), F.lit(0)),
    ).first()
    last_day = F.lit(last).cast("long")
    end_day = F.when(still_open, last_day).otherwise(closed_day)
    exploded = iv.withColumn("_r_day", F.explode(F.sequence(start_day, end_day)))
    # Size check: how many rows the explosion gives.
    if closed_rows + n_open * (last + 1) - open_starts <= broadcast_row_limit:
        exploded = F.broadcast(exploded)

    probe = events.withColumn("_e_day", F.least(_day(F.unix_millis(F.col(event_ts))), last_day))
    ts = F.col(event_ts)
    cond = (
        (F.col(event_currency) == F.col("_r_currency"))
        & (F.col("_e_day") == F.col("_r_day"))
        & (F.col("rate_valid_from") <= ts)
        & (F.col("rate_valid_to").isNull() | (ts < F.col("rate_valid_to")))
    )
    return probe.join(exploded, cond, how).drop("_e_day", "_r_day", "_r_currency")


def current_lookup(
    events: DataFrame,
    current: DataFrame,
    event_currency: str,
    target: str,
    how: str = "inner",
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Attach the current rate of pair (event currency, ``target``) to each event.

    ``current`` has one row per pair (``FROM_CURRENCY``, ``TO_CURRENCY``,
    ``RATE``, ``updated_at``); it holds at most one row per pair, so it is
    broadcast when its checked size allows.
    """
    cur = current.where(F.col("TO_CURRENCY") == F.lit(target)).select(
        F.col("FROM_CURRENCY").alias("_r_currency"),
        F.col("RATE").alias("rate_text"),
        F.col("updated_at").alias("rate_updated_at"),
        *carry,
    )
    if cur.count() <= broadcast_row_limit:
        cur = F.broadcast(cur)
    return events.join(cur, F.col(event_currency) == F.col("_r_currency"), how).drop("_r_currency")
