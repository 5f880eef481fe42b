"""Equi-join on a key plus a band on event time, split into time buckets.

Pairs are rows of ``left`` and ``right`` with equal keys and
``left_ms + lower_ms <= right_ms <= left_ms + upper_ms``.  Joining on the key
alone would send every row of a hot key to one task.  Instead the join key is
``(key, bucket)`` with buckets of ``bucket_ms`` of event time: one side keeps
its single bucket, the other is exploded into each bucket its band overlaps
(one or two copies when the bucket is at least as wide as the band).  Each
pair is produced exactly once, and a key spread over a month is spread over
tens of thousands of join groups.  Only rows that are genuinely close in time
meet, so the work per group is bounded by the density of the data in one
bucket, not by the size of the key.

Both sides are shuffled and merged, never broadcast.  Spark takes decoded records for
far smaller than they are, and would send millions of them through the driver.

Optionally each side is de-duplicated inside the same hash partitioning as
the join, so archive copies (byte-identical rows) cost no extra shuffle; the
whole-row ``distinct`` runs as a hash aggregate keyed by the row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L_BUCKET = "_band_lb"
_R_BUCKET = "_band_rb"


def _bucket(ms: Column, width: int) -> Column:
    return F.floor(ms / F.lit(width)).cast("long")


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int | None = None,
    how: str = "inner",
    distinct_left: bool = False,
    distinct_right: bool = False,
) -> DataFrame:
    """Band join of ``left`` and ``right``; column names must not overlap.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  For inner
    and left joins the left side is exploded over buckets; for semi and anti
    joins the right side is, so each left row is probed exactly once.  A left
    join returns, besides the matches, one null-padded row per unmatched
    bucket copy of a left row; callers aggregate per left record.

    ``distinct_left`` / ``distinct_right`` drop identical rows (archive copies
    of one record) after the rows are hash partitioned on (key, bucket),
    reusing the join's own shuffle.
    """
    if lower_ms > upper_ms:
        raise ValueError("lower_ms must not exceed upper_ms")
    width = bucket_ms or max(upper_ms - lower_ms, 1)
    lms, rms = F.col(left_ms), F.col(right_ms)
    if how in ("inner", "left"):
        lb = F.explode(
            F.sequence(_bucket(lms + F.lit(lower_ms), width), _bucket(lms + F.lit(upper_ms), width))
        )
        rb = _bucket(rms, width)
    elif how in ("left_semi", "left_anti"):
        lb = _bucket(lms, width)
        rb = F.explode(
            F.sequence(_bucket(rms - F.lit(upper_ms), width), _bucket(rms - F.lit(lower_ms), width))
        )
    else:
        raise ValueError(f"unsupported join type {how!r}")
    lhs = left.withColumn(_L_BUCKET, lb)
    rhs = right.withColumn(_R_BUCKET, rb)
    if distinct_left:
        lhs = lhs.repartition(left_key, _L_BUCKET).distinct()
    if distinct_right:
        rhs = rhs.repartition(right_key, _R_BUCKET).distinct()
    diff = rms - lms
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(_L_BUCKET) == F.col(_R_BUCKET))
        & (diff >= F.lit(lower_ms))
        & (diff <= F.lit(upper_ms))
    )
    joined = lhs.join(rhs.hint("merge"), cond, how)
    if how in ("inner", "left"):
        return joined.drop(_L_BUCKET, _R_BUCKET)
    return joined.drop(_L_BUCKET)
