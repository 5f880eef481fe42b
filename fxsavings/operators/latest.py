"""Folding a changelog into a table: the latest record per key wins.

``max_by`` over a struct of the ordering columns runs as a partial aggregate
on each input split followed by a final one after the shuffle, so only one
row per key and split crosses the network.  A winning tombstone deletes the
key; it is filtered after the fold, never before (an older value must not
resurface).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    deleted: str | None = None,
) -> DataFrame:
    """Latest row per key by the ``order`` columns (compared left to right).

    With ``deleted`` naming a boolean column, keys whose latest row has it set
    are removed.  The result does not depend on the physical row order.
    """
    carried = list(dict.fromkeys([*values, *order, *([deleted] if deleted else [])]))
    winner = F.max_by(
        F.struct(*[F.col(c) for c in carried]),
        F.struct(*[F.col(c) for c in order]),
    )
    folded = changes.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in carried]
    )
    if deleted:
        folded = folded.where(~F.col(deleted)).drop(deleted)
    return folded
