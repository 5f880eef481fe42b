"""Connected components of a link table, on Spark at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsavings.llm.stages import stage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them.

    ``larger``: only neighbours above the node are moved, otherwise only those
    below it and the node itself.  Alternating both keeps components whole and
    turns each into a star around its smallest node.
    """
    if larger:
        both = links.union(links.select(F.col("b"), F.col("a")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centre = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    tied = both.join(centre, both["a"] == centre["node"])
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(centre.select("node", "m"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (longs ``a``, ``b``).

    A component is named by its smallest node; its smallest node itself is
    listed too.  Links of a node to itself and repeated links don't matter.
    Each pass is written out, so its lineage stays short and a lost executor
    costs at most one pass.  The number of passes grows with the logarithm of
    the longest chain.
    """
    links = stage(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        links = stage(_star(_star(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
