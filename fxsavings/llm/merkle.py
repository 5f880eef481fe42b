"""A Merkle manifest of a dataset: one root hash, and for every document the proof that it is part of it.

Documents are leaves, in the order of their ids within their group (a language,
say).  Runs of eight nodes are hashed into one until a group has one node, its
subroot; the subroots are hashed into the root the same way.  Whoever knows
the root can check one document with its proof alone, the hashes beside its
path to the root.

Blocks of 4,096 leaves are hashed in one piece.  Above them, blocks learn the
rest of their proofs by a butterfly exchange: in every round, eight neighbouring
subtrees swap their roots, each block with its counterparts in the other seven,
and every block hashes the node above by itself.  After the last round all
blocks hold the root and all siblings on their way, and nothing has to be handed
down.  A subtree at the end that has fewer blocks than its neighbours
answers for the missing ones.

Defined results: a null field counts as such, apart from an empty one; leaves
without an id come first, equal ids are ordered by their hash; a null group is a
group of its own and comes first; no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxsavings.llm.stages import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
BLOCK_LEVELS = 4
_STEPS = "array<struct<left:string,right:string>>"


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a document's fields, each with its length, so that no two documents read alike."""
    texts = [f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the order of their ``tree``, from 0, and its ``size``.

    Rows are sorted in ranges; a table of how many each range holds gives the
    places, so a tree of any size is spread over many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    lined = stage(ranges.withColumn("line", F.monotonically_increasing_id()), "ordered-leaves").withColumn("range", F.shiftright("line", 33))
    counts = lined.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return lined.join(shifts, ["tree", "range"]).withColumn("place", F.col("line") + F.col("shift")).drop("line", "range", "shift")


def _levels(block: pa.Table, depth: int) -> list[list[str]]:
    """The hashes of a block, level by level: up to ``depth``, or to the root if its tree has no other block."""
    levels, alone = [block["leaf"].to_pylist()], block["size"][0].as_py() <= FANOUT**depth
    while len(levels[-1]) > 1 if alone else len(levels) <= depth:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_root(depth: int):
    def root(block: pa.Table) -> pa.Table:
        top = _levels(block.sort_by("place"), depth)[-1][0]
        return pa.table({**{c: block[c][:1] for c in ("tree", "block", "size")}, "hash": [top]})

    return root


def _swap_roots(held: DataFrame, span: int) -> DataFrame:
    """One round of the exchange, between neighbouring subtrees of ``span`` blocks."""
    subtree, own = F.floor(F.col("block") / span), F.col("block") % span
    digit = subtree % FANOUT
    filled = F.least(F.lit(span), F.col("blocks") - subtree * span)
    told = F.explode(F.sequence(own, F.lit(span - 1).cast("long"), F.when(digit > 0, filled).otherwise(F.lit(span)).cast("long")))
    sent = held.select("*", subtree.alias("subtree"), digit.alias("digit"), own.alias("own"), told.alias("counterpart"))
    group = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "counterpart")
    met = sent.withColumn("met", F.sort_array(F.collect_list(F.struct("digit", "hash")).over(group))).where("counterpart = own")
    beside = lambda side: F.array_join(F.transform(F.filter("met", side), lambda m: m["hash"]), "")
    step = met.withColumns({"left": beside(lambda m: m["digit"] < F.col("digit")), "right": beside(lambda m: m["digit"] > F.col("digit"))})
    open_ = F.col("blocks") > span  # a smaller tree has its root already
    return step.select(
        "tree",
        "block",
        "blocks",
        F.when(open_, F.sha2(F.concat("left", "hash", "right"), 256)).otherwise(F.col("hash")).alias("hash"),
        F.when(open_, F.concat("steps", F.array(F.struct("left", "right")))).otherwise(F.col("steps")).alias("steps"),
    )


def _exchanged(nodes: DataFrame) -> DataFrame:
    """Roots and proofs of all ``nodes`` (``tree, block, blocks, hash``), after as many rounds as the largest tree needs."""
    held = nodes.withColumn("steps", F.array().cast(_STEPS))
    largest, span = nodes.agg(F.max("blocks")).first()[0] or 0, 1
    while span < largest:
        held, span = _swap_roots(held, span), span * FANOUT
    return held


def _prove(block: pa.Table, above: pa.Table, depth: int) -> pa.Table:
    """The leaves of a block with their whole proofs."""
    block = block.sort_by("place")
    sides = []
    for level in _levels(block, depth)[:-1]:
        runs = ["".join(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)]
        sides.append([(runs[i // FANOUT][: i % FANOUT * 64], runs[i // FANOUT][i % FANOUT * 64 + 64 :]) for i in range(len(level))])
    upper = [(s["left"], s["right"]) for s in above["steps"][0].as_py()]
    steps = [s for i in range(len(block)) for s in (*(side[i // FANOUT**k] for k, side in enumerate(sides)), *upper)]
    left, right = zip(*steps) if steps else ((), ())
    pairs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
    offsets = np.arange(len(block) + 1, dtype=np.int32) * (len(sides) + len(upper))
    same = lambda c: pa.array([above[c][0].as_py()] * len(block))
    return pa.table({"row": block["row"], "leaf": block["leaf"], "subroot": same("subroot"), "root": same("root"), "proof": pa.ListArray.from_arrays(pa.array(offsets), pairs)})


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ("doc_id",), block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per document: the columns ``keep`` names, its ``leaf``, the ``subroot`` of its group, the ``root`` and its ``proof``.

    A proof is a list of steps from the leaf to the root, each with the hashes
    ``left`` and ``right`` of the path; :func:`folded` follows it.  ``block_levels``
    are hashed in one piece; the exchange starts above them.
    """
    block = FANOUT**block_levels
    named = F.when(F.col(group).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    row = F.struct(*[F.col(f"`{c}`") for c in keep])
    leaves = docs.select(row.alias("row"), named.alias("tree"), F.col(order).alias("id"), leaf_hash([F.col(f) for f in fields]).alias("leaf"), F.monotonically_increasing_id().alias("copy"))
    leaves = _placed(stage(leaves, "leaves"), ["id", "leaf", "copy"]).withColumn("block", F.floor(F.col("place") / block)).drop("id", "copy")

    blocks = leaves.select("tree", "block", "size", "place", "leaf").groupBy("tree", "block").applyInArrow(_block_root(block_levels), "tree string, block long, size long, hash string")
    groups = _exchanged(stage(blocks.withColumn("blocks", F.ceil(F.col("size") / block)).drop("size"), "block-roots"))
    groups = stage(groups.withColumnRenamed("hash", "subroot"), "subroots")

    tops = groups.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("hash"))
    tops = _placed(tops, ["name"]).withColumnRenamed("place", "block").withColumnRenamed("size", "blocks")
    roots = tops.select("name", "block").join(_exchanged(tops.drop("name")), "block").select(F.col("name").alias("tree"), F.col("hash").alias("root"), F.col("steps").alias("last"))
    above = groups.join(roots, "tree").select("tree", "block", "subroot", "root", F.concat("steps", "last").alias("steps"))

    kept = docs.select(row.alias("row")).schema["row"]
    text = lambda name: T.StructField(name, T.StringType())
    proof = T.StructField("proof", T.ArrayType(T.StructType([text("left"), text("right")])))
    schema = T.StructType([kept, text("leaf"), text("subroot"), text("root"), proof])
    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(lambda own, upper: _prove(own, upper, block_levels), schema)
    return proven.select("row.*", "leaf", "subroot", "root", "proof")


def verified_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Check a copy of every document, its text in the column ``copied_text``, against the manifest of the originals.

    Returns the document's place in the tree, a digest of its proof, the root that
    the copy leads to, and whether that is the dataset's.
    """
    fields = [F.col(copied_text if f == "text" else f) for f in FIELDS]
    found = manifest(docs.withColumn("copied_leaf", leaf_hash(fields)), keep=["doc_id", "copied_leaf"])
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    checked = found.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": folded(F.col("copied_leaf"), F.col("proof"))})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
