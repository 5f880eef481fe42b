"""The trie of all conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns.  Conversations that begin with it
are its members; a cache that keeps the node's state reads its last turn once
instead of once per member.

Equal conversations are counted first, so each sequence of turns is one row.  The
rows are sorted into ranges by their turns.  In a range they form a matrix of turn
numbers, padded where conversations end: sorted row by row, a node starts wherever
a turn or one before it changes, and sums over runs of rows give every depth.
Long conversations continue in further matrices, so that padding stays small.
Nodes that reach over the border of a range are added up from their parts; each
range knows the rows next to it, so nothing counts twice.

Defined results: turns are ordered by ``turn``, null first, equal ones by their
content; a null role or text is an empty one; turns without a conversation id
belong to none; no conversations give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxsavings.llm.stages import stage

_WIDTH = 64  # columns of a matrix
_TURNS = 1_000_000  # in a range, about
_NODES = "key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_LAST = np.iinfo(np.int64).max


def turn_sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the digests ``turns`` of its turns in order, and their ``lengths`` in code points.

    ``members`` may list (as ``conv_id``) conversations that count even without turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    each = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("length"))
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("all"))
    if members is not None:
        found = members.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "full")
    part = lambda name, kind: F.coalesce(F.transform("all", lambda t: t[name]), F.array().cast(f"array<{kind}>")).alias(f"{name}s")
    return found.select("conv_id", part("digest", "binary").alias("turns"), part("length", "long"))


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of equal sequences: its smallest conversation, their number, and the digest of all their ids."""
    last, state, first, n = None, None, None, 0
    for batch in batches:
        done = []
        for key, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key == last:
                state.update(b",%d" % conv)
                n += 1
                continue
            if n:
                done.append((first, n, state.hexdigest()))
            last, state, first, n = key, sha256(b"%d" % conv), conv, 1
        yield _digested(done)
    yield _digested([(first, n, state.hexdigest())] if n else [])


def _digested(rows: list[tuple]) -> pa.RecordBatch:
    first, n, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.string())], names=["conv_id", "n", "ends_sha256"])


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """Equal sequences as one row, under their smallest ``conv_id``, with their number ``n`` and ``ends_sha256``.

    The ids of equal conversations pass through one task as a sorted stream, since a digest can't be split.
    """
    key = F.md5(F.array_join(F.transform("turns", F.hex), ""))
    ids = sequences.select(key.alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return sequences.join(ids.mapInArrow(_digest_ids, "conv_id long, n long, ends_sha256 string"), "conv_id")


def _turn_numbers(digests: list[bytes]) -> np.ndarray:
    """Numbers from 1 that are ordered as the digests are."""
    halves = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.r_[True, (halves[order][1:] != halves[order][:-1]).any(axis=1)] if len(order) else np.empty(0, bool)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)
    return numbers


class _Matrices:
    """Padded matrices of turn numbers, 64 turns deep each, and the nodes that start in them."""

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray, size: np.ndarray):
        start = np.cumsum(size) - size
        group = np.zeros(len(size), np.int64)
        self.parts = []
        self.fresh = np.zeros(len(size), np.int64)  # code points of turns that no earlier row shares
        self.childless = size == (0 if len(size) == 1 else -1)
        for low in range(0, int(size.max()), _WIDTH):
            rows = np.flatnonzero(size > low)
            place = low + np.arange(min(_WIDTH, int(size.max()) - low))
            has = size[rows, None] > place
            at = np.where(has, start[rows, None] + place, 0)
            matrix = np.where(has, numbers[at], 0)
            order = np.lexsort((*matrix.T[::-1], group[rows]))
            rows, has, at, matrix = rows[order], has[order], at[order], matrix[order]
            changed = np.ones_like(has)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= group[rows[1:]] != group[rows[:-1]]
            starts = np.logical_or.accumulate(changed, axis=1) & has
            self.fresh[rows] += np.where(starts, lengths[at], 0).sum(axis=1)
            ending = np.flatnonzero(size[rows] <= low + _WIDTH)
            shared = np.r_[has[1:] & ~starts[1:], np.zeros((1, has.shape[1]), bool)]  # the next row is in the same node
            self.childless[rows[ending]] = ~shared[ending, size[rows[ending]] - low - 1]
            group[rows] = np.cumsum(starts[:, -1])
            self.parts.append((rows, has, at, starts))


def _path_keys(path: list[bytes] | None) -> list[str]:
    """A name for every node on a path, from the root on."""
    state = md5()
    keys = [state.hexdigest()]
    for digest in path or ():
        state.update(digest)
        keys.append(state.hexdigest())
    return keys


def _range_nodes(paths: pa.Table, borders: pa.Table) -> pa.Table:
    """The nodes of one range of sequences; ``borders`` has the last one before it and the first one after it."""
    if not len(paths):
        return pa.table({f.split()[0]: pa.array([], pa.string() if f.endswith("string") else pa.int64()) for f in _NODES.split(", ")})
    before, after = borders["before"][0].as_py(), borders["after"][0].as_py()
    turns = [*paths["turns"].to_pylist(), *(p for p in (before, after) if p is not None)]
    real = len(paths)
    size = np.array([len(t) for t in turns])
    lengths = np.zeros(size.sum(), np.int64)
    own = np.array([x for row in paths["lengths"].to_pylist() for x in row], np.int64)
    lengths[: len(own)] = own
    padded = lambda values, rest: np.r_[np.asarray(values, np.int64), np.full(len(size) - real, rest, np.int64)]
    weight, conv = padded(paths["n"], 0), padded(paths["conv_id"], _LAST)
    is_before = np.zeros(len(size), bool)
    is_before[real : real + (before is not None)] = True
    is_border = np.arange(len(size)) >= real
    matrices = _Matrices(_turn_numbers([t for row in turns for t in row]), lengths, size)

    left = np.zeros(len(size), np.int64)  # code points of a row's turns from the current depth on
    np.add.at(left, np.repeat(np.arange(len(size)), size), lengths)
    fresh, leaf = matrices.fresh, (matrices.childless & ~is_border).astype(np.int64)
    found: list[dict[str, np.ndarray]] = []
    node, total = np.full(len(size), -1), 0  # of each row, the node at the depth above

    def add(rows: np.ndarray, starts: np.ndarray, depth: int) -> None:
        nonlocal total
        over = lambda values, how=np.add: how.reduceat(values[rows], starts)
        ends = np.full(len(starts), -1)
        numbers = np.cumsum(np.bincount(starts, minlength=len(rows))) - 1
        ending = (size[rows] == depth) & ~is_border[rows]
        ends[numbers[ending]] = rows[ending]
        found.append(
            {
                "conv_id": over(conv, np.minimum),
                "depth": np.full(len(starts), depth),
                "n_convs": over(weight),
                "n_leaves": over(leaf),
                "saved_tokens": over(weight * left) - over(fresh),
                "parent": node[rows[starts]],
                "ends": ends,
                "real": over((~is_border).astype(np.int64)) > 0,
                "begun": over(is_before, np.logical_or),
                "shared": over(is_border, np.logical_or),
            }
        )
        node[rows] = total + numbers
        total += len(starts)

    add(np.arange(len(size)), np.array([0]), 0)
    depth = 0
    for rows, has, at, starts in matrices.parts:
        for k in range(has.shape[1]):
            depth += 1
            here = has[:, k]
            add(rows[here], np.flatnonzero(starts[here, k]), depth)
            left[rows[here]] -= lengths[at[here, k]]
            fresh[rows[here]] -= np.where(starts[here, k], lengths[at[here, k]], 0)

    all_ = {c: np.concatenate([f[c] for f in found]) for c in found[0]}
    children = np.bincount(all_["parent"][1:][(all_["real"] & ~all_["begun"])[1:]], minlength=total)
    keys = {True: _path_keys(before), False: _path_keys(after)}
    key = np.full(total, None, object)
    for i in np.flatnonzero(all_["shared"]):
        key[i] = keys[bool(all_["begun"][i])][all_["depth"][i]]
    parent = np.maximum(all_["parent"], 0)
    known = (all_["parent"] >= 0) & ~all_["shared"][parent]
    digests = np.array([*paths["ends_sha256"].to_pylist(), None], object)[all_["ends"]]
    rows = np.flatnonzero(all_["real"])
    longs = lambda values, mask=None: pa.array(values[rows].astype(np.int64), mask=None if mask is None else mask[rows])
    return pa.table(
        {
            "key": pa.array(key[rows], pa.string()),
            "parent_key": pa.array(np.where(all_["parent"] >= 0, key[parent], None)[rows], pa.string()),
            "conv_id": longs(all_["conv_id"]),
            "depth": longs(all_["depth"]),
            "parent_conv_id": longs(all_["conv_id"][parent], ~known),
            "n_convs": longs(all_["n_convs"]),
            "n_children": longs(children),
            "n_leaves": longs(all_["n_leaves"]),
            "saved_tokens": longs(all_["saved_tokens"]),
            "ends_sha256": pa.array(digests[rows], pa.string()),
        }
    )


def trie_nodes(turns: DataFrame, members: DataFrame | None = None, turns_a_range: int = _TURNS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the node's smallest member and with ``depth`` names it;
    ``n_leaves`` counts the nodes without children at or below it;
    ``saved_tokens`` is what its subtree saves, in code points; ``ends_sha256``
    digests the ids of the conversations that end there.
    """
    paths = stage(distinct_sequences(stage(turn_sequences(turns, members), "turn-sequences")), "distinct-sequences")
    ranges = 1 + (paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0) // turns_a_range
    paths = stage(paths.repartitionByRange(ranges, "turns").withColumn("range", F.spark_partition_id()), "sequence-ranges")
    # One row a range: the last sequence of the range before it, the first of the one after it.
    edges = paths.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    line = Window.orderBy("range")
    borders = edges.select("range", F.lag("last").over(line).alias("before"), F.lead("first").over(line).alias("after"))
    nodes = stage(paths.groupBy("range").cogroup(borders.groupBy("range")).applyInArrow(_range_nodes, _NODES), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("key is not null").groupBy("key")
    joined = parts.agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    joined = stage(joined, "joined-nodes")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("joined_parent"))
    whole = nodes.where("key is null").unionByName(joined).join(parents, "parent_key", "left")
    nobody = F.lit(sha256().hexdigest())
    return whole.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "joined_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
