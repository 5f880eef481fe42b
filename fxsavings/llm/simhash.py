"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of the hashes of all
shingles (runs of ``shingle`` words) of a text.  Documents whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked documents form a
component.

Search: the fingerprint is cut into two halves.  Of two fingerprints within
``max_bits`` bits, one half differs in at most ``max_bits // 2`` bits.  So every
fingerprint is filed in a table under each half, looks up the small Hamming
ball around each of its halves, and complete distances decide.  Only distinct
fingerprints take part, and a table entry passes on a spanning forest of its
links: a group of copies costs no pairs.

Defined results: null and blank texts have fingerprint zero, which links like
any other; a text with fewer words than a shingle counts as one shingle; a null
id is never the name of a component unless all of its documents lack one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.llm.components import components
from fxsavings.llm.packed import PACKED, packed_batch, packed_rows, unpack
from fxsavings.llm.stages import read_table, stage

SHINGLE = 3
MAX_BITS = 3
_SEED = 42
_ENTRY = [("half", "u1"), ("key", "u4"), ("fp", "u8"), ("probe", "u1")]
_ENTRIES = 2_000_000  # table entries that one group holds
_PAIRS = 2_000_000  # distances computed at a time
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text, A-Z taken as a-z, words cut at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, _SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-shingle]].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], np.uint64)
    planes = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(planes[:, k], minlength=256) @ _BITS for k in range(7, -1, -1)])
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with its text replaced by ``fp``, the fingerprint as a signed long."""
    rest = [c for c in docs.columns if c != text_col]

    def each(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(batch.schema.get_field_index(text_col))], np.uint64)
            yield pa.record_batch([*(batch.column(batch.schema.get_field_index(c)) for c in rest), pa.array(found.view(np.int64))], names=[*rest, "fp"])

    schema = docs.select(*[F.col(f"`{c}`") for c in rest], F.lit(0).cast("long").alias("fp")).schema
    return docs.mapInArrow(each, schema)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep connected what the given ones connect, one per node at most."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, label = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        if (label[i] == least).all() and (label[j] == least).all():
            break
        old = label.copy()
        for end in (i, j, old[i], old[j]):
            np.minimum.at(label, end, least)
        label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _ball(bits: int) -> np.ndarray:
    """Masks of 32 bits with at most so many bits set."""
    return np.array([sum(1 << k for k in c) for n in range(bits + 1) for c in combinations(range(32), n)], np.uint32)


def _send_entries(max_bits: int, groups: int):
    ball = _ball(max_bits // 2)

    def send(batches):
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for lo in range(0, len(fp), 20_000):
                own = fp[lo : lo + 20_000]
                for half in (0, 1):
                    value = (own >> np.uint64(32 * half)).astype(np.uint32)
                    keys = np.concatenate([value, (value[:, None] ^ ball).ravel()])
                    rows = {"half": np.full(len(keys), half, np.uint8), "key": keys, "fp": np.concatenate([own, np.repeat(own, len(ball))]), "probe": np.arange(len(keys)) >= len(own)}
                    mixed = (keys * np.uint32(2654435761)).astype(np.uint64) * np.uint64(groups) >> np.uint64(32)
                    yield packed_batch(list(packed_rows(half, mixed, _ENTRY, rows)))

    return send


def _match_entries(max_bits: int):
    def match(table: pa.Table) -> pa.Table:
        rows = unpack(_ENTRY, table["packed"].to_pylist())
        key = rows["half"].astype(np.uint64) << np.uint64(32) | rows["key"]
        filed, probe = rows["probe"] == 0, rows["probe"] == 1
        order = np.argsort(key[filed], kind="stable")
        keys, members = key[filed][order], rows["fp"][filed][order]
        low, high = np.searchsorted(keys, key[probe]), np.searchsorted(keys, key[probe], side="right")
        asked = rows["fp"][probe]
        more = high - low > 0
        low, high, asked = low[more], high[more], asked[more]
        counts = np.cumsum(high - low)
        a, b, at = np.empty(0, np.uint64), np.empty(0, np.uint64), 0
        while at < len(asked):
            done = counts[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(counts, done + _PAIRS, side="right")))
            n = high[at:to] - low[at:to]
            left = np.repeat(asked[at:to], n)
            right = members[np.repeat(low[at:to] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())]
            near = (np.bitwise_count(left ^ right) <= max_bits) & (left != right)
            a, b = _forest(np.r_[a, left[near]], np.r_[b, right[near]])
            at = to
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return match


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (column ``fp``) within ``max_bits`` bits."""
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be 0 to 5: larger balls make too many lookups")
    groups = 1 + distinct.count() * 2 * (len(_ball(max_bits // 2)) + 1) // _ENTRIES
    sent = distinct.select("fp").mapInArrow(_send_entries(max_bits, groups), PACKED)
    return sent.groupBy("part").applyInArrow(_match_entries(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, other columns given, ``fp`` and ``component_id``.

    The component of a document is named by the smallest id that a chain of
    links reaches, its own included.
    """
    found = stage(fingerprints(docs, text_col, shingle), "fingerprints")
    distinct = stage(found.groupBy("fp").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    tied = components(linked_fingerprints(distinct, max_bits))
    named = distinct.join(tied, distinct["fp"] == tied["node"], "left").select("fp", "least", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select(F.col("fp").alias("named_fp"), "component_id")
    return found.join(names, found["fp"] == names["named_fp"]).drop("named_fp")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each component, the row with the smallest id.

    Among rows with that id, the one whose text has the smallest hash stays;
    of wholly equal rows, one.
    """
    last = F.lit(2**63 - 1)
    key = [F.coalesce(F.col("doc_id").cast("long"), last).alias("_id"), F.xxhash64("text").alias("_text")]
    found = near_duplicates(docs.select(*key, "text"), "_id")
    kept = found.groupBy("component_id").agg(F.min(F.struct("_id", "_text")).alias("k")).select("k.*")
    rows = docs.select(*key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    copy = F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_id"))
    return rows.join(kept, ["_id", "_text"], "left_semi").withColumn("_copy", copy).where("_copy = 1").select("row.*")
