"""Documents that share most of their word shingles, found by T-occurrence search.

A document's set holds its distinct runs of ``words`` words.  Two documents are
linked when their sets' Jaccard similarity is ``percent`` percent or more, and
linked documents form a component.

Similar sets must share many shingles, so a set's partners occur in at least T of
the inverted lists of its shingles.  The search (DivideSkip) merges only the
shortest of these lists: a partner can't be missing from all of them.  What it finds
there is looked up in the long lists by binary search, and kept if it reaches the
overlap.  Sets that are in a component already leave the lists, so a large group
of copies costs about one search for each, not one for each pair.

Which sets are searched together: equal sets count as one.  Every set gets sixty
keys, each hashed from six MinHash values; sets with a common key belong to a
family.  Two sets at exactly 85 percent miss each other in all keys about once in
10^12 times.  A family too large for a task is cut into parts that all hold its
first set.  Sets linked to it within their part need no more comparison with each
other; the others are searched against every part.

Defined results: null and blank texts have an empty set and are linked with
nothing; a text with fewer words is one shingle; rows without an id are linked like
others, and a component is named by the smallest id in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.llm.components import components
from fxsavings.llm.stages import broadcast_if_small, read_table, stage

WORDS = 4
PERCENT = 85
_KEYS, _VALUES = 60, 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KNOWN_WORDS = 500_000  # whose hashes a worker remembers
_SHINGLES = 2_000_000  # searched in one task, about
_PROBES = 4_000_000  # looked up at a time


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_word_hashes = _WordHashes()


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; A-Z count as a-z, ASCII white space cuts words."""
    found = (text or "").encode().lower().split()
    run = min(words, len(found))
    if not run:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, len(found))
    hashes = np.full(len(found) - run + 1, run, np.uint64)
    for k in range(run):
        hashes = hashes * _BASE + codes[k : len(codes) - run + 1 + k]
    return np.unique(_mixed(hashes))


_draws = np.random.default_rng(85).integers(0, 2**32, (2, _KEYS * _VALUES), np.uint32)
_FACTORS, _SHIFTS = _draws[0] | np.uint32(1), _draws[1]


def family_keys(hashes: np.ndarray) -> np.ndarray:
    """The keys of a set, each from its own MinHash values."""
    short, least = (hashes >> np.uint64(32)).astype(np.uint32)[:, None], np.full(_KEYS * _VALUES, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[i : i + 1024] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    keys = np.arange(_KEYS, dtype=np.uint64)
    for value in least.reshape(_KEYS, _VALUES).T:
        keys = keys * _BASE + value
    return _mixed(keys)


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``id, text_hash, n_shingles``, ``set_id`` (equal for equal sets, null for empty ones) and ``keys`` of each row."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], [np.empty(0, np.uint64)]
            for text in batch.column(2):
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                names.append(int(_mixed(own ^ _BASE).sum(dtype=np.uint64).astype(np.int64)) if len(own) else None)
                keys.append(family_keys(own) if len(own) else keys[0])
            ends = np.cumsum([0, *map(len, keys[1:])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), lists], names=["id", "text_hash", "n_shingles", "set_id", "keys"])

    return docs.mapInArrow(each, "id long, text_hash long, n_shingles long, set_id long, keys array<long>")


class InvertedLists:
    """For each shingle the sets that hold it, of those of ``members`` that ``among`` marks."""

    def __init__(self, codes: np.ndarray, members: np.ndarray, n_codes: int, among: np.ndarray):
        kept = among[members]
        order = np.argsort(codes[kept], kind="stable")
        self.members, codes = members[kept][order], codes[kept][order]
        self.places = codes * len(among) + self.members  # ascending
        self.length = np.bincount(codes, minlength=n_codes)
        self.start = np.cumsum(self.length) - self.length
        self.n = len(among)

    def reaching(self, codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that hold at least ``least`` of the shingles ``codes``, and how many."""
        length = self.length[codes]
        if np.count_nonzero(length) < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = codes[length > 0]
        codes = codes[np.argsort(self.length[codes], kind="stable")]
        short, long = codes[: len(codes) - least + 1], codes[len(codes) - least + 1 :]
        n = self.length[short]
        merged = np.repeat(self.start[short] - np.cumsum(n) + n, n) + np.arange(n.sum())
        met, count = np.unique(self.members[merged], return_counts=True)
        met, count = met[count + len(long) >= least], count[count + len(long) >= least]
        step = max(1, _PROBES // max(1, len(long)))
        for i in range(0, len(met) if len(long) else 0, step):
            wanted = long[:, None] * self.n + met[i : i + step]
            at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            count[i : i + step] += (self.places[at] == wanted).sum(axis=0)
        return met[count >= least], count[count >= least]


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of the first one that a chain of links leads to."""
    size = np.array([len(s) for s in sets])
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.repeat(np.arange(len(sets)), size)
    ends = np.cumsum(size)
    root = np.full(len(sets), -1)
    lists, listed, open_ = InvertedLists(codes, members, len(known), root < 0), len(sets), len(sets)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], open_, waiting = first, open_ - 1, [first]
        while waiting and open_:
            if open_ * 2 < listed:  # lists without the sets that are linked already
                lists, listed = InvertedLists(codes, members, len(known), root < 0), open_
            one = waiting.pop()
            met, shared = lists.reaching(codes[ends[one] - size[one] : ends[one]], -(-percent * int(size[one]) // 100))
            near = met[(100 * shared >= percent * (size[one] + size[met] - shared)) & (root[met] < 0)]
            root[near], open_ = first, open_ - len(near)
            waiting += near.tolist()
    return root


def _search(percent: int):
    """Link the sets of each family part in a table; the family's own set comes first."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        family, piece, own = (table[c].to_numpy() for c in ("family", "piece", "set_id"))
        order = np.lexsort((own, own != family, piece, family))
        same = lambda values: np.r_[False, values[order][1:] == values[order][:-1]]
        part = same(family) & same(piece)
        order, part = order[~(part & same(own))], part[~(part & same(own))]  # a set may have been sent twice
        cuts = np.flatnonzero(~part)
        found = []
        for i, j in zip(cuts, [*cuts[1:], len(order)]):
            sets = [np.frombuffer(table["shingles"][int(k)].as_py(), np.uint64) for k in order[i:j]]
            found.append(own[order[i:j]][linked_sets(sets, percent)])
        columns = {"family": family[order], "set_id": own[order], "root": np.concatenate([np.empty(0, np.int64), *found])}
        return pa.table({c: pa.array(v, pa.int64()) for c, v in columns.items()})

    return search


def _set_rows(docs: DataFrame, words: int) -> DataFrame:
    """The rows of ``docs`` with ``shingles``, their set, in place of the text."""
    rest = [c for c in docs.columns if c != "text"]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).tobytes() for t in batch.column(len(rest))]
            yield pa.record_batch([*(batch.column(k) for k in range(len(rest))), pa.array(sets, pa.binary())], names=[*rest, "shingles"])

    ordered = docs.select(*rest, "text")
    return ordered.mapInArrow(each, ordered.withColumn("shingles", F.lit(b"")).drop("text").schema)


def _families(sets: DataFrame) -> DataFrame:
    """``set_id, family, n`` of every set that has a key in common with another one, and ``id, text_hash`` of a row with it."""
    one = stage(sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("id", "text_hash", F.col("n_shingles").alias("n"), "keys")).alias("row")), "distinct-sets")
    keys = one.select("set_id", F.explode("row.keys").alias("key"))
    before = F.lag("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    met = keys.select("set_id", before.alias("before")).where("before is not null")
    families = components(met.select(F.col("before").alias("a"), F.col("set_id").alias("b")))
    return stage(one.join(families, one["set_id"] == families["node"]).select("set_id", F.col("component").alias("family"), "row.n", "row.id", "row.text_hash"), "families")


def _links(docs: DataFrame, sets: DataFrame, words: int, percent: int, shingles_a_task: int) -> DataFrame:
    """Links ``a, b`` that connect all similar sets."""
    members = _families(sets)
    sizes = members.groupBy("family").agg((1 + F.floor(F.sum("n") / shingles_a_task)).alias("pieces"))
    spread = lambda c: F.pmod(F.xxhash64("set_id"), F.col(c))
    every = lambda c: F.sequence(F.lit(0).cast("long"), F.col(c) - 1)
    piece = F.explode(F.when(F.col("set_id") == F.col("family"), every("pieces")).otherwise(F.array(spread("pieces"))))
    dealt = stage(members.join(sizes, "family").withColumn("piece", piece), "family-pieces")
    total, most = dealt.agg(F.sum("n"), F.max("pieces")).first()
    tasks = 1 + (total or 0) // shingles_a_task

    rows = docs.join(broadcast_if_small(dealt), docs["id"].eqNullSafe(dealt["id"]) & (docs["text_hash"] == dealt["text_hash"]))
    held = _set_rows(rows.select("family", "pieces", "piece", "set_id", "n", "text"), words)
    searched = lambda parts: parts.groupBy(F.pmod(F.xxhash64("family", "piece"), F.lit(tasks))).applyInArrow(_search(percent), "family long, set_id long, root long")
    link = lambda roots: roots.where("set_id <> root").select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    if (most or 1) == 1:
        return link(searched(held.select("family", "piece", "set_id", "shingles")))

    # Families in several pieces: sets that aren't linked to the first one are searched against every piece.
    held = stage(held, "family-sets")
    roots = stage(searched(held.select("family", "piece", "set_id", "shingles")), "roots")
    cut = held.where("pieces > 1")
    loose = cut.join(roots.where("root <> family").select("set_id"), "set_id", "left_semi")
    layers = loose.groupBy("family").agg((1 + F.floor(F.sum("n") / shingles_a_task)).alias("layers"))
    ask = loose.join(layers, "family").withColumn("piece", F.explode(every("pieces"))).withColumn("layer", spread("layers"))
    asked = cut.join(layers, "family").withColumn("layer", F.explode(every("layers")))
    both = ask.unionByName(asked).select("family", (F.col("piece") * F.col("layers") + F.col("layer")).alias("piece"), "set_id", "shingles")
    return link(roots).unionByName(link(searched(both)))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, shingles_a_task: int = _SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id, text``).

    The keys are made for 85 percent; lower thresholds would lose links.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be {PERCENT} or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    sets = stage(shingle_sets(docs, words), "shingle-sets")
    tied = components(_links(docs, sets, words, percent, shingles_a_task))
    least = sets.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
    named = stage(least.join(tied, least["set_id"] == tied["node"], "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component")), "named-sets")
    names = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("set_id", "component_id")
    found = sets.join(names, "set_id", "left")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
