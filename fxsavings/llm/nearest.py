"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by pseudo-random rotations (sign flips and fast Hadamard
transforms, three times) and filed under the signed axis that is nearest.  Each
of several tables has a rotation of its own.  A query looks into the buckets of
its ``probes`` nearest axes in every table, and the vectors found there are
ranked by their exact cosine.

Bucket contents are dealt over groups.  Buckets of more than ``_BUCKET_ROWS`` vectors
are counted first and split into parts; only their queries are copied to every part.
Each part ranks on its own, its queries in blocks of at most ``_CELLS`` cosines, and
compares copies of one vector only once: of equal vectors no more than the ``k + 1``
smallest ids can be among the nearest.  Only the nearest few of each part are passed on.

A query that meets fewer than ``_ENOUGH`` other ids in the average table, as among few
vectors or with a rare length, is compared with every vector of its length instead, in
slices of ``_SLICE_ROWS`` vectors.  With many such queries the slices grow, up to
``_BUCKET_ROWS``, so that the copies of the queries stay fewer than the vectors.

Defined results: vectors that are null, zero or hold null or non-finite numbers
take no part; only vectors of equal length compare; a query's own id is never
its neighbour; repeated ids count once, with the nearest of their vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsavings.llm.stages import read_table, stage

TABLES = 16
PROBES = 6
NEIGHBOURS = 5
_BUCKET_ROWS = 200_000
_GROUP_BYTES = 32 << 20
_CELLS = 4 << 20
_ENOUGH = 100
_SLICE_ROWS = 5000


def _rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows padded to a power of two and rotated as the table has it."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    rng = np.random.default_rng([table, size])
    for _ in range(3):
        x, h = x * rng.choice([-1.0, 1.0], size), 1
        while h < size:
            pairs = x.reshape(len(x), -1, 2, h)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            h *= 2
    return x


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row, the numbers of its nearest signed axes, nearest first."""
    turned = _rotated(x, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _by_width(batch: pa.RecordBatch):
    """Vectors of equal length, the length, and which rows of the batch they are."""
    width = np.diff(batch.column(1).offsets.to_numpy())
    for n in np.unique(width):
        rows = np.flatnonzero(width == n)
        yield int(n), rows, np.stack([batch.column(1)[int(i)].values.to_numpy() for i in rows]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)


def _filed(batch: pa.RecordBatch, parts: list, buckets: list, rows: list, raw: list) -> pa.RecordBatch:
    """The filed rows; those of queries also name the vector they belong to."""
    rest = [batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, *range(2, batch.num_columns))]
    columns = [pa.array(parts, pa.int32()), pa.array(buckets, pa.int64()), pa.array(raw, pa.binary()), *rest]
    return pa.record_batch(columns, names=["part", "bucket", "raw", "vec_id", "vector"][: len(columns)])


def _buckets(unit: np.ndarray, tables: int, probes: int):
    """For each table, the buckets that the rows probe; no two lengths or tables share one."""
    n = unit.shape[1]  # padded to less than 2 * n, which has less than 4 * n signed axes
    for table in range(tables):
        yield (n * tables + table) * 4 * n + nearest_axes(unit, table, probes)


def _count_buckets(tables: int):
    """``bucket, rows`` of every batch."""

    def count(batches):
        for batch in batches:
            for _, _, x in _by_width(batch):
                found = [np.unique(b, return_counts=True) for b in _buckets(_unit(x), tables, 1)]
                yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names=["bucket", "rows"])

    return count


def _file(query: bool, tables: int, probes: int, splits: dict[int, int], groups: int):
    """Deal vectors to the buckets of their nearest axes."""

    def deal(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for n, own, x in _by_width(batch):
                raw = [r.tobytes() for r in x]
                out: list[list] = [[], [], [], []]
                for probed in _buckets(_unit(x), tables, probes if query else 1):
                    for k, row in enumerate(probed.tolist()):
                        for bucket in row:
                            parts = splits.get(bucket, 1)
                            for split in range(parts) if query else [int(ids[own[k]]) % parts]:
                                for column, v in zip(out, ((bucket + split) % groups, bucket << 24 | split, int(own[k]), raw[k])):
                                    column.append(v)
                yield _filed(batch, *out)

    return deal


def _slice(query: bool, slices: dict[int, range]):
    """Deal vectors to one slice of their length, and queries to all of them."""

    def deal(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for n, own, x in _by_width(batch):
                out: list[list] = [[], [], [], []]
                parts = slices.get(n, range(0))
                for i, r in zip(own.tolist(), x):
                    for part in parts if query or not parts else [parts[int(ids[i]) % len(parts)]]:
                        for column, v in zip(out, (part, part, i, r.tobytes())):
                            column.append(v)
                yield _filed(batch, *out)

    return deal


def _first_copies(ids: np.ndarray, raw: pa.Array, k: int) -> np.ndarray:
    """Places of the rows to compare, in order of id: of equal vectors, the ``k + 1`` smallest ids."""
    vector = raw.dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, vector))
    order = order[np.r_[True, (np.diff(ids[order]) != 0) | (np.diff(vector[order]) != 0)]]
    starts = np.flatnonzero(np.r_[True, np.diff(vector[order]) != 0])
    copy = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    kept = order[copy <= k]
    return kept[np.argsort(ids[kept], kind="stable")]


def _rank(k: int, cells: int = _CELLS):
    """Within each bucket, the ``k`` nearest candidates of every query; the first row says how many ids it met."""

    def by_bucket(table: pa.Table):
        bucket = table["bucket"].to_numpy()
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else np.empty(0, int)
        raw = table["raw"].combine_chunks()
        for i, j in zip(cuts, np.r_[cuts[1:], len(order)]):
            yield int(bucket[order[i]]), order[i:j], raw.take(pa.array(order[i:j]))

    def matrix(raw) -> np.ndarray:
        return np.frombuffer(b"".join(raw.to_pylist()), np.float32).reshape(len(raw), -1).astype(np.float64)

    def rank(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        asked = {b: (rows, raw) for b, rows, raw in by_bucket(queries)}
        query_ids, vectors, known = queries["vec_id"].to_numpy(), queries["vector"].to_numpy(), candidates["vec_id"].to_numpy()
        out: list[list] = [[], [], [], [], []]
        for bucket, rows, raw in by_bucket(candidates):
            if bucket not in asked:
                continue
            ids = known[rows]
            present = np.unique(ids)
            rows = _first_copies(ids, raw, k)
            ids, x = ids[rows], matrix(raw.take(pa.array(rows)))
            lengths = np.sqrt((x * x).sum(axis=1))
            first = np.flatnonzero(np.r_[True, np.diff(ids) != 0])
            block = max(1, cells // len(ids))
            for at in range(0, len(asked[bucket][0]), block):
                places, y = asked[bucket][0][at : at + block], matrix(asked[bucket][1].slice(at, block))
                own = query_ids[places]
                met = len(present) - np.isin(own, present)
                own_lengths = np.sqrt((y * y).sum(axis=1))
                rough = (y @ x.T) / own_lengths[:, None] / lengths
                nearest = np.where(ids[first] == own[:, None], -np.inf, np.maximum.reduceat(rough, first, axis=1))  # of each id
                # The product above may round equal vectors apart.
                least = np.partition(nearest, len(first) - k, axis=1)[:, len(first) - k] - 1e-9 if len(first) > k else np.full(len(own), -np.inf)
                for q in range(len(own)):
                    other = np.flatnonzero((rough[q] >= least[q]) & (ids != own[q]))
                    score = (x[other] * y[q]).sum(axis=1) / (lengths[other] * own_lengths[q])
                    best = np.lexsort((ids[other], -score))
                    best = best[np.sort(np.unique(ids[other[best]], return_index=True)[1])[:k]]
                    for column, v in zip(out, (own[q], vectors[places[q]])):
                        column += [int(v)] * len(best)
                    out[2] += [int(met[q]), *[0] * (len(best) - 1)][: len(best)]
                    out[3] += ids[other[best]].tolist()
                    out[4] += score[best].tolist()
        kinds = {"query_id": pa.int64(), "vector": pa.int64(), "met": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), out)})

    return rank


def _usable(vector: str) -> Column:
    """Whether a vector takes part in the search."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _nearest(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` nearest ids for each value of ``keys``, and how many ids it met in all buckets."""
    once = found.groupBy(*keys, "vec_id").agg(F.max("score").alias("score"), F.sum("met").alias("met"))
    own = Window.partitionBy(*keys)
    ranked = once.withColumn("met", F.sum("met").over(own)).withColumn("rank", F.row_number().over(own.orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest ``k`` found for each query.

    Both inputs have ``vec_id`` and ``embedding``.  Ties go to the smaller id.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(F.col("vec_id").isNotNull() & _usable("embedding"))
    vectors, queries = usable(vectors), usable(queries).withColumn("vector", F.xxhash64("embedding")).dropDuplicates(["vec_id", "vector"])
    sizes = {r[0]: r[1] for r in vectors.groupBy(F.size("embedding")).count().collect()}
    n, width = sum(sizes.values()), max(sizes, default=1)
    splits = {}
    if n > _BUCKET_ROWS:  # otherwise no bucket holds as many
        counted = vectors.mapInArrow(_count_buckets(tables), "bucket long, rows long").groupBy("bucket").agg(F.sum("rows").alias("rows"))
        splits = {r[0]: -(-r[1] // _BUCKET_ROWS) for r in counted.where(F.col("rows") > _BUCKET_ROWS).collect()}  # one for each axis at most
    groups = 1 + n * tables * (4 * width + 16) // _GROUP_BYTES

    def search(deal, *how) -> DataFrame:
        schema = "part int, bucket long, raw binary, vec_id long"
        filed, asked = vectors.mapInArrow(deal(False, *how), schema), queries.mapInArrow(deal(True, *how), f"{schema}, vector long")
        return filed.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(_rank(k), "query_id long, vector long, met long, vec_id long, score double")

    found = stage(_nearest(search(_file, tables, probes, splits, groups), ["query_id", "vector"], k), "near-vectors").drop("rank")
    served = found.where(F.col("met") >= _ENOUGH * tables).select(F.col("query_id").alias("vec_id"), "vector").distinct()
    queries = queries.join(served, ["vec_id", "vector"], "left_anti").select("vec_id", "embedding", "vector")
    slices, at = {}, 0
    for size, asked in sorted((r[0], r[1]) for r in queries.groupBy(F.size("embedding")).count().collect() if r[0] in sizes):
        parts = 1 + max(sizes[size] // _BUCKET_ROWS, min(sizes[size] // _SLICE_ROWS, sizes[size] // asked))
        slices[size] = range(at, at := at + parts)
    if slices:
        vectors = vectors.where(F.size("embedding").isin(list(slices)))
        found = found.unionByName(search(_slice, slices))
    return _nearest(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def sampled_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
