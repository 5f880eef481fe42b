"""Rows of numbers packed into compressed blobs.

Steps that exchange hundreds of numbers per document send one row for many of
them: Spark deals out and groups the blobs, numpy works inside each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import types as T

PACKED = T.StructType(
    [
        T.StructField("kind", T.IntegerType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("packed", T.BinaryType()),
    ]
)


def pack(fields: list, rows: dict[str, np.ndarray]) -> bytes:
    """Arrays as compressed byte planes."""
    planes = [np.ascontiguousarray(rows[f].astype(t, copy=False)).view(np.uint8).reshape(-1, np.dtype(t).itemsize).T.tobytes() for f, t in fields]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(fields: list, packed: list[bytes]) -> dict[str, np.ndarray]:
    width = sum(np.dtype(t).itemsize for _, t in fields)
    found: dict[str, list] = {f: [np.empty(0, t)] for f, t in fields}
    for blob in packed:
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
        n, at = len(raw) // width, 0
        for f, t in fields:
            size = np.dtype(t).itemsize
            found[f].append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(t).ravel())
            at += n * size
    return {f: np.concatenate(v) for f, v in found.items()}


def take(rows: dict[str, np.ndarray], which: np.ndarray) -> dict[str, np.ndarray]:
    return {k: v[which] for k, v in rows.items()}


def packed_rows(kind: int, part: np.ndarray, fields: list, rows: dict[str, np.ndarray]) -> Iterator[tuple]:
    order = np.argsort(part, kind="stable")
    part, rows = part[order], take(rows, order)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
    for i, j in zip(cuts, [*cuts[1:], len(part)]):
        yield kind, int(part[i]), pack(fields, {k: v[i:j] for k, v in rows.items()})


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    kind, part, packed = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(kind, pa.int32()), pa.array(part, pa.int32()), pa.array(packed, pa.binary())], names=["kind", "part", "packed"])
