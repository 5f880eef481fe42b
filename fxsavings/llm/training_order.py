"""Token sequences written to binary shards in training order.

Documents are tokenised once, joined with an end token and cut into sequences
of ``length`` tokens.  A keyed Feistel permutation with cycle walking assigns
every sequence a global slot: each number below the number of sequences comes
up exactly once, without a sort or a table of random numbers.  A shard holds a
fixed range of slots at a fixed stride, so the place of any slot is known by
arithmetic and a training run reads on from wherever it stopped.

Defined results: null and empty texts are an end token alone; the last sequence
of each input split is padded with end tokens; repeated rows are written as
often as they occur; no rows give no shards.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsavings.config import shared_work_dir
from fxsavings.llm.byte_tokens import default_ranks, tokenizer
from fxsavings.llm.stages import read_table, stage

LENGTH = 2048
PER_SHARD = 16_384  # sequences, 64 MiB at 2048 tokens of two bytes
_ROUNDS = 6


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``size - 1`` puts each index."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = _mixed(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):  # an image beyond the end is permuted on until it falls inside
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (_mixed(right + k) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= np.uint64(size)]
    return out.astype(np.int64)


def _sequences(ranks_path: str, length: int):
    """Pack the documents of a split: rows ``split, number, docs, tokens``."""

    def pack(batches) -> Iterator[pa.RecordBatch]:
        tokens, split, number = tokenizer(ranks_path), TaskContext.get().partitionId(), 0
        end = tokens.end.to_bytes(2, "little")
        rest, owners, size = bytearray(), [], 2 * length

        def cut():
            nonlocal number
            made, starts = [], np.array([at for at, _ in owners])
            for at in range(0, len(rest) - size + 1, size):
                i, j = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + size)
                made.append((split, number, [d for _, d in owners[i:j]], bytes(rest[at : at + size])))
                number += 1
            used = len(made) * size
            keep = max(0, int(np.searchsorted(starts, used, side="right")) - 1) if len(rest) > used else len(owners)
            owners[:] = [(max(0, at - used), d) for at, d in owners[keep:]]
            del rest[:used]
            columns = list(zip(*made)) or [()] * 4
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["split", "number", "docs", "tokens"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                owners.append((len(rest), doc))
                rest += tokens.encode(text.as_py() or "") + end
                if len(rest) > 512 * size:
                    yield cut()
        if rest:
            rest += end * (-len(rest) // 2 % length)
        yield cut()

    return pack


def _write_shards(folder: str, length: int, per_shard: int):
    """Write sorted slots to their shards; a shard appears under its name when it is whole."""

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        expand, out, shard, part = zstandard.ZstdDecompressor(), None, None, None

        def close():
            if out is not None:
                out.close()
                store.move(part, posixpath.join(base, shard_name(shard)))

        for batch in batches:
            slot = batch.column(0).to_numpy()
            for s, tokens in zip(slot.tolist(), batch.column(2)):
                if s // per_shard != shard:
                    close()
                    shard = s // per_shard
                    part = posixpath.join(base, f"part-{uuid.uuid4().hex}")
                    out = store.open_output_stream(part)
                out.write(expand.decompress(tokens.as_py()))
            yield pa.record_batch([batch.column(0), pa.array(slot // per_shard), pa.array(slot % per_shard * (2 * length)), batch.column(1)], names=["slot", "shard", "byte_offset", "doc_ids"])
        close()

    return write


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_training_order(docs: DataFrame, folder: str, ranks_path: str, length: int = LENGTH, per_shard: int = PER_SHARD, key: int = 0) -> DataFrame:
    """Write the shards into ``folder``, which all executors share; return where each sequence went.

    Columns: ``slot``, ``shard``, ``byte_offset`` and ``doc_ids`` (the documents
    that the sequence holds parts of).  One number for each input split, how many
    sequences it made, passes through the driver.
    """
    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    made = stage(packed.mapInArrow(_sequences(ranks_path, length), "split int, number long, docs array<long>, tokens binary"), "sequences")
    counts = {r[0]: r[1] for r in made.groupBy("split").count().collect()}
    firsts = np.zeros(max(counts, default=-1) + 2, np.int64)
    for split, n in counts.items():
        firsts[split + 1] = n
    firsts = np.cumsum(firsts)
    size = int(firsts[-1])
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)

    def place(batches):
        press = zstandard.ZstdCompressor(level=9)
        for batch in batches:
            index = firsts[batch.column(0).to_numpy()] + batch.column(1).to_numpy()
            pressed = pa.array([press.compress(t.as_py()) for t in batch.column(3)], pa.binary())
            yield pa.record_batch([pa.array(slots(index, size, key)), batch.column(2), pressed], names=["slot", "docs", "tokens"])

    placed = made.mapInArrow(place, "slot long, docs array<long>, tokens binary")
    shards = max(1, -(-size // per_shard))
    by_shard = placed.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    return stage(by_shard.mapInArrow(_write_shards(folder, length, per_shard), "slot long, shard long, byte_offset long, doc_ids array<long>"), "shard-index")


def read_sequences(folder: str, first: int, count: int, length: int = LENGTH, per_shard: int = PER_SHARD) -> Iterator[np.ndarray]:
    """The token ids of ``count`` slots from ``first`` on, read in order from the shards."""
    store, base = fs.FileSystem.from_uri(folder)
    while count > 0:
        shard, at = divmod(first, per_shard)
        n = min(count, per_shard - at)
        with store.open_input_file(posixpath.join(base, shard_name(shard))) as file:
            file.seek(at * 2 * length)
            for _ in range(n):
                yield np.frombuffer(file.read(2 * length), "<u2")
        first, count = first + n, count - n


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in training order; where each sequence went."""
    folder = shared_work_dir(spark, "training-shards")
    folder = folder if "://" in folder else f"file://{folder}" if folder.startswith("/") else folder
    return write_training_order(read_table(spark, tables_dir, "documents"), folder, default_ranks())
