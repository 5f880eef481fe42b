"""Removal of long byte strings that an earlier document already holds.

A byte of a document goes when some string of ``min_bytes`` bytes covers it
that also starts in a document with a smaller id.  Matches never cross
documents and are judged on the input, not on what is left.

Method: a suffix array over sampled suffixes.

* Every window of ``min_bytes`` bytes elects one of the suffixes starting in
  it: the one whose leading bytes have the smallest hash.  Equal windows elect
  the same suffix, so comparing elected suffixes (one in about sixteen) finds
  every repeat.
* Splitters sampled from the input range-partition the suffixes by leading
  bytes.  Each bucket is sorted by multikey quicksort, one machine word at a
  time and only among suffixes still tied.  All suffixes with equal leading
  bytes fall into one bucket, so no run of equals crosses a boundary.
* Suffixes that also agree on everything around them within their windows
  (length and a hash beside the leading bytes) are repeats as a whole.  Where
  they agree on the leading bytes only, the end of a repeat is near: their
  windows are compared one by one in a second pass.

Each task first resolves repeats among its own documents and passes on one
suffix per distinct string.  A passage that a third of all documents share thus
costs one row per task and string, not one per document.

Defined results: null text counts as empty; a null id counts as larger than any
other; rows with one id never remove from each other; other columns pass
through unread.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxsavings.llm.packed import PACKED, pack, packed_batch, packed_rows, take, unpack
from fxsavings.llm.stages import read_table, stage

LEAD = 20  # leading bytes compared when suffixes are sorted
MIN_BYTES = 50
_BATCH_BYTES = 1 << 19  # text hashed at a time, so that arrays stay in cache
_FLUSH = 1_500_000  # suffixes a task gathers before it resolves and sends them
_BUCKET_BYTES = 24 << 20  # text whose suffixes share a bucket
_PART_BYTES = 16 << 20  # text that one group of documents holds
_SAMPLE_DOCS = 1000  # documents, at most about so many, whose suffixes give the splitters
_NO_ID = np.iinfo(np.int64).max

_SUFFIX = [("w0", "u8"), ("w1", "u8"), ("w2", "u4"), ("rest", "u8"), ("doc", "i8"), ("tag", "u2"), ("start", "u4"), ("more", "u1")]
_SPAN = [("doc", "i8"), ("tag", "u2"), ("start", "u4"), ("end", "u4")]
_WINDOW = [("w0", "u8"), ("w1", "u8"), ("doc", "i8"), ("tag", "u2"), ("start", "u4")]
_SPANS, _EDGES, _KEYS = 1, 2, 0  # kinds of packed rows

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * _BATCH_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class _Hashes:
    """Hash of any slice of a byte array in constant time, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all slices of one width."""
        return _mixed((self.sums[width:] - self.sums[:-width]) * self.down[: len(self.sums) - width])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def multikey_order(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of rows by several words, and where each run of equal rows starts.

    Every further word is read only for rows tied on all words before it.
    """
    order = np.argsort(words[0], kind="stable")
    first = words[0][order]
    new = np.r_[True, first[1:] != first[:-1]] if len(order) else np.empty(0, bool)
    for word in words[1:]:
        run = np.cumsum(new)
        tied = np.flatnonzero(~new | np.r_[~new[1:], False]) if len(new) else np.empty(0, np.intp)
        if not len(tied):
            break
        rows = order[tied]
        inner = np.lexsort((word[rows], run[tied]))
        order[tied] = rows[inner]
        values = word[order[tied]]
        new[tied[1:]] |= (values[1:] != values[:-1]) & (np.diff(tied) == 1)
    return order, new


def _elected(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """The suffixes elected by the windows of some documents: first and last window, position."""
    width = min_bytes - LEAD + 1
    if len(data) < min_bytes:
        return (np.empty(0, np.int64),) * 3 + (None,)
    hashes = _Hashes(data)
    # The low half holds the position: ties go to the earlier one, in every document.
    least = (hashes.every(LEAD) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data) - LEAD + 1, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    whole = np.zeros(len(data) + 1, np.int32)
    lengths = np.diff(offsets)
    long = lengths >= min_bytes
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - min_bytes + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole[: len(least)]) > 0)
    at = least[starts].astype(np.uint32)
    new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.empty(0, np.intp)
    last = np.r_[new[1:], len(at)] - 1 if len(at) else new
    return starts[new], starts[last], at[new].astype(np.int64), hashes


def _suffixes(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, tags: np.ndarray, min_bytes: int) -> dict[str, np.ndarray]:
    first, last, at, hashes = _elected(data, offsets, min_bytes)
    if not len(first):
        return {f: np.empty(0, t) for f, t in _SUFFIX}
    lead = np.lib.stride_tricks.sliding_window_view(data, LEAD)[at]
    words = [np.ascontiguousarray(lead[:, i:j]).view(t).ravel().astype(t[1:]) for i, j, t in ((0, 8, ">u8"), (8, 16, ">u8"), (16, 20, ">u4"))]
    shape = ((at - first) * 64 + (last - first)).astype(np.uint64)
    rest = _mixed(hashes.of(first, last + min_bytes) + shape * np.uint64(_BASE)) & np.uint64(0xFFFFFFFFFFFF0000)
    row = np.searchsorted(offsets, first, side="right") - 1
    return {"w0": words[0], "w1": words[1], "w2": words[2], "rest": rest, "doc": docs[row], "tag": tags[row], "start": (first - offsets[row]).astype(np.uint32), "more": (last - first).astype(np.uint8)}


def _batches(batch: pa.RecordBatch, limit: int) -> Iterator[tuple]:
    """(bytes, offsets, ids, tags) of slices of an Arrow batch with columns doc, tag, text."""
    text = batch.column(batch.schema.get_field_index("text")).fill_null("").cast(pa.large_binary())
    if not len(text):
        return
    _, where, data = text.buffers()
    offsets = np.frombuffer(where, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    docs = batch.column(batch.schema.get_field_index("doc")).to_numpy(zero_copy_only=False)
    tags = batch.column(batch.schema.get_field_index("tag")).to_numpy(zero_copy_only=False).astype(np.uint16)
    i = 0
    while i < len(docs):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], docs[i:j], tags[i:j]
        i = j


def _earliest(run: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For rows sorted by run, the smallest id of each row's run."""
    return np.minimum.reduceat(docs, np.flatnonzero(run))[np.cumsum(run) - 1] if len(docs) else docs


def _by_document(kind: int, rows: dict[str, np.ndarray], parts: int) -> Iterator[tuple]:
    return packed_rows(kind, np.mod(rows["doc"] ^ rows["tag"].astype(np.int64), parts), _SPAN, rows)


def _whole_spans(rows: dict[str, np.ndarray], which: np.ndarray, min_bytes: int) -> dict[str, np.ndarray]:
    start = rows["start"][which]
    return {"doc": rows["doc"][which], "tag": rows["tag"][which], "start": start, "end": start + rows["more"][which] + np.uint32(min_bytes)}


def _sorted_suffixes(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Suffixes in order of their leading bytes; runs equal on those; rows repeated as a whole."""
    order, run = multikey_order([rows["w0"], rows["w1"], rows["w2"]])
    if not len(order):
        return rows, run, run
    tied = np.flatnonzero(~run | np.r_[~run[1:], False])
    inner = np.lexsort((rows["rest"][order[tied]], np.cumsum(run)[tied]))
    order[tied] = order[tied][inner]
    rows = take(rows, order)
    same = run | np.r_[True, rows["rest"][1:] != rows["rest"][:-1]]
    return rows, run, rows["doc"] > _earliest(same, rows["doc"])


def _send_suffixes(min_bytes: int, parts: int, splits: list[tuple[int, int]]):
    def resolve(found: list[dict]) -> Iterator[tuple]:
        rows, _, whole = _sorted_suffixes({f: np.concatenate([x[f] for x in found]) for f, _ in _SUFFIX})
        yield from _by_document(_SPANS, _whole_spans(rows, whole, min_bytes), parts)
        rows = take(rows, ~whole)
        at = []
        for a, b in splits:
            low, high = np.searchsorted(rows["w0"], np.uint64(a)), np.searchsorted(rows["w0"], np.uint64(a), side="right")
            at.append(low + np.searchsorted(rows["w1"][low:high], np.uint64(b)))
        for k, (i, j) in enumerate(zip([0, *at], [*at, len(rows["w0"])])):
            if j > i:
                yield _KEYS, k, pack(_SUFFIX, {f: v[i:j] for f, v in rows.items()})

    def send(batches):
        found, n = [], 0
        for batch in batches:
            for piece in _batches(batch, _BATCH_BYTES):
                found.append(_suffixes(*piece, min_bytes))
                n += len(found[-1]["doc"])
                if n >= _FLUSH:
                    yield packed_batch(list(resolve(found)))
                    found, n = [], 0
        if n:
            yield packed_batch(list(resolve(found)))

    return send


def _match_suffixes(min_bytes: int, parts: int):
    """Per bucket: repeats as a whole, and windows left to compare at the ends of repeats."""

    def match(table: pa.Table) -> pa.Table:
        kinds, blobs = table["kind"].to_pylist(), table["packed"].to_pylist()
        passed = [(k, p, b) for k, p, b in zip(kinds, table["part"].to_pylist(), blobs) if k != _KEYS]
        rows, run, whole = _sorted_suffixes(unpack(_SUFFIX, [b for k, b in zip(kinds, blobs) if k == _KEYS]))
        found = list(_by_document(_SPANS, _whole_spans(rows, whole, min_bytes), parts))
        if len(run):
            later = ~whole & (rows["doc"] > _earliest(run, rows["doc"]))
            open_runs = np.logical_or.reduceat(later, np.flatnonzero(run))[np.cumsum(run) - 1]
            found += _by_document(_EDGES, _whole_spans(rows, open_runs & ~whole, min_bytes), parts)
        return pa.Table.from_batches([packed_batch(passed + found)])

    return match


def _resolved(rows: dict[str, np.ndarray], min_bytes: int) -> tuple[dict, dict]:
    """Windows that an earlier document holds too, as spans; and the others."""
    order, run = multikey_order([rows["w0"], rows["w1"]])
    rows = take(rows, order)
    later = rows["doc"] > _earliest(run, rows["doc"])
    spans = take(rows, later)
    order = np.lexsort((spans["start"], spans["tag"], spans["doc"]))
    spans = take(spans, order)
    if len(order):  # neighbouring windows become one span
        new = np.r_[True, (np.diff(spans["doc"]) != 0) | (np.diff(spans["tag"]) != 0) | (spans["start"][1:] > spans["start"][:-1] + 1)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(new)] - 1
        spans = {"doc": spans["doc"][first], "tag": spans["tag"][first], "start": spans["start"][first], "end": spans["start"][last] + np.uint32(min_bytes)}
    else:
        spans = {f: np.empty(0, t) for f, t in _SPAN}
    return spans, take(rows, ~later)


def _send_windows(min_bytes: int, parts: int, buckets: int):
    def send(docs: pa.Table, edges: pa.Table) -> pa.Table:
        wanted = unpack(_SPAN, edges["packed"].to_pylist())
        order = np.lexsort((wanted["tag"], wanted["doc"]))
        wanted = take(wanted, order)
        out: dict[str, list] = {f: [np.empty(0, t)] for f, t in _WINDOW}
        for batch in docs.to_batches() if len(order) else []:
            for data, offsets, ids, tags in _batches(batch, _BATCH_BYTES):
                low, high = np.searchsorted(wanted["doc"], ids), np.searchsorted(wanted["doc"], ids, side="right")
                if not (high > low).any():
                    continue
                hashes = _Hashes(data)
                for k in np.flatnonzero(high > low):
                    own = slice(low[k], high[k])
                    mine = wanted["tag"][own] == tags[k]
                    first, end = wanted["start"][own][mine].astype(np.int64), wanted["end"][own][mine].astype(np.int64)
                    counts = end - first - min_bytes + 1
                    start = np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
                    start = start[start + min_bytes <= offsets[k + 1] - offsets[k]]
                    at = start + offsets[k]
                    half = min_bytes // 2
                    out["w0"].append(hashes.of(at, at + min_bytes))
                    out["w1"].append(hashes.of(at, at + half))
                    out["doc"].append(np.full(len(at), ids[k]))
                    out["tag"].append(np.full(len(at), tags[k]))
                    out["start"].append(start.astype(np.uint32))
        spans, rows = _resolved({f: np.concatenate(v) for f, v in out.items()}, min_bytes)
        bucket = (rows["w0"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        found = [*_by_document(_SPANS, spans, parts), *packed_rows(_KEYS, bucket, _WINDOW, rows)]
        return pa.Table.from_batches([packed_batch(found)])

    return send


def _match_windows(min_bytes: int, parts: int):
    def match(table: pa.Table) -> pa.Table:
        kinds, blobs = table["kind"].to_pylist(), table["packed"].to_pylist()
        passed = [(k, p, b) for k, p, b in zip(kinds, table["part"].to_pylist(), blobs) if k != _KEYS]
        spans, _ = _resolved(unpack(_WINDOW, [b for k, b in zip(kinds, blobs) if k == _KEYS]), min_bytes)
        return pa.Table.from_batches([packed_batch(passed + list(_by_document(_SPANS, spans, parts)))])

    return match


def _merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return list(zip(start[new].tolist(), end[np.r_[new[1:], len(start)] - 1].tolist()))


def _on_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans shrunk so that no character is cut."""
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    found = []
    for a, b in spans:
        while inside(a):
            a += 1
        while inside(b):
            b -= 1
        if b > a:
            found.append((a, b))
    return found


def _cut(parts: int, keep_text: bool):
    def cut(docs: pa.Table, removed: pa.Table) -> pa.Table:
        spans = unpack(_SPAN, removed["packed"].to_pylist())
        order = np.lexsort((spans["tag"], spans["doc"]))
        spans = take(spans, order)
        out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept")}
        for text, doc, tag in zip(docs["text"], docs["doc"].to_pylist(), docs["tag"].to_pylist()):
            data = (text.as_py() or "").encode()
            i, j = np.searchsorted(spans["doc"], doc), np.searchsorted(spans["doc"], doc, side="right")
            mine = spans["tag"][i:j] == tag
            gone = _merged(spans["start"][i:j][mine], spans["end"][i:j][mine]) if mine.any() else []
            cuts = _on_characters(data, gone) if keep_text else gone
            kept = b"".join(data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)]))
            out["n_bytes"].append(len(data))
            out["n_removed"].append(sum(b - a for a, b in gone))
            out["n_spans"].append(len(gone))
            out["kept"].append(kept.decode() if keep_text else hashlib.sha256(kept).hexdigest())
        kinds = {"kept": pa.string()}
        return pa.table({"row": docs["row"], **{k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()}})

    return cut


def _splitters(keyed: DataFrame, n_docs: int, buckets: int, min_bytes: int) -> list[tuple[int, int]]:
    """Leading words that cut a bounded sample of suffixes into equal shares."""
    if buckets < 2:
        return []

    def lead(batches):
        for batch in batches:
            for piece in _batches(batch, _BATCH_BYTES):
                rows = _suffixes(*piece, min_bytes)
                pick = np.random.default_rng(len(rows["doc"])).permutation(len(rows["doc"]))[:2000]
                yield pa.record_batch([pa.array(rows[w][pick].view(np.int64)) for w in ("w0", "w1")], names=["w0", "w1"])

    share = min(1.0, _SAMPLE_DOCS / max(1, n_docs))
    found = keyed.sample(share, seed=7).mapInArrow(lead, "w0 long, w1 long").toPandas().to_numpy().view(np.uint64)
    if not len(found):
        return []
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    return [tuple(int(x) for x in found[len(found) * k // buckets]) for k in range(1, buckets)]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES, keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` (as struct ``row``) with what is left of its text.

    Columns: ``row``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``.  With ``keep_text`` that is the remaining text, where a
    character cut by the end of a run stays; without, the SHA-256 of exactly the
    remaining bytes.
    """
    if min_bytes < LEAD + 4:
        raise ValueError(f"min_bytes must be at least {LEAD + 4}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(_NO_ID))).alias("doc"), F.crc32(text).bitwiseAND(F.lit(65535)).cast("int").alias("tag"), text.alias("text"))
    n_docs, n_bytes = docs.select(F.octet_length(text).cast("long").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts, buckets = 1 + n_bytes // _PART_BYTES, 1 + n_bytes // _BUCKET_BYTES
    splits = _splitters(keyed, n_docs, buckets, min_bytes)

    def grouped(df: DataFrame, groups: int):
        # Rows that only pass through are dealt over the same groups.
        return df.withColumn("bucket", F.pmod(F.col("part"), F.lit(groups))).groupBy("bucket")

    sent = keyed.mapInArrow(_send_suffixes(min_bytes, parts, splits), PACKED)
    found = stage(grouped(sent, buckets).applyInArrow(_match_suffixes(min_bytes, parts), PACKED), "suffix-repeats")

    part = F.pmod(F.col("doc").bitwiseXOR(F.col("tag").cast("long")), F.lit(parts)).cast("int").alias("part")
    by_part = lambda df: df.groupBy("part")
    windows = by_part(keyed.select(part, "doc", "tag", "text")).cogroup(by_part(found.where(F.col("kind") == _EDGES))).applyInArrow(_send_windows(min_bytes, parts, buckets), PACKED)
    ends = stage(grouped(windows, buckets).applyInArrow(_match_windows(min_bytes, parts), PACKED), "suffix-ends")

    spans = found.where(F.col("kind") == _SPANS).unionByName(ends)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row_text = F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit(""))
    if keep_text:
        whole = whole.select(F.coalesce(F.col("row").getField(id_col).cast("long"), F.lit(int(_NO_ID))).alias("doc"), F.crc32(row_text).bitwiseAND(F.lit(65535)).cast("int").alias("tag"), row_text.alias("text"), F.col("row").dropFields(text_col).alias("row"))
    else:
        whole = keyed.select("doc", "tag", "text", F.struct(F.when(F.col("doc") != int(_NO_ID), F.col("doc")).alias(id_col)).alias("row"))
    schema = T.StructType([whole.schema["row"], *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")], T.StructField("kept", T.StringType())])
    return by_part(whole.select(part, "doc", "tag", "text", "row")).cogroup(by_part(spans)).applyInArrow(_cut(parts, keep_text), schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many an earlier document repeats, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text`` and ``n_chars`` counted anew."""
    found = remove_repeats(docs)
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept").cast("long")
    return found.select(*[columns[c].alias(c) for c in docs.columns])
