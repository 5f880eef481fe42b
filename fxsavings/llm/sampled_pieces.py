"""Sampled SentencePiece segmentations that can be repeated and undone.

Models trained on several segmentations of a text learn more robust pieces.
For every text the lattice of all segmentations into vocabulary pieces is
filtered forward, which gives the total weight of all ways to each position,
and one segmentation is sampled backward from its end, each with its exact
probability.  The random numbers depend only on the row's key, the place in the
text and ``seed``: any partitioning, retry or later run gives the same pieces.

Where no piece of the vocabulary crosses, say from a word into the blanks
before the next, the lattice falls apart.  A batch filters each distinct word
once and samples all its occurrences together.

Characters without a piece become byte pieces, and a literal U+2581, which
SentencePiece uses for a blank, does too.  So decoding restores every text.

Defined results: null text gives null pieces; empty text gives one blank piece;
a null key counts as key 0; repeated rows get equal pieces.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxsavings.llm.stages import read_table, text_groups

MODEL = "piece_bpe_32k.model"
SHARPNESS = 1.0
_SLICE_BYTES = 750_000  # of text encoded at a time: bounds the lattice's memory
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Ways to cut a text, finest first: letters from other characters, words, not at all.
_CUTS = [re.compile(p) for p in (f" *[{_LATIN}]+| *[^ {_LATIN}]+| +", " +[^ ]*|[^ ]+", "(?s).+")]
_BASE = 0x9E3779B97F4A7C15
_RARE = np.exp(-16.0)  # weight of byte pieces, below any other


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceSampler:
    """Samples and decodes segmentations under one SentencePiece model.

    ``ranked``: the model's scores are merge ranks, as BPE models have them, and
    weights follow Zipf's law on the rank; otherwise they are log probabilities.
    ``sharpness`` multiplies log weights: more favours likely segmentations.
    """

    def __init__(self, model: bytes, ranked: bool = True, sharpness: float = SHARPNESS, seed: int = 0):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.seed = seed
        size = processor.vocab_size()
        special = [processor.is_control(i) or processor.is_unknown(i) for i in range(size)]
        is_byte = [processor.is_byte(i) for i in range(size)]
        names = [processor.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        spelled = []
        words: dict[str, int] = {}
        for i, name in enumerate(names):
            if is_byte[i]:
                self.byte_ids[int(name[3:5], 16)] = i
                spelled.append(bytes([int(name[3:5], 16)]))
            else:
                spelled.append(b"" if special[i] else name.replace("▁", " ").encode())
                if not special[i] and name:
                    words.setdefault(name.replace("▁", " "), i)
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(s) for s in spelled])
        self.offsets = np.r_[0, np.cumsum(self.lengths)[:-1]]
        self.longest = max(map(len, words))
        self.word = next(cut for cut in _CUTS if all(cut.fullmatch(w) and cut.match(w)[0] == w for w in words))
        scores = np.array([processor.get_score(i) for i in words.values()])
        self.weights = np.exp(sharpness * (-np.log(10.0 - np.maximum(scores, -1e6)) if ranked else np.maximum(scores, -30.0)))
        self.ids = np.array(list(words.values()), np.int32)
        self.tables = []  # per length: sorted hashes, their pieces, and a bitmap of hashes that may be there
        texts, lengths = list(words), np.array([len(w) for w in words])
        for n in range(1, self.longest + 1):
            own = np.flatnonzero(lengths == n)
            codes = np.array([[ord(c) for c in texts[k]] for k in own], np.uint64).reshape(-1, n)
            keys, power = np.zeros(len(own), np.uint64), 1
            for k in range(n - 1, -1, -1):
                keys += _mixed(codes[:, k] + np.uint64(1)) * np.uint64(power)
                power = power * _BASE % 2**64
            order = np.argsort(keys)
            seen = np.zeros(1 << 18, bool)
            seen[keys >> np.uint64(46)] = True
            self.tables.append((keys[order], own[order], seen))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End position of each word; per position the chances and ids of the pieces ending there."""
        lengths = np.array([len(w) for w in words])
        nodes = np.r_[0, np.cumsum(lengths + 1)]
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        mixed = _mixed(codes + np.uint64(1))
        place = np.arange(len(codes)) - np.repeat(nodes[:-1], lengths + 1)
        chance = np.zeros((len(codes), self.longest), np.float32)
        piece = np.zeros((len(codes), self.longest), np.int32)
        key = np.zeros(len(codes), np.uint64)  # hash of the n characters before each position
        power = 1
        for n in range(1, min(self.longest, int(lengths.max())) + 1):
            key[n:] += mixed[:-n] * np.uint64(power)
            power = power * _BASE % 2**64
            table, own, seen = self.tables[n - 1]
            ends = np.flatnonzero(seen[key >> np.uint64(46)] & (place >= n))
            wanted = key[ends]
            at = np.minimum(np.searchsorted(table, wanted), max(0, len(table) - 1))
            hit = table[at] == wanted if len(table) else np.zeros(len(ends), bool)
            ends, at = ends[hit], own[at[hit]]
            chance[ends, n - 1] = self.weights[at]
            piece[ends, n - 1] = self.ids[at]
            if n == 1:
                odd = np.flatnonzero((chance[:, 0] == 0) & (place > 0))
                chance[odd, 0] = _RARE
                piece[odd, 0] = -1 - codes[odd - 1].astype(np.int64)
        self._filter(nodes[:-1], lengths, chance)
        return nodes[:-1] + lengths, chance, piece

    def _filter(self, starts: np.ndarray, lengths: np.ndarray, chance: np.ndarray) -> None:
        """Turn weights into running sums of each position's backward probabilities."""
        total = np.zeros(len(chance))
        total[starts] = 1.0
        by_length = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[by_length], lengths[by_length]
        alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        back = np.arange(1, self.longest + 1)
        for n, k in enumerate(alive.tolist(), 1):
            ends, width = starts[:k] + n, min(n, self.longest)
            recent = ends[:, None] - back[:width]
            if n % self.longest == 0:  # only ratios within reach count, so long words can't underflow
                total[recent] /= total[recent].max(axis=1, keepdims=True)
            sums = np.cumsum(total[recent] * chance[ends, :width], axis=1)
            total[ends] = sums[:, -1]
            chance[ends, :width] = sums / sums[:, -1:]
            chance[ends, width:] = 1.0

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in one array, and how many of them each text has."""
        words, found, counts = _Numbers(), [], []
        for text in texts:
            own = self.word.findall(" " + text) if text else []
            counts.append(len(own))
            found += map(words.__getitem__, own)
        if not found:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        ends, chance, piece = self._lattice(list(words))
        first = np.zeros(len(chance), bool)
        first[np.r_[0, ends[:-1] + 1]] = True
        counts = np.array(counts)
        row = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        dice = _mixed(keys.astype(np.uint64) + np.uint64(self.seed % 2**64))[row] + place.astype(np.uint64) * np.uint64(_BASE)
        at, left, drawn = ends[np.array(found)], np.arange(len(row)), []
        while len(left):  # one piece further back in every word that isn't done
            dice = _mixed(dice + np.uint64(1))
            draw = (dice >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            back = (chance[at] <= draw[:, None]).sum(axis=1)
            drawn.append((left, piece[at, back]))
            at = at - back - 1
            more = ~first[at]
            at, left, dice = at[more], left[more], dice[more]
        sizes = np.zeros(len(row), np.int64)
        for which, _ in drawn:
            sizes[which] += 1
        after = np.cumsum(sizes)
        ids = np.empty(after[-1], np.int32)
        for n, (which, chosen) in enumerate(drawn, 1):
            ids[after[which] - n] = chosen
        return self._spell(ids, np.add.reduceat(np.r_[sizes, 0], np.cumsum(counts) - counts) * (counts > 0))

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece (negative ids) by their bytes' pieces."""
        odd = np.flatnonzero(ids < 0)
        if not len(odd):
            return ids, counts
        spelled = [chr(-1 - c).encode() for c in ids[odd].tolist()]
        width = np.ones(len(ids), np.int64)
        width[odd] = [len(b) for b in spelled]
        out = np.repeat(ids, width)
        data = np.frombuffer(b"".join(spelled), np.uint8)
        out[np.repeat(ids < 0, width)] = self.byte_ids[data]
        ends = np.r_[0, np.cumsum(width)][np.r_[0, np.cumsum(counts)]]
        return out, np.diff(ends)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts, as UTF-8, whose pieces stand one after another in ``ids``."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        data = self.spelled[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        cuts = np.r_[0, ends][np.r_[0, np.cumsum(counts)]].tolist()
        return [data[a + 1 : b] for a, b in zip(cuts, cuts[1:])]  # less the blank before the first word


_samplers: dict[tuple, PieceSampler] = {}


def _sampler(*settings) -> PieceSampler:
    """One sampler per Python worker and settings."""
    if settings not in _samplers:
        _samplers[settings] = PieceSampler(*settings)
    return _samplers[settings]


def encode_sampled(docs: DataFrame, model_path: str, key_col: str = "doc_id", text_col: str = "text", ranked: bool = True, sharpness: float = SHARPNESS, seed: int = 0) -> DataFrame:
    """``docs`` with ``pieces``, the sampled piece ids, and ``restored``: whether they decode to the text.

    A column of either name in ``docs`` is replaced.
    """
    with open(model_path, "rb") as file:
        settings = (file.read(), ranked, sharpness, seed)
    own = [c for c in docs.columns if c not in ("pieces", "restored")]

    # A text column that is kept anyway goes to Python once.
    sent = text_col in own and isinstance(docs.schema[text_col].dataType, T.StringType)
    text_name = text_col if sent else "text to encode"

    def encode(batches):
        sampler = _sampler(*settings)
        for part in text_groups(batches, text_name, _SLICE_BYTES):
            texts = part.column(part.schema.get_field_index(text_name)).to_pylist()
            keys = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False)
            ids, counts = sampler.encode([t or "" for t in texts], keys)
            same = [None if t is None else t.encode() == d for t, d in zip(texts, sampler.decode(ids, counts))]
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32), mask=np.array([t is None for t in texts] + [False]))
            pieces = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
            yield pa.record_batch([*(part.column(k) for k in range(len(own))), pieces, pa.array(same, pa.bool_())], names=[*own, "pieces", "restored"])

    text = [] if sent else [F.col(f"`{text_col}`").cast("string").alias(text_name)]
    given = docs.select(*[F.col(f"`{c}`") for c in own], *text, F.coalesce(F.col(key_col).cast("long"), F.lit(0)).alias("_key"))
    schema = T.StructType([*(docs.schema[c] for c in own), T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    return given.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """``rows`` with the column ``text`` that their piece ids spell (null for null)."""
    with open(model_path, "rb") as file:
        settings = (file.read(),)
    own = [c for c in rows.columns if c != "text"]

    def decode(batches):
        sampler = _sampler(*settings)
        for batch in batches:
            lists = batch.column(len(own)).to_pylist()
            ids = np.array([i for x in lists for i in x or ()], np.int64)
            texts = sampler.decode(ids, np.array([len(x or ()) for x in lists], np.int64))
            texts = [None if x is None else t.decode() for x, t in zip(lists, texts)]
            yield pa.record_batch([*(batch.column(k) for k in range(len(own))), pa.array(texts, pa.string())], names=[*own, "text"])

    schema = T.StructType([*(rows.schema[c] for c in own), T.StructField("text", T.StringType())])
    return rows.select(*[F.col(f"`{c}`") for c in own], F.col(pieces_col).alias("_pieces")).mapInArrow(decode, schema)


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_sampled(docs, default_model()).select("doc_id", F.size("pieces").alias("n_pieces"), "restored", "pieces")
