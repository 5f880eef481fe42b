"""Token counts that follow edits without encoding whole texts again.

A document keeps a segment tree over blocks of its words: each leaf holds the
length and token count of a block, each inner node the sums of its children.  An
edit descends to the blocks it touches; only these are encoded anew, with as
many neighbours as it takes until the borders are again places that no token
crosses, and the sums above them are updated.  The leaves can be kept beside the
edited text, so that later edits don't encode the rest of it again.

Defined results: null text counts as empty, with no tokens; edits of one
document must not overlap; null edits change nothing; repeated rows are counted
one by one; columns named like an added one are replaced.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxsavings.llm.byte_tokens import ByteTokenizer, default_ranks, tokenizer, words_of
from fxsavings.llm.stages import read_table

_BLOCK = 32  # words
# Personal data and what stands in for it: mail addresses, card and phone numbers.
_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
_NUMBER = re.compile(r"\+\d{1,3} ?(?:\(\d+\) ?)?[\d -]{6,}\d|\b\d(?:[ -]?\d){12,18}\b")
REDACTED = "[removed]"
EDITS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("new", T.StringType())]))


LEAVES = T.ArrayType(T.StructType([T.StructField("n_chars", T.IntegerType()), T.StructField("n_tokens", T.IntegerType())]))


def _blocks(text: str, tokens: ByteTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and token counts of the blocks of a text."""
    words = words_of(text)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    counts = np.fromiter(map(len, map(tokens.__getitem__, words[1:])), np.int64, len(words) - 1) // 2
    sizes[0] -= 1
    counts = np.r_[len(tokens.plain(words[0])) // 2, counts]
    at = np.arange(0, len(words), _BLOCK)
    return np.add.reduceat(sizes, at), np.add.reduceat(counts, at)


class TokenTree:
    """Segment tree of lengths and token counts over blocks of one text."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray):
        self.leaves = 1 << max(0, len(sizes) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(sizes)] = np.column_stack([sizes, counts])
        for level in range(self.leaves.bit_length() - 2, -1, -1):
            at = 1 << level
            self.sums[at : 2 * at] = self.sums[2 * at : 4 * at].reshape(-1, 2, 2).sum(axis=1)
        self.encoded = 0  # characters encoded by edits

    @classmethod
    def of(cls, text: str, tokens: ByteTokenizer) -> TokenTree:
        return cls(*_blocks(text, tokens))

    @property
    def blocks(self) -> np.ndarray:
        """Length and token count of every block that holds text."""
        leaves = self.sums[self.leaves :]
        return leaves[leaves[:, 0] > 0]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def _set(self, leaf: int, size: int, count: int) -> None:
        change = np.array([size, count]) - self.sums[leaf]
        while leaf:
            self.sums[leaf] += change
            leaf //= 2

    def replace(self, text: str, start: int, end: int, new: str, tokens: ByteTokenizer) -> str:
        """Count anew after ``text[start:end]`` becomes ``new``; return the new text."""
        total = int(self.sums[1, 0])
        first, low = self._leaf(min(start, max(0, total - 1)))
        last, high = self._leaf(min(max(start, end - 1), max(0, total - 1)))
        high += int(self.sums[last, 0])
        after = text[:start] + new + text[end:]
        moved = len(after) - len(text)
        # A border is safe where a single blank stands between other characters.
        safe = lambda at: at in (0, len(after)) or (after[at] == " " and not after[at - 1].isspace() and not after[at + 1 : at + 2].isspace() and at + 1 < len(after))
        while low > 0 and not safe(low):
            first -= 1
            low -= int(self.sums[first, 0])
        while high < total and not safe(high + moved):
            last += 1
            high += int(self.sums[last, 0])
        region = after[low : high + moved]
        self.encoded += len(region)
        sizes, counts = _blocks(region, tokens)
        room = last - first  # blocks beyond the leaves at hand share the last one
        for i in range(room):
            self._set(first + i, *((sizes[i], counts[i]) if i < len(sizes) else (0, 0)))
        self._set(last, sizes[room:].sum(), counts[room:].sum())
        return after


def _others(docs: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``docs`` that Spark tells apart from ``names``."""
    taken = {n.lower() for n in names}
    return [c for c in docs.columns if c.lower() not in taken]


def count_with_edits(docs: DataFrame, ranks_path: str, text_col: str = "text", edits_col: str = "edits", leaves_col: str | None = None, keep: bool = False) -> DataFrame:
    """``docs`` without text and edits, plus token counts before and after the edits.

    ``edits_col`` holds an array of structs ``start, end, new`` in characters of
    the given text.  Columns added: ``n_tokens``, ``n_edits``,
    ``n_tokens_edited`` and ``n_chars_encoded``, what the edits made it encode.

    With ``keep`` the edited ``text`` and the ``leaves`` of its tree are added too.
    A later call that names them in ``leaves_col`` encodes only what its edits touch;
    where they are null, it encodes the text first.
    """
    fields = [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded")]
    fields += [T.StructField("text", T.StringType()), T.StructField("leaves", LEAVES)] if keep else []
    read = [text_col, edits_col, *([leaves_col] if leaves_col else [])]
    own = _others(docs, [*read, *(f.name for f in fields)])
    pair = pa.list_(pa.struct([("n_chars", pa.int32()), ("n_tokens", pa.int32())]))
    kinds = [pa.int64()] * 4 + [pa.string(), pair] * keep

    def count(batches):
        tokens = tokenizer(ranks_path)
        for batch in batches:
            rows = []
            for i, (text, edits) in enumerate(zip(batch.column(len(own)), batch.column(len(own) + 1))):
                text = text.as_py() or ""
                known = batch.column(len(own) + 2)[i].values if leaves_col else None
                tree = TokenTree(*(known.field(k).to_numpy() for k in (0, 1))) if known else TokenTree.of(text, tokens)
                before, edits = tree.tokens, [e for e in edits.as_py() or () if e is not None]
                for e in sorted(edits, key=lambda e: -e["start"]):
                    text = tree.replace(text, e["start"], e["end"], e["new"] or "", tokens)
                row = (before, len(edits), tree.tokens, tree.encoded)
                rows.append((*row, text, [{"n_chars": a, "n_tokens": b} for a, b in tree.blocks.tolist()]) if keep else row)
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.record_batch([*(batch.column(i) for i in range(len(own))), *map(pa.array, columns, kinds)], names=[*own, *(f.name for f in fields)])

    given = docs.select(*[F.col(f"`{c}`") for c in (*own, *read)])
    return given.mapInArrow(count, T.StructType([*(docs.schema[c] for c in own), *fields]))


def personal_data(text: str) -> list[tuple[int, int]]:
    """Where mail addresses, phone and card numbers stand, in time that grows with the length of the text."""

    def mail(at: int) -> tuple[int, int] | None:
        for domain in _DOMAIN.finditer(text, at):
            start = domain.start()
            while start > at and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
                start -= 1
            if start < domain.start():
                return start, domain.end()
        return None

    def number(at: int) -> tuple[int, int] | None:
        found = _NUMBER.search(text, at)
        return found and found.span()

    places, ahead = [], {find: find(0) for find in (mail, number)}
    while any(ahead.values()):
        start, end = min((span for span in ahead.values() if span), key=lambda span: span[0])
        places.append((start, end))
        ahead = {find: find(end) if span and span[0] < end else span for find, span in ahead.items()}
    return places


def redactions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``edits`` that take mail addresses, phone and card numbers out of the text."""
    own = _others(docs, ["edits"])
    at = own.index(text_col)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))

    def find(batches):
        for batch in batches:
            found = [[{"start": i, "end": j, "new": REDACTED} for i, j in personal_data(t.as_py() or "")] for t in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], names=[*own, "edits"])

    return docs.select(*[F.col(f"`{c}`") for c in own]).mapInArrow(find, T.StructType([*(docs.schema[c] for c in own), T.StructField("edits", EDITS)]))


def redacted_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document as it is and after personal data is taken out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_with_edits(redactions(docs), default_ranks())
