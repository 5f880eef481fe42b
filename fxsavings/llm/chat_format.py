"""Conversations as token ids with a loss mask.

Each turn is assembled from segments that are encoded separately: reserved ids
open and close the turn and divide role and text, so no text can produce a mark
or merge with one.  The loss mask comes from running sums of segment lengths and
covers the texts of the assistant only.

In the readable form marks are control strings.  Where a role or text contains
one, a backslash goes in after its first character (one more if some are there
already), which can be undone exactly.

Defined results: null role and null text count as empty; turns are taken in
order of ``turn``, then role, then text, null first; repeated rows stay; a null
conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxsavings.llm.byte_tokens import ByteTokenizer, tokenizer

LEARNED = "assistant"
MARKS = ["</s>", "<s>", "[INST]", "[/INST]", "[TEXT]"]  # of the first free ids, in this order
_END, _START, _ASK, _ASKED, _TEXT = range(len(MARKS))
_REST = r"(/?s>|/?INST\]|TEXT\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _REST)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _REST)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def format_turn(role: str, text: str, tokens: ByteTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of one turn and which of them count for the loss."""
    learned = role == LEARNED
    start, end = (_START, _END) if learned else (_ASK, _ASKED)
    mark = lambda k: np.array([tokens.end + k], np.uint16)
    encoded = [np.frombuffer(tokens.encode(escape(t)), np.uint16) for t in (role, text)]
    segments = [mark(start), encoded[0], mark(_TEXT), encoded[1], mark(end)]
    ends = np.cumsum([len(s) for s in segments])
    place = np.arange(ends[-1])
    return np.concatenate(segments), learned & (place >= ends[2]) & (place < ends[3])


def read_turn(ids: np.ndarray, tokens: ByteTokenizer) -> tuple[str, str, int]:
    """Role and text of a formatted turn, and the length of its readable form."""
    divide = int(np.flatnonzero(ids == tokens.end + _TEXT)[0])
    parts = [tokens.encoding.decode(x.tolist()) for x in (ids[1:divide], ids[divide + 1 : -1])]
    marks = sum(len(MARKS[int(i) - tokens.end]) for i in (ids[0], ids[divide], ids[-1]))
    return unescape(parts[0]), unescape(parts[1]), marks + sum(map(len, parts))


def format_conversations(turns: DataFrame, ranks_path: str) -> DataFrame:
    """``conv_id, turn, role, text, ids, loss`` of every row; a conversation is its turns in order."""

    def assemble(batches):
        tokens = tokenizer(ranks_path)
        for batch in batches:
            made = [format_turn(r or "", t or "", tokens) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array([i.astype(np.int32) for i, _ in made], pa.list_(pa.int32())), pa.array([m for _, m in made], pa.list_(pa.bool_()))], names=["conv_id", "turn", "role", "text", "ids", "loss"])

    given = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return given.mapInArrow(assemble, "conv_id long, turn long, role string, text string, ids array<int>, loss array<boolean>")


def conversation_digests(turns: DataFrame, ranks_path: str) -> DataFrame:
    """Format all turns and summarise each conversation as read back from its token ids.

    A digest needs a conversation's turns in order, so one task reads them, but as
    a stream: it holds one turn at a time however long the conversation is.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches):
        tokens, current, done, nothing = tokenizer(ranks_path), None, [], object()
        conversation = nothing

        def close():
            if conversation is not nothing:
                n, all_turns, chars, loss, length = current
                done.append((conversation, n, all_turns.hexdigest(), chars, loss.hexdigest(), length))

        for batch in batches:
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if conversation is nothing or conv != conversation:
                    close()
                    conversation, current = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                role, text, length = read_turn(ids, tokens)
                learned = unescape(tokens.encoding.decode(ids[mask].tolist()))
                current[0] += 1
                current[1].update(f"{role}\n{text}\n".encode())
                current[2] += len(learned)
                current[3].update(learned.encode())
                current[4] += length
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)
                done.clear()
        close()
        if done:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=names)

    formatted = format_conversations(turns, ranks_path)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "ids", "loss")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
