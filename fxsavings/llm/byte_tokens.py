"""Byte-level BPE over many texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array

import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS_KEPT = 800_000
_BLANKS = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
_SAFE = re.compile(r"(?<=\S) (?=\S)")


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def words_of(text: str) -> list[str]:
    """``text`` cut at single blanks, which are dropped.

    No token reaches from a character before such a blank to the blank, so the
    words can be encoded one by one, each but the first with its blank.
    """
    if any(b + " " in text for b in _BLANKS):
        return _SAFE.split(text)
    return text.split(" ")


class ByteTokenizer(dict):
    """Token ids of words (as 16-bit numbers), each with the blank before it."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.end = max(ranks.values()) + 1  # the first free id ends a document
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = ids = self.plain(" " + word)
        return ids

    def plain(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = words_of(text)
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer(ranks_path: str) -> ByteTokenizer:
    """One tokenizer per Python worker and file."""
    if ranks_path not in _tokenizers:
        _tokenizers[ranks_path] = ByteTokenizer(ranks_path)
    return _tokenizers[ranks_path]
