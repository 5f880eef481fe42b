"""Suffix and SimHash de-duplication against brute force, on small rows with odd cases."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from fxsavings.llm.components import components
from fxsavings.llm.simhash import first_of_groups, fingerprint, near_duplicates
from fxsavings.llm.suffix_dedup import multikey_order, remove_repeats, without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, part string"


def invented_docs(seed: int = 3) -> list[tuple]:
    """Made-up texts that share passages, with null, empty, repeated and very long ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(20), text(12), "x" * 300, text(9)]
    rows = [(i, rnd.choice(["", text(5)]) + rnd.choice(shared)[rnd.randint(0, 9) :] + text(rnd.randint(0, 40)) + rnd.choice(shared)) for i in range(60)]
    rows += [(100, None), (101, ""), (7, rows[7][1]), (102, rows[9][1]), (103, text(30_000)), (104, shared[0][:49]), (None, shared[0]), (105, "ab" * 400)]
    rnd.shuffle(rows)
    return [(i, t, "en", None, len(t or ""), "r", "p") for i, t in rows]


def brute_force_removed(rows, width=50):
    first = {}
    last = float("inf")
    for doc, text in rows:
        data, doc = (text or "").encode(), last if doc is None else doc
        for p in range(len(data) - width + 1):
            s = data[p : p + width]
            first[s] = min(first.get(s, last), doc)
    found = []
    for doc, text in rows:
        data, own = (text or "").encode(), last if doc is None else doc
        gone = bytearray(len(data))
        for p in range(len(data) - width + 1):
            if first[data[p : p + width]] < own:
                gone[p : p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((doc, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return found


def test_repeated_bytes_equal_brute_force(spark):
    rows = invented_docs()
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), keep_text=False).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(brute_force_removed([r[:2] for r in rows]), key=key)


def test_kept_text_has_whole_characters_and_all_columns(spark):
    passage = "é" * 60
    docs = spark.createDataFrame([(1, passage, "fr", "s", 60, "r", "p"), (2, "aé" + passage + "b", "fr", "s", 63, "r", "p")], SCHEMA)
    kept = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert kept[1].text == passage and kept[2].text == "ab" and kept[2].n_chars == 2 and kept[2].row == "r"
    assert without_repeats(docs.limit(0)).collect() == []


def test_multikey_order_sorts_by_all_words():
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 4, 500).astype(np.uint64) for _ in range(3)]
    order, new = multikey_order(words)
    rows = list(zip(*(w[order].tolist() for w in words)))
    assert rows == sorted(rows)
    assert new.tolist() == [True] + [a != b for a, b in zip(rows, rows[1:])]


def slow_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "A b", "a b c", "É a\x0bB c\xa0d e", "the same the same the same the same"])
def test_fingerprint_equals_definition(text):
    assert fingerprint(text) == slow_fingerprint(text)


def test_near_duplicate_components_equal_brute_force(spark):
    rnd = random.Random(5)
    base = [[rnd.choice("abcdefghij") * rnd.randint(1, 4) for _ in range(220)] for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 1, 1, 2, 6])):
            words[rnd.randrange(len(words))] = "zz"
        rows.append((i, " ".join(words)))
    rows += [(3, rows[3][1]), (200, None), (201, ""), (None, rows[0][1])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.component_id) for r in found), key=key) == sorted(((r[0], least[g]) for r, g in zip(rows, group)), key=key)
    kept = first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == sorted(least.values())


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 300: 200}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
