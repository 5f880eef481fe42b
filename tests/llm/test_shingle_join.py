"""Components of similar shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pytest

from fxsavings.llm.shingle_join import linked_sets, shingles, similar_documents


def runs(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def joined(links, n):
    group = list(range(n))
    for i, j in links:
        if group[i] != group[j]:
            group = [group[j] if g == group[i] else g for g in group]
    return group


def edited_texts(rnd, n):
    """Made-up texts, each a few words away from one of five; many pairs lie close to the threshold."""
    bases = [[f"{rnd.choice('abcdef')}{rnd.randrange(400)}" for _ in range(size)] for size in (9, 30, 60, 150, 400)]
    rows = []
    for _ in range(n):
        words = list(rnd.choice(bases))
        for _ in range(rnd.randint(0, 1 + len(words) // 25)):
            words[rnd.randrange(len(words))] = f"new{rnd.randrange(50)}"
        rows.append(" ".join(words))
    return rows


@pytest.mark.parametrize("shingles_a_task", [2_000_000, 1500])
def test_components_equal_all_pairs(spark, shingles_a_task):
    """In one piece a family and, with small tasks, in many."""
    rnd = random.Random(8)
    texts = edited_texts(rnd, 300) + [None, "", " \n", "One", "one", "a b c", "A  b\tc", "a b c d", "é b c d", "w " * 9000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, ""), (3, texts[3]), (900, texts[7])]
    sets = [runs(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    group = joined(links, len(rows))
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    wanted = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), shingles_a_task=shingles_a_task).collect()
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)) for r in found)


def test_search_equals_all_pairs():
    rnd = random.Random(9)
    sets = [shingles(t) for t in edited_texts(rnd, 400)]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * (both := len(np.intersect1d(sets[i], sets[j]))) >= 85 * (len(sets[i]) + len(sets[j]) - both)]
    group, found = joined(links, len(sets)), linked_sets(sets)
    assert len(set(group)) == len(set(found)) == len(set(zip(group, found.tolist())))


def test_empty_table_and_low_threshold(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(none).collect() == []
    with pytest.raises(ValueError):
        similar_documents(none, percent=50)
