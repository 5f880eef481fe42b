"""The conversation trie against one built in plain Python."""

import hashlib
import random

import pytest

from fxsavings.llm.prefix_trie import trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"


def slow_nodes(talks):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {n: 0 for n in members}
    leaves, saved = dict(children), dict(children)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], digest(ends.get(n, []))) for n, m in members.items()}


@pytest.mark.parametrize("turns_a_range", [1_000_000, 60])
def test_nodes_equal_plain_python(spark, turns_a_range):
    """Made-up talks: shared openings, copies, one inside another, one very long; in one range and in many."""
    rnd = random.Random(3)
    talks = {i: [(rnd.choice("ua"), rnd.choice(["hi", "é", "", "why"])) for _ in range(rnd.randint(1, 7))] for i in range(200)}
    talks |= {i: talks[7] for i in range(300, 340)}
    talks |= {400: talks[7] * 30, 401: talks[7] * 30 + [("u", "end")], 402: talks[7] * 30 + [("u", "End")], -5: [("", "")]}
    rows = [(c, k if k else None, role, text, "x", "y") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rows = [(c, k, None if r == "" else r, None if r == "" else t, x, y) for c, k, r, t, x, y in rows] + [(None, 1, "u", "nobody's", "x", "y")]
    rnd.shuffle(rows)
    talks |= {500: [], 501: []}
    members = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = trie_nodes(spark.createDataFrame(rows, SCHEMA), members, turns_a_range).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == slow_nodes(talks)


def test_few_or_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie_nodes(none).collect() == []
    alone = trie_nodes(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert {tuple(r) for r in alone} == slow_nodes({4: []})
