"""The Merkle manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fxsavings.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, row string"
digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(leaves):
    """Root, and the siblings of each leaf level by level."""
    proofs, nodes, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, members = [digest(*(nodes[j] for j in run)) for run in runs], [[m for j in run for m in members[j]] for run in runs]
    return nodes[0], proofs


def slow_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_python(spark, levels):
    """With blocks of eight leaves, the exchange takes several rounds and ends in incomplete subtrees."""
    rnd = random.Random(1)
    langs = [None, "", "de", "é", "en"] + [f"x{i}" for i in range(9)]
    rows = [(i, rnd.choice([None, "web"]), langs[0 if i < 3 else 1 if i < 4 else 3 if i < 12 else 4 if i < 600 else rnd.randrange(2, 14)], i, rnd.choice([None, "", "A text é"]), "t", "r") for i in range(700)]
    rows += [(None, None, None, None, None, "t", "r"), rows[5], (7, "again", "é", 1, "x" * 100_000, "t", "r")]
    rnd.shuffle(rows)
    order = lambda r: (r[0] is not None, r[0] or 0, slow_leaf(r))
    groups = {lang: sorted((r for r in rows if r[2] == lang), key=order) for lang in {r[2] for r in rows}}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: slow_tree([slow_leaf(r) for r in groups[g]]) for g in names}
    root, last = slow_tree([trees[g][0] for g in names])
    wanted = [(r[0], slow_leaf(r), trees[g][0], root, tuple(p + q)) for g, q in zip(names, last) for r, p in zip(groups[g], trees[g][1])]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), block_levels=levels).collect()
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof))) for r in found)


def test_changed_copies_lead_elsewhere(spark):
    rows = [(i, "web", "en", 3, f"Text {i}", "t", "r") for i in range(20)] + [(20, None, None, None, None, "t", "r")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("copy", F.when(F.col("doc_id") == 4, "text 4").otherwise(F.col("text")))
    found = merkle.verified_copies(docs, "copy").collect()
    assert len(found) == 21 and [r.doc_id for r in found if not r.verified] == [4]
    assert len({r.root for r in found}) == 1 and all((r.folded_root == r.root) == r.verified for r in found)
    assert merkle.verified_copies(docs.limit(0), "copy").collect() == []


def test_one_document_is_its_own_root(spark):
    one = merkle.manifest(spark.createDataFrame([(1, "s", "en", 1, "a", "t", "r")], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
