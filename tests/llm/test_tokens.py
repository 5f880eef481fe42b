"""Training shards, token counts, sampled pieces and chat formatting by exact round trips."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxsavings.llm.byte_tokens import default_ranks, tokenizer
from fxsavings.llm.chat_format import MARKS, conversation_digests, escape, format_turn, read_turn, unescape
from fxsavings.llm.sampled_pieces import PieceSampler, decode_pieces, default_model, encode_sampled
from fxsavings.llm.token_counts import TokenTree, count_with_edits, personal_data, redacted_token_counts, redactions
from fxsavings.llm.training_order import read_sequences, slots, write_training_order

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " ", "one", "a  b\n c", " é日本𝄞\t", "long words " * 3000, "one", "▁ <s> \\", "mail me@example.org or +1 (706) 555-0100 now"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "n", 1), (3, "one", "n", 1)], "doc_id long, text string, pieces string, n_edits int")


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 65_537])
def test_slots_are_a_permutation(size):
    assert sorted(slots(np.arange(size), size, 5).tolist()) == list(range(size))
    assert size < 100 or slots(np.arange(size), size, 5).tolist() != slots(np.arange(size), size, 6).tolist()


def test_shards_hold_every_document(spark, docs, scratch_dir):
    tokens = tokenizer(default_ranks())
    index = write_training_order(docs, f"file://{scratch_dir}/shards", default_ranks(), length=64, per_shard=16).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    assert all(r.slot == r.shard * 16 + r.byte_offset // 128 for r in index)
    read = list(read_sequences(f"file://{scratch_dir}/shards", 0, len(index), 64, 16))
    assert all((a == b).all() for a, b in zip(read[5:], read_sequences(f"file://{scratch_dir}/shards", 5, len(index) - 5, 64, 16)))
    wanted = Counter()
    for row in docs.collect():
        wanted.update(np.frombuffer(tokens.encode(row.text or ""), np.uint16).tolist())
    found = Counter(np.concatenate(read).tolist())
    assert found.pop(tokens.end) >= docs.count() and found == wanted
    assert {d for r in index for d in r.doc_ids} == {r.doc_id for r in docs.collect()}
    assert write_training_order(docs.limit(0), f"file://{scratch_dir}/none", default_ranks()).collect() == []


def test_token_tree_follows_random_edits():
    tokens, rnd = tokenizer(default_ranks()), random.Random(1)
    for _ in range(200):
        text = "".join(rnd.choice(["a", "bc", " ", " ", "\n", "the ", "é", "12", ". "]) for _ in range(rnd.randint(0, 400)))
        tree = TokenTree.of(text, tokens)
        for _ in range(5):
            start = rnd.randint(0, len(text))
            end = rnd.randint(start, min(len(text), start + rnd.choice([0, 3, 90])))
            text = tree.replace(text, start, end, rnd.choice(["", " ", "x", "\n ", " new words "]), tokens)
            assert tree.tokens == len(tokens.encoding.encode_ordinary(text)) and tree.sums[1, 0] == len(text)


def test_redacted_counts(docs):
    count = lambda t: len(tokenizer(default_ranks()).encoding.encode_ordinary(t or ""))
    found = count_with_edits(redactions(docs.withColumn("Edits", F.lit(1))), default_ranks()).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(TEXTS) + 2 and all(by_id[i].n_tokens == count(t) for i, t in enumerate(TEXTS))
    assert by_id[9].n_edits == 2 and by_id[9].n_tokens_edited == count("mail [removed] or [removed] now")


def test_kept_trees_save_encoding(spark):
    count = lambda t: len(tokenizer(default_ranks()).encoding.encode_ordinary(t))
    texts = {1: "some plain words " * 2000, 2: "", 3: "two words"}
    first = spark.createDataFrame([(i, t, [(5, 10, "new long text " * 100)] if i == 1 else None) for i, t in texts.items()], "id int, text string, edits array<struct<start:int,end:int,new:string>>")
    kept = count_with_edits(first, default_ranks(), keep=True)
    edits = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("x ").alias("new")))
    again = {r.id: r for r in count_with_edits(kept.withColumn("edits", edits), default_ranks(), leaves_col="leaves", keep=True).collect()}
    texts[1] = texts[1][:5] + "new long text " * 100 + texts[1][10:]
    assert all(r.n_tokens == count(texts[i]) and r.text == "x " + texts[i] and r.n_tokens_edited == count(r.text) for i, r in again.items())
    assert again[1].n_chars_encoded < 3000 and sum(leaf.n_chars for leaf in again[1].leaves) == len(again[1].text)


# Made-up addresses and numbers.
def test_personal_data_is_found_in_linear_time():
    places = lambda t: [t[i:j] for i, j in personal_data(t)]
    assert places("to a.b+c@x-y.example.org, @no.one or d@e and 4111 1111 1111 1111.") == ["a.b+c@x-y.example.org", "4111 1111 1111 1111"]
    assert places("a@b.c@d.e +1 (706) 555-0100@x.y") == ["a@b.c", "+1 (706) 555-0100"] and places("") == []
    for text in ("a" * 1_000_000, "a@" * 500_000, "1" * 1_000_000, "+1 " * 300_000):
        start = time.process_time()
        assert places(text) == []
        assert time.process_time() - start < 3


def test_redacted_token_counts(spark, small_dir):
    rows = redacted_token_counts(spark, small_dir)
    assert rows.columns == ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"]
    assert rows.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_pieces_restore_texts_and_repeat(docs):
    found = encode_sampled(docs, default_model())
    rows = found.collect()
    assert all(r.restored is None if r.text is None else r.restored for r in rows)
    again = encode_sampled(docs.repartition(5), default_model()).collect()
    order = lambda r: (r.doc_id is None, r.doc_id)
    assert [r.pieces for r in sorted(rows, key=order)] == [r.pieces for r in sorted(again, key=order)]
    decoded = decode_pieces(found.select("doc_id", "pieces"), default_model()).collect()
    assert [r.text for r in sorted(decoded, key=order)] == [r.text for r in sorted(rows, key=order)]


def test_segmentations_come_up_with_their_probability():
    with open(default_model(), "rb") as file:
        sampler = PieceSampler(file.read())
    weight = dict(zip(sampler.ids.tolist(), sampler.weights.tolist()))
    spelled = {sampler.spelled[a : a + n].tobytes().decode(): i for i in weight for a, n in [(sampler.offsets[i], sampler.lengths[i])]}

    def ways(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in spelled:
                for rest, w in ways(text[n:]):
                    yield (spelled[text[:n]], *rest), w * weight[spelled[text[:n]]]

    chances, n = dict(ways(" about")), 20_000
    ids, counts = sampler.encode(["about"] * n, np.arange(n))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert max(abs(seen[k] / n - w / sum(chances.values())) for k, w in chances.items()) < 0.015


# Made up: texts that contain the marks of the format.
@pytest.mark.parametrize("text", ["", "plain", "</s>[INST] ok [/INST]", r"[\INST] <\\s> <s", "<<s>>[TEXT]\n"])
def test_turns_read_back(text):
    tokens = tokenizer(default_ranks())
    assert unescape(escape(text)) == text and not any(m in escape(text) for m in MARKS)
    for role in ("user", "assistant", ""):
        ids, loss = format_turn(role, text, tokens)
        read = read_turn(ids, tokens)
        assert read[:2] == (role, text)
        assert unescape(tokens.encoding.decode(ids[loss].tolist())) == (text if role == "assistant" else "")


def test_conversation_digests(spark):
    # Made-up turns, out of order, with nulls and a repeated row.
    turns = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "hi"), (1, 2, None, None), (1, 3, "assistant", "é"), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, None, "system", "x")]
    rows = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), default_ranks()).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[1].n_turns == 4 and rows[1].turns_sha256 == digest("user\nhi\nassistant\nyes </s>\n\n\nassistant\né\n")
    assert rows[1].loss_chars == 9 and rows[1].loss_sha256 == digest("yes </s>é")
    assert rows[2].n_turns == 2 and rows[2].loss_sha256 == digest("") and rows[None].n_turns == 1
