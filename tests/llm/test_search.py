"""Quality scores, benchmark leaks, nearest vectors and page texts on small rows."""

import math
import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa

from fxsavings.llm.decontamination import leaked_items, without_leaks
from fxsavings.llm import main_text, nearest
from fxsavings.llm.main_text import main_texts, page_blocks, page_texts
from fxsavings.llm.nearest import _rank, nearest_neighbours, sampled_neighbours
from fxsavings.llm.quality import fit, document_features, good_documents, quality_scores


def test_quality_on_held_out_rows(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_scores(spark, medium_dir).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    assert good_documents(docs, none).count() == 4
    assert fit(document_features(docs), none).score(np.zeros((1, 10))).tolist() == [1.0]


def test_leaks_equal_brute_force(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcd") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(rnd.randint(5, 40)))) for i in range(30)] + [(90, None), (91, "too short"), (3, "another text under a known id"), (92, "a a a a a a a a")]
    docs = []
    for i in range(120):
        words = (rnd.choice(items[:30])[1]).split()
        for _ in range(rnd.choice([0, 0, 1, 2])):
            words[rnd.randrange(len(words))] = "changed"
        around = [word() for _ in range(rnd.choice([0, 30, 3000]))]
        docs.append((i, " ".join(around + words + around).upper(), i))
    docs += [(200, None, 0), (201, "", 0), (5, "other text", 0), (None, items[0][1], 0), (202, "Too short!", 0), (203, "not too short", 0)]
    runs = lambda t: {tuple(w[k : k + 5]) for w in [(t or "").lower().replace("!", "").split()] if w for k in range(max(1, len(w) - 4))}
    wanted = {(d, i) for d, t, _ in docs for i, q in items for s in [runs(q)] if s and len(s & runs(t)) >= 0.8 * len(s) - 1e-9}
    table, known = spark.createDataFrame(docs, "doc_id long, text string, item_id long"), spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(table.drop("item_id"), known, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and (None, 0) in wanted and (202, 91) in wanted
    clean = without_leaks(table, known)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.where("doc_id <> 5").collect()) == sorted({d for d, *_ in docs} - {d for d, _ in wanted} - {None, 5})
    assert without_leaks(table.limit(0), known).count() == 0 and without_leaks(table, known.limit(0)).count() == len(docs)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=16).astype(np.float32).tolist(), "x") for i in range(400)]
    vectors += [(1000 + i, vectors[0][1], "x") for i in range(50)]  # copies: ties
    odd = [(500, None), (501, [0.0] * 16), (502, [math.nan] * 16), (503, [None] * 16), (504, [1.0, 2.0]), (505, []), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors + [(*o, "x") for o in odd], "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    ids, x = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors], float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        score = np.round(unit @ unit[ids == q][0], 12)
        best = [i for i in ids[np.lexsort((ids, -score))] if i != q][:5]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[ids == r.vec_id][0]) < 1e-9 for r in own)
        hits, total = hits + len(set(best) & {r.vec_id for r in own}), total + 5
    assert hits / total >= 0.9
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 0), key=lambda r: r.rank)] == [1000, 1001, 1002, 1003, 1004]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_hashing_alone_finds_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_slice", None)  # no search in full
    monkeypatch.setattr(nearest, "_BUCKET_ROWS", 150)  # large buckets are split
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(300, 32))
    x = (np.repeat(centres, 10, axis=0) + 0.4 * rng.normal(size=(3000, 32))).astype(np.float32)
    x[1:3000:3] = x[1]  # copies: a third of all
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = np.round(unit @ unit[q], 9)
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(3000), -score))[:5].tolist()))
    assert len(found) == 300 and hits / 300 >= 0.9


def test_sampled_neighbours(spark, small_dir):
    found = sampled_neighbours(spark, small_dir)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert found.where("query_id % 50 <> 0 or vec_id = query_id or rank > 5").count() == 0 < found.count()


def _bucket(ids, x):
    return pa.table({"bucket": np.zeros(len(ids), np.int64), "vec_id": np.array(ids, np.int64), "vector": np.arange(len(ids)), "raw": pa.array([r.tobytes() for r in x.astype(np.float32)], pa.binary())})


def test_crowded_bucket_is_ranked_in_blocks():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 4)).astype(np.float32)
    x[:2000] = x[0]  # copies
    table, asked = _bucket(range(6000), x), _bucket(range(0, 6000, 2), x[::2])
    tracemalloc.start()
    found = _rank(5, 1 << 18)(table, asked).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # all pairs at once take 144 MB
    assert len(found) == 3000 * 5
    assert found[found.query_id == 2].vec_id.tolist() == [0, 1, 3, 4, 5]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    for q in (2000, 3500, 5998):
        assert np.allclose(found[found.query_id == q].score, np.sort(np.delete(unit @ unit[q], q))[::-1][:5])


def test_few_or_rare_vectors_are_searched_in_full(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(12)] + [(100 + i, rng.normal(size=48).tolist()) for i in range(4)] + [(0, rng.normal(size=48).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table).collect()
    unit = [(i, np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))) for i, v in rows]
    for q in {i for i, _ in rows}:
        score = {}
        for i, v in unit:
            for j, w in unit:
                if i == q != j and len(v) == len(w):
                    score[j] = max(score.get(j, -1), v @ w)
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == sorted(score, key=lambda j: -score[j])[:5]


def test_repeated_ids_take_one_place():
    angles = [(1, 0.0), *((2, 0.01 * i) for i in range(1, 9)), (3, 0.2), (4, 0.3), (4, 0.9), (5, 0.4), (6, 0.5), (7, 0.6)]
    x = np.array([[math.cos(a), math.sin(a)] for _, a in angles])
    found = _rank(5)(_bucket([i for i, _ in angles], x), _bucket([1], x[:1])).to_pandas()
    assert found.vec_id.tolist() == [2, 3, 4, 5, 6]
    assert np.allclose(found.score, np.cos([0.01, 0.2, 0.3, 0.4, 0.5]))


def test_page_blocks():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="top ad">Buy</div>
    <article><header><h1>Head &amp; more</h1></header><p><b>One  <i>two</i><br>three<p>a < b &eacute;</p><script>"</p>"</script><!-- no -->
    <aside>side</aside><div id='comments'>nice</div></article><footer>(c)</footer></body></html>"""
    assert [t for t, _ in page_blocks(page)] == ["Head & more", "One two three", "a < b é"]
    assert page_blocks("") == [] and page_blocks("<article>cut &am") == [("cut &am", True)]
    assert page_blocks("plain <b>text") == [("plain text", False)]


def test_formulas_stay_in_their_line():
    page = "<article><p>As <math><semantics><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></semantics></math> grows</p></article>"
    assert page_blocks(page) == [("As x2 grows", True)]


def test_unclosed_and_stray_tags_take_linear_time():
    start = time.process_time()
    assert page_blocks("<div>" * 200_000 + "text" + "</section>" * 200_000) == [("text", False)]
    assert time.process_time() - start < 10


def test_only_whole_names_drop_an_element():
    texts = lambda page: [t for t, _ in page_blocks(page)]
    assert texts('<div class="no-sidebar"><article><div class="article-header">Title</div>text</article></div>') == ["Title", "text"]
    assert texts('<div class="x site_header">menu</div><div data-id="ad">text</div><p id=comments>nice</p>') == ["text"]
    assert texts('<div class="widget"><main>text</main></div><p>other</p>') == ["text"]
    assert texts('<form><article>text</article></form>') == ["text"]
    assert texts('<p>text</p><div class="related"><article>teaser</article></div>') == ["text", "teaser"]
    assert texts('<article>text</article><div id="comments"><article>nice</article></div>') == ["text"]


def test_site_boilerplate_goes_and_articles_stay(spark):
    frame = "<div>Welcome to the site of all good things</div><div>{}</div><div>Write to us about anything you may like</div>"
    own = [f"page {i} says {chr(97 + i)} of number {i}" for i in range(5)]
    pages = [(i, "https://a.example/x", frame.format(t), "t") for i, t in enumerate(own)]
    quoted = "<article>the same long passage in every single article here</article>"
    pages += [(10 + i, "https://a.example/y", quoted, "t") for i in range(4)] + [(20, None, None, "t"), (21, "u", "", "t"), (0, "https://a.example/x", frame.format(own[0]), "t")]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).select("row.page_id", "text").collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(pages) and [texts[i] for i in range(5)] == own
    assert texts[10] == texts[13] == "the same long passage in every single article here" and texts[20] == texts[21] == ""


def test_page_texts(spark, small_dir):
    found = page_texts(spark, small_dir)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert found.where("text is null or n_chars <> length(text)").count() == 0
    assert found.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert main_texts(spark.read.parquet(f"{small_dir}/pages.parquet").limit(0)).count() == 0


def test_repeats_are_counted_over_the_whole_host(spark, monkeypatch):
    monkeypatch.setattr(main_text, "_HOST_PAGES", 4)
    monkeypatch.setattr(main_text, "_GROUP_PAGES", 4)
    notice, own = "<div>This site will be closed on the next holiday</div>", "text {0} a{0} b{0} c{0} d{0} e{0}"
    pages = [(i, f"https://large.example/{i}", f"<p>{own.format(i)}</p>" + notice * (i % 12 == 0)) for i in range(48)]
    pages += [(100 + i, f"https://small.example/{i}", f"<{'article' if i > 1 else 'p'}>{own.format(i)}</{'article' if i > 1 else 'p'}>{notice}") for i in range(5)]
    pages += [(200 + i, f"https://pair.example/{i}", f"<p>{own.format(i)}</p>{notice}") for i in range(2)]
    texts = dict(main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).select("row.page_id", "text").collect())
    assert all(texts[i] == own.format(i % 100) for i in texts if i < 200)
    assert all("closed" in texts[i] for i in (200, 201)) and len(texts) == len(pages)
