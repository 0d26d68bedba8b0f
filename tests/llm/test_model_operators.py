"""Learned operators, joins and searches against brute force or held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from panelspark.llm.jaccard_join import similar_documents
from panelspark.llm.page_text import extract_main_text, shared_lines
from panelspark.llm.personal_data import fit_field, find_personal_data, mask_personal_data
from panelspark.llm.toxicity import fit_toxicity_model, score_toxicity
from panelspark.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string"


def test_classifier_learns_insults_and_not_the_groups_they_name(spark):
    # Made-up sentences: insults mostly name one group, neutral ones mostly another.
    rng = random.Random(1)
    words = [f"word{i}" for i in range(60)]

    def text(toxic: int) -> str:
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        return " ".join([*rng.choices(words, k=rng.randint(5, 40)), group, *(["idiots"] * 2 if toxic else [])])

    labels = [i % 2 for i in range(600)]
    labelled = spark.createDataFrame([(text(t), t) for t in labels] + [(None, 0), ("", 0), ("unlabelled", None)], "text string, toxic int")
    fair, plain = fit_toxicity_model(labelled), fit_toxicity_model(labelled, swap_penalty=0.0)
    assert abs(fair.weights.get("=women", 0) - fair.weights.get("=men", 0)) < 0.2 * abs(plain.weights["=women"] - plain.weights["=men"])
    held_out = [(i, text(i % 2)) for i in range(200)] + [(200, None), (202, ""), (204, "quiet " * 20000)]
    scored = score_toxicity(spark.createDataFrame(held_out, DOCS).withColumn("score", F.lit("clashing name")), fair).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in scored) and len(scored) == 203
    one_class = fit_toxicity_model(labelled.where("toxic = 0"))
    assert {r.score for r in score_toxicity(labelled, one_class).collect()} == {0.5}
    assert score_toxicity(labelled.limit(0), fit_toxicity_model(labelled.limit(0))).count() == 0


def test_a_last_batch_of_one_text_counts_too(spark):
    # Made-up insults; the batches that Python gets have a thousand rows.
    rows = [("idiot word" if i % 2 else "kind word", i % 2) for i in range(1001)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic int").coalesce(1))
    assert model.weights["=idiot"] > 1 and model.weights["=kind"] < -1 and abs(model.weights.get("=word", 0)) < 0.2


def test_personal_data_is_found_where_it_repeats_without_its_marks(spark):
    # Invented contact data.
    full = "call +1 (487) 555-7209 or mail a.b@x.org now"
    docs = spark.createDataFrame([(i, full) for i in range(20)] + [(20, full + ", again 14875557209 and 4111111111111112"), (21, None), (22, "")], DOCS)
    field = fit_field(docs)
    got = {r.doc_id: r for r in find_personal_data(docs, field).collect()}
    assert [(s.kind, s.start, s.end) for s in got[0].certain] == [("email", 31, 40), ("phone", 5, 22)]
    assert {(s.kind, s.start) for s in got[20].found} >= {("email", 31), ("phone", 5)} and all(s.kind != "card" for s in got[20].found)
    assert ("phone", len(full) + 8, len(full) + 19) in [tuple(s) for s in got[20].found]
    assert got[21].found == got[22].found == []
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, field).collect()}
    assert masked[0] == "call <phone> or mail <email> now" and masked[21] is None and masked[22] == ""


def test_repeats_are_found_where_most_documents_have_them(spark):
    # Invented contact data and order numbers.
    footer = "call +1 (487) 555-7209, abroad 14875557209"
    texts = [f"{footer} order {20000000000 + 7919 * i}" if i % 3 == 0 else f"order {30000000000 + 7919 * i} came" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, fit_field(docs)).collect()}
    assert masked == {i: t.replace(footer, "call <phone>, abroad <phone>") for i, t in enumerate(texts)}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(2)
    base = [f"t{i}" for i in range(120)]
    rows = [(100, None), (101, ""), (102, " \t"), (103, "one two"), (104, "One TWO"), (105, "two one"), (7, " ".join(base))]
    for i in range(60):
        words = list(base[: rng.choice([30, 100, 120])])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted((d, len(s), min(e for (e, _), h in zip(rows, group) if h == g)) for (d, _), s, g in zip(rows, sets, group))
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(map(tuple, similar_documents(docs.withColumn("component", F.lit(1))).collect())) == expected
    assert similar_documents(docs.limit(0)).count() == 0


def test_pages_lose_what_neighbours_share_and_keep_their_article(spark):
    article = "<nav>menu</nav><article><h1>Head &amp; tail</h1><p>same<b>text</b><div class='comments'>reader</div></article>by us"
    plain = "<div>Our site</div><p>page {}</p><div>Contact</div>"
    rows = [(1, "http://a.org/1", article), (2, "http://a.org/2", article), (3, "http://b.org/1", plain.format(1)), (4, "https://b.org/2?x", plain.format(2)), (5, None, None), (6, "http://b.org/3", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == got[2] == "Head & tail sametext" and got[5] == got[6] == ""
    assert "page 1" in got[3] and "page 2" in got[4]
    assert shared_lines(list("abcbdab"), list("bdcaba")) and len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_articles_stay_whatever_their_surroundings_are_called(spark):
    pages = [
        '<body class="post no-sidebar"><article class="has-comments">text</article><div class="sidebar">x</div></body>',
        '<body class="menu"><main id="header">text</main></body>',
        '<body><form id="page"><div class="widget"><article>text<div class="ad">x</div></article></div></form>by</body>',
        '<body><div>long text of the page</div><div class="comments"><article>reader</article></div></body>',
    ]
    rows = [(i, f"http://{i}.org/", html) for i, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["text", "text", "text", "long text of the page"]


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16))
    points[1200:1230] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), far)) if i != q][:10]
        hits += len(set(best) & set(got[q]))
    assert hits >= 0.95 * 750 and got[0] == list(range(1200, 1210)) and 2000 not in got
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_tied_vectors_go_by_id(spark):
    points = np.array([(x, y, z) for x in range(1, 10) for y in range(9) for z in range(9)], float)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    got: dict[int, list] = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 73
    for query, found in got.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        assert found == [(i, far[i]) for i in np.lexsort((np.arange(len(far)), far)) if i != query][:10]


def test_neighbours_in_different_batches_are_compared(spark):
    rows = [(i, f"http://a.org/{i:05d}", f"<p>Our site</p><p>page {i}</p>") for i in range(2001)] + [(3000, "http://b.org/", "<p>Our site</p>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text for r in got} == {**{i: f"page {i}" for i in range(2001)}, 3000: "Our site"}


def test_headings_and_forms_that_hold_the_text_stay(spark):
    pages = [
        "<header>site</header><article><header><h1>Head</h1></header><p>text</p></article>",
        "<nav>menu</nav><form><div>all of the text</div></form>",
        "<div class='post share'>text</div><footer>a longer line about the site</footer>",
    ]
    rows = [(i, f"http://{i}.org/", html) for i, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Head text", "all of the text", "text"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
