"""Near words and forms equal those that comparing all pairs of words finds."""

from __future__ import annotations

import random
from collections import Counter

from panelspark.llm.spelling_variants import document_words, group_variants, vocabulary


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_groups_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abcéß", k=draw.randint(5, 7))) for _ in range(300)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: draw.choice([3, 3, 4, 6, 6, 12, 30, 90]) for w in sorted(words)}
    got = {r.word: r for r in group_variants(spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    for w, row in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(row) == (w, form[w], root, counts[w], len(near[w]), counts.get(form[w])), w
    assert Counter(map(bool, form.values()))[True] > 20


def test_words_of_documents(spark):
    rows = [(1, "École école ÉCOLE, mother-in-law! mother", "x"), (1, "mother Mother", "x"), (None, "école", "x"), (2, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    counts = {r.word: r.n for r in vocabulary(document_words(docs), rarest=1).collect()}
    # Only A-Z change their case, so É and é stay different letters.
    assert counts == {"École": 2, "école": 2, "mother": 4}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
