"""Large shingle sets: wide sketches stay a lower bound, and similar ones are told from those that only share much."""

from __future__ import annotations

import numpy as np

from panelspark.llm.jaccard_join import differing_bits, parity_sketch, similar_documents


def test_differing_bits_never_exceed_the_symmetric_difference():
    rng = np.random.default_rng(7)
    shingles = rng.integers(0, 1 << 63, 6000).astype(np.uint64)
    for dropped in (0, 1, 40, 2500):
        for width in (2048, 16384):
            differing = differing_bits(parity_sketch(shingles, 16384), parity_sketch(shingles[dropped:], width))
            assert differing <= dropped
            assert (differing == 0) == (dropped == 0)


def test_long_texts_link_only_when_similar(spark):
    words = [f"word{i}" for i in range(4000)]
    near = words[:3700] + [f"near{i}" for i in range(300)]
    far = words[:3000] + [f"far{i}" for i in range(1000)]
    texts = [(3, words), (None, near), (5, far), (6, [])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {(3, 3996, 3), (None, 3996, 3), (5, 3996, 5), (6, 0, 6)}
