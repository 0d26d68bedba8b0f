"""The stages of the corpus pipeline, one after the other, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from panelspark.llm.piece_encoding import decode_pieces
from panelspark.llm.storage import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder: str, documents: list[tuple], labels: list[tuple], items: list[tuple]) -> None:
    rows = [(i, text, "en", "web", len(text or "")) for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    draw = random.Random(6)

    def prose(words: int) -> str:
        return " ".join("".join(draw.choices("aeinorst", k=draw.randint(3, 8))) for _ in range(words))

    clean = {i: prose(60) for i in range(120)}
    toxic = {i: f"{prose(10)} you stupid idiots {prose(5)} idiots" for i in range(200, 260)}
    question = prose(15)
    text = {**clean, **toxic, 300: clean[5] + " more", 301: clean[7], 302: f"{prose(30)} {question} {prose(30)}", 303: f"{prose(40)} mail a.b@x.org", 304: None, 305: ""}
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    write_tables(spark, str(tmp_path), list(text.items()), labels, [("q1", question), ("q2", None)])

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "piece encoding" or docs.columns == columns
    assert kept["toxicity"] == text.keys() - toxic.keys()
    assert kept["similar documents"] == kept["toxicity"] - {300, 301}
    assert kept["benchmark texts"] == kept["similar documents"] - {302}
    assert kept["personal data"] == kept["piece encoding"] == kept["benchmark texts"]
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = {r.doc_id: r.text for r in decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), model_file).collect()}
    assert texts == {i: (text[i] or "").replace("a.b@x.org", "<email>") for i in kept["benchmark texts"]}


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_little_or_nothing(spark, tmp_path, labels):
    write_tables(spark, str(tmp_path / "none"), [], labels, [])
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    write_tables(spark, str(tmp_path / "one"), [(1, "a text")], labels, [])
    assert corpus_pipeline.run(spark, str(tmp_path / "one")).count() == 1
