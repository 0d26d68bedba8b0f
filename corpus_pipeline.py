"""Cleaning a corpus of documents for training, stage by stage.

Each stage takes what the stage before kept.  ``run`` writes every stage's
documents to the shared folder and reads them again, so a stage that fails can
be repeated without those before it.

Null and empty texts pass through all stages: they aren't toxic, resemble
nothing, and have no personal data and no pieces.  Rows that share an id stay
or go together.  Without labels of both classes no document is toxic, and an
empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.decontamination import without_contaminated
from panelspark.llm.jaccard_join import similar_documents
from panelspark.llm.personal_data import fit_field, mask_personal_data
from panelspark.llm.piece_encoding import encode_pieces
from panelspark.llm.storage import broadcast_if_small, stored
from panelspark.llm.toxicity import REJECT_SCORE, fit_on_documents, score_toxicity
from panelspark.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones among them, doesn't find toxic."""
    model = fit_on_documents(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return score_toxicity(docs.select(COLUMNS), model).where(F.col("score") < REJECT_SCORE).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that links of similar texts hold together: that with the smallest id."""
    groups = similar_documents(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the evaluation texts."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"])).select(COLUMNS)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs.select(COLUMNS), fit_field(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model_file).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_private),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
