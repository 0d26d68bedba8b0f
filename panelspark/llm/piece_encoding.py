"""Encoding texts with a SentencePiece model through a table of distinct words.

The model marks white space with ``▁`` and no piece has a mark after another
character, so a merge never crosses from one marked word into the next.  Each
distinct marked word is therefore segmented once, and a text's ids are the ids
of its words in order.  Every worker keeps such a table across its tasks; it
starts anew at ``TABLE_WORDS`` words, so memory stays bounded while results
don't depend on it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelspark.llm.storage import in_small_batches
from panelspark.sources.tables import read_table

MARK = "▁"
TABLE_WORDS = 400_000
TEXTS_AT_ONCE = 100
MARKED_WORDS = re.compile(f"{MARK}+[^{MARK}]*")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first mark."""
    if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in MARKED_WORDS.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


class PieceTable(dict):
    """The bytes of the piece ids of each marked word; a key is the word without its first mark."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that cross white space; its words can't be segmented apart")
        self.mark = np.array([self.model.piece_to_id(MARK)], np.int32).tobytes()
        self.digits = [str(i) for i in range(self.model.get_piece_size())]

    def add(self, words: list[str]) -> None:
        """Segment the words that the table lacks."""
        distinct = set(words)
        new = [w for w in distinct if w not in self]
        if len(self) + len(new) > TABLE_WORDS:
            self.clear()
            new = list(distinct)
        # The model itself puts the first mark before what it encodes.
        self.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, self.model.encode(new, num_threads=1)))
        if "" in distinct:
            self[""] = self.mark

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, without begin or end ids; none for null and empty texts."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            split = [marked_words(text) if text else [] for text in some]
            self.add([w for words in split for w in words])
            for words in split:
                yield np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


@lru_cache(maxsize=2)
def piece_table(model_file: str) -> PieceTable:
    """This worker process's table for a model."""
    return PieceTable(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each whole text, without begin or end ids.

    Null and empty texts give an empty list.  A column named ``ids_col`` is
    replaced; all others stay.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(model_file)
        for batch in texts:
            yield pd.Series(list(table.encode(batch)))

    return in_small_batches(docs).withColumn(ids_col, encode(text_col))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Set ``text_col`` to the text of the piece ids; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = piece_table(model_file).model
        for batch in ids:
            yield pd.Series([model.decode([int(i) for i in row]) if row is not None and len(row) else "" for row in batch])

    return in_small_batches(docs).withColumn(text_col, decode(ids_col))


def piece_round_trip(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text.

    The first digest is of the decimal ids joined by commas, the second of the
    text that they decode to.  Texts are encoded and decoded one at a time in
    the worker, so no id lists travel through Spark.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = piece_table(model_file)
        for batch in texts:
            rows = []
            for ids in map(np.ndarray.tolist, table.encode(batch)):
                joined = ",".join(map(table.digits.__getitem__, ids))
                decoded = table.model.decode(ids) if ids else ""
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    kept = [c for c in docs.columns if c not in names]
    return in_small_batches(docs).select(*kept, digest(text_col).alias("_digest")).select(*kept, *[f"_digest.{n}" for n in names])


def document_piece_digests(spark, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document of ``documents``, encoded and decoded again."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_round_trip(docs, model_file).drop("text")
