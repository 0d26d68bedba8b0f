"""Token ids in flat binary files with 64-bit document offsets.

Documents are encoded in ascending order of their id.  Each partition writes
three files: the ids of its documents one after the other (16 bits each where
the vocabulary allows, else 32), where each document starts in them, and the
documents' ids (both signed 64-bit).  A manifest lists the partitions with the
number of ids before each, a prefix sum, so any document is found from its
partition's base and its offset.  Files are little-endian and can be
memory-mapped.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.storage import in_small_batches, run_folder
from panelspark.sources.tables import read_table

TABLE_WORDS = 1_000_000
TEXTS_AT_ONCE = 400
WORDS_AT_ONCE = 200
#: Byte-level BPE always starts a token at a single space between two words.  Text between such places is encoded apart.
TOKEN_START = re.compile(r"(?<=\S)(?= \S)")
#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min


class WordTable:
    """Bytes of the ids of each distinct word that a space precedes, and of other parts of texts."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The bytes of each text's ids."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            split = [self._split(text) if text else ([], []) for text in some]
            self._learn(self.words, set(chain.from_iterable(words for words, _ in split)), self._word_ids)
            self._learn(self.parts, {part for _, parts in split for _, part in parts}, self._part_ids)
            for words, parts in split:
                encoded, at, out = list(map(self.words.__getitem__, words)), 0, []
                for place, part in parts:
                    out += encoded[at:place]
                    out.append(self.parts[part])
                    at = place
                yield b"".join(out + encoded[at:])

    @staticmethod
    def _learn(table: dict[str, bytes], needed: set[str], ids: Callable[[list[str]], Iterable[bytes]]) -> None:
        """Add what is missing in ``table``; a full one first loses its newer half, because frequent words came early."""
        if len(table) + len(needed) > TABLE_WORDS:
            for word in list(islice(table, TABLE_WORDS // 2, None)):
                del table[word]
        new = [w for w in needed if w not in table]
        table.update(zip(new, ids(new)))

    @staticmethod
    def _split(text: str) -> tuple[list[str], list[tuple[int, str]]]:
        """The words after a single space, and all other parts with the number of such words before them.

        A single line break between words is a token of its own, and the word
        after it has no space before it, like the first word of a text.  Texts
        with other white space are split by ``TOKEN_START`` into parts only.
        """
        words = text.split()
        if " ".join(words) != text.replace("\n", " "):
            return [], [(0, part) for part in TOKEN_START.split(text)]
        parts, at = [], 0
        for i, line in enumerate(text.split("\n")):
            after_space = line.count(" ")
            parts.append((at, "\n" + words[at] if i else words[at]))
            del words[at]
            at += after_space
        return words, parts

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Words are encoded as the ends of lines: one call for many of them, and line breaks show where each one's ids end."""
        for first in range(0, len(words), WORDS_AT_ONCE):
            lines = "".join(f" {word}\n" for word in words[first : first + WORDS_AT_ONCE])
            ids = np.array(self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, self.dtype)
            flat, size, start = ids.tobytes(), self.dtype.itemsize, 0
            for end in (np.flatnonzero(ids == self.line_break) * size).tolist():
                yield flat[start:end]
                start = end + size

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        # The fast form leaves out positions in the text, which the files don't hold.
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in encoded]


@lru_cache(maxsize=2)
def word_table(tokenizer_file: str) -> WordTable:
    """This worker process's table for a tokenizer."""
    return WordTable(tokenizer_file)


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Write every document's ids, each closed with ``end_id``, and return the manifest's path.

    ``folder`` must be one that all executors reach.  Null texts count as
    empty, null ids come first, and rows that share an id follow each other in
    the order of their texts.  A task that runs twice writes files of
    different names and the manifest lists those of the run that counted.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_table(tokenizer_file)
        end = np.array([end_id], table.dtype).tobytes()
        store, root = opened(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        sizes, ids = [], []
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                for encoded in table.encode(batch["text"]):
                    encoded += end
                    sizes.append(len(encoded) // table.dtype.itemsize)
                    out.write(encoded)
                ids.append(batch["id"].to_numpy(np.int64))
        starts = np.concatenate([[0], np.cumsum(sizes, dtype="<i8")]).astype("<i8")
        for suffix, values in (("offsets", starts), ("docs", np.concatenate([np.empty(0, "<i8"), *ids]).astype("<i8"))):
            with store.open_output_stream(f"{root}/{name}.{suffix}") as out:
                out.write(values.tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "docs": [len(sizes)], "tokens": [int(starts[-1])]})

    store, root = opened(folder)
    store.create_dir(root, recursive=True)
    rows = in_small_batches(docs).select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.col(text_col).alias("text"))
    parts = (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInPandas(write, "part int, name string, docs long, tokens long")
        .collect()
    )
    parts.sort(key=lambda p: p.part)
    bases = accumulate((p.tokens for p in parts), initial=0)
    manifest = {
        "dtype": word_table(tokenizer_file).dtype.str,
        "parts": [{"name": p.name, "docs": p.docs, "tokens": p.tokens, "base": base} for p, base in zip(parts, bases)],
    }
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())
    return f"{folder}/manifest.json"


def read_token_files(spark: SparkSession, manifest_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    folder = manifest_file.rpartition("/")[0]
    store, path = opened(manifest_file)
    with store.open_input_file(path) as file:
        manifest = json.loads(file.read())
    dtype = manifest["dtype"]

    def mapped(name: str, kind: str) -> np.ndarray:
        store, root = opened(folder)
        path = f"{root}/{name}"
        if store.get_file_info(path).size == 0:
            return np.empty(0, kind)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), kind)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in batch.itertuples()):
            ids, starts, docs = mapped(f"{part.name}.ids", dtype), mapped(f"{part.name}.offsets", "<i8"), mapped(f"{part.name}.docs", "<i8")
            for first in range(0, len(docs), 1000):
                own = range(first, min(first + 1000, len(docs)))
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if docs[i] == NO_ID else int(docs[i]) for i in own], "Int64"),
                        "start": [part.base + int(starts[i]) for i in own],
                        "n_tokens": [int(starts[i + 1] - starts[i]) for i in own],
                        "ids": [ids[starts[i] : starts[i + 1]].astype("<u4").tobytes() for i in own],
                    }
                )

    rows = [(p["name"], p["base"]) for p in manifest["parts"] if p["docs"]]
    listed = spark.createDataFrame(rows, "name string, base long").repartition(max(1, len(rows)), "name")
    return listed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``documents`` as token files and return each document's place and checksum, read from them."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = write_token_files(docs, run_folder(spark, "token-files"), tokenizer_file, end_id=0)
    return read_token_files(spark, manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
