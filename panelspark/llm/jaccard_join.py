"""Linking documents whose sets of five-word shingles are nearly the same.

A set of a given size band is hashed into a parity sketch: every shingle goes
to one of the band's blocks, and a block holds the exclusive or of its
shingles' hashes.  A shingle that only one of two sets has changes one block at
most, so the number of differing blocks is a lower bound of their symmetric
difference.  Sets with a Jaccard similarity of 0.8 differ in at most a ninth of
their summed sizes; call that bound d.  Then all but d blocks of either agree,
and if both list their blocks in the same order, their first d + 1 blocks have
one in common (pigeonhole principle).  Blocks with a rare shingle come first in
that order, so passages that many documents share seldom bring them together.

Documents that share a block are then verified on their full sets, in two
steps that never write out all pairs of a group: each with one typical document
of the block, and afterwards only those that are still apart.  Equal sets count
as one throughout.  Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.components import connected_components
from panelspark.llm.storage import broadcast_if_small, in_small_batches, stored
from panelspark.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sets smaller than two to this power have a block for each shingle.
LEAST_BAND = 6
#: Shingles in more than this share of the texts are common: their blocks come last. It affects speed only.
COMMON_SHARE = 0.002
COMMON_SHINGLES = 500_000
#: Members of a block that are compared with each other in one go.
COMPARED_AT_ONCE = 500
#: Members of a block up to which all its pairs are written.
PAIRED_MEMBERS = 30
SKETCH_BITS = 2048
#: Bound of the memory that a wide sketch takes; beyond it more pairs are compared in full.
WIDEST_SKETCH_BITS = 1 << 22
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Hashes of the words seen so far, up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles.

    Words are what stands between ASCII white space, with A-Z in lower case;
    fewer than five make one shingle, none an empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    value = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        value = _mixed(value + own[i : len(own) - width + 1 + i])
    return np.unique(value)


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def similar(size_a, size_b, common):
    """Whether the intersection is at least 0.8 of the union."""
    return 100 * common >= 80 * (size_a + size_b - common)


def first_blocks(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """Keys of the blocks that a similar set shares one of, and how many blocks have a rare shingle.

    A set that a larger one of the next band may resemble has keys in both.
    """
    n = len(shingles)
    band = n.bit_length() - 1
    rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles if len(common) else np.ones(n, bool)
    keys = []
    for b in [band, band + 1] if 5 * n >= 4 << (band + 1) else [band]:
        # The largest set of this band that may be similar sets the number of differences.
        other = 5 * n // 4 if b > band else min(5 * n // 4, (2 << b) - 1)
        allowed = (n + other) // 9
        if b < LEAST_BAND:
            block, start = shingles, np.arange(n)
        else:
            block = shingles >> np.uint64(64 - b)
            start = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        parity = np.bitwise_xor.reduceat(_mixed(shingles), start)
        key = _mixed(parity + block[start] * MIX2 + np.uint64(b))
        with_rare = np.add.reduceat(rare.astype(int), start) > 0
        keys.append(key[np.lexsort((key, ~with_rare))[: allowed + 1]])
    return np.concatenate(keys), int(with_rare.sum())


def _profiles(docs: DataFrame) -> DataFrame:
    """A row per document with its set's id and size, and rows of shingles that are common in a batch."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, hashes) for text in batch["text"]]
            ids = [set_id(s) for s in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": ids, "n_shingles": [len(s) for s in sets], "texts": 0})
            distinct = dict(zip(ids, sets))
            shingle, texts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = texts >= max(3, COMMON_SHARE * len(distinct))
            yield pd.DataFrame({"doc_id": None, "set_id": shingle[often].view(np.int64), "n_shingles": 0, "texts": texts[often]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(profile, f"doc_id {kind}, set_id long, n_shingles long, texts long")


def _common_shingles(counts: DataFrame, texts: int) -> np.ndarray:
    total = counts.groupBy("set_id").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= COMMON_SHARE * texts)
    rows = total.orderBy(F.desc("texts"), "set_id").limit(COMMON_SHINGLES).select("set_id").toPandas()
    return np.sort(rows["set_id"].to_numpy(np.int64).view(np.uint64))


def _block_keys(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The keys of each distinct set; a set in several tasks may come several times."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            found, ids, rare = [], [], []
            for shingles in (shingle_set(text, hashes) for text in batch["text"]):
                if len(shingles) and (own := set_id(shingles)) not in seen:
                    seen.add(own)
                    blocks, n_rare = first_blocks(shingles, shared.value)
                    found.append(blocks)
                    ids.append(np.full(len(blocks), own))
                    rare.append(np.full(len(blocks), n_rare, np.int32))
            if found:
                yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "set_id": np.concatenate(ids), "rare": np.concatenate(rare)})

    return docs.select("text").mapInPandas(keys, "key long, set_id long, rare int")


def parity_sketch(shingles: np.ndarray, bits: int) -> bytes:
    """The parity of the number of shingles at each of ``bits`` places, a power of two."""
    return np.packbits(np.bincount(shingles & np.uint64(bits - 1), minlength=bits) & 1).tobytes()


def differing_bits(one: bytes, other: bytes) -> int:
    """The number of bits in which two sketches differ; the wider is folded to the width of the other."""
    x, y = sorted((np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _texts_of(docs: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of one document for each set in ``pairs``; others that share its id come too."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = profiles.join(broadcast_if_small(ids), "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("chosen"))
    return docs.join(broadcast_if_small(chosen.select("chosen")), F.col("doc_id").eqNullSafe(F.col("chosen")), "left_semi").select("text")


def _sketches(texts: DataFrame) -> DataFrame:
    """A sketch of each text's set, and for large sets a wide one with two to four bits a shingle."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for shingles in (shingle_set(text, hashes) for text in batch["text"]):
                if (own := set_id(shingles)) not in seen:
                    seen.add(own)
                    width = min(2 << len(shingles).bit_length(), WIDEST_SKETCH_BITS)
                    wide = parity_sketch(shingles, width) if width > SKETCH_BITS else None
                    rows.append((own, len(shingles), parity_sketch(shingles, SKETCH_BITS), wide))
            yield pd.DataFrame(rows, columns=["set_id", "size", "sketch", "wide"])

    return texts.mapInPandas(sketches, "set_id long, size int, sketch binary, wide binary")


def _sets(texts: DataFrame) -> DataFrame:
    """The shingles of each text's set."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text, hashes) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [set_id(s) for s in found], "shingles": [s.tobytes() for s in found]})

    return texts.mapInPandas(sets, "set_id long, shingles binary")


def _each_once(sets: DataFrame) -> DataFrame:
    """``sets`` without repeated ones, which only come of documents that share an id."""
    return sets.dropDuplicates(["set_id"]) if sets.count() > sets.select("set_id").distinct().count() else sets


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the given columns of either set, named for example ``size_a`` and ``size_b``."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Those pairs of set ids ``a``, ``b`` whose sets are similar.

    Sketches come first, as they travel light: narrow ones part most pairs that
    share only a passage, wide ones those of large sets.  Only the sets of pairs
    that are left are compared in full.
    """

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        """Whether the sketches, whose differing bits are a lower bound too, allow similarity."""
        return pd.Series([9 * differing_bits(x, y) <= size for x, y, size in zip(a, b, sizes)], dtype=bool)

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            out.append(bool(similar(len(x) // 8, len(y) // 8, int((both[1:] == both[:-1]).sum()))))
        return pd.Series(out, dtype=bool)

    sizes = F.col("size_a") + F.col("size_b")
    fitting = _with_both(pairs, sketches, "size", "sketch").where("100 * least(size_a, size_b) >= 80 * greatest(size_a, size_b)")
    fitting = stored(fitting.where(near("sketch_a", "sketch_b", sizes)).select("a", "b"), "near-pairs")
    widest = sketches.select("set_id", "size", F.coalesce("wide", "sketch").alias("sketch"))
    fitting = stored(_with_both(fitting, widest, "size", "sketch").where(near("sketch_a", "sketch_b", sizes)).select("a", "b"), "near-pairs")
    sets = _each_once(stored(_sets(_texts_of(docs, profiles, fitting)), "shingle-sets"))
    return _with_both(fitting, sets, "shingles").where(linked("shingles_a", "shingles_b")).select("a", "b")


def _still_apart(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of a block's members in different components whose sketches allow similarity.

    ``members`` has ``key``, ``set_id`` and ``component``.  Members of a small
    block are paired at once, as they mostly meet in several blocks and are then
    the same pairs.  A large block is cut into parts that are compared two at a
    time, so no task holds all of it and few of its pairs are ever written.
    """
    per_key = Window.partitionBy("key")
    apart = members.withColumns({"least": F.min("component").over(per_key), "most": F.max("component").over(per_key), "size_of_key": F.count("*").over(per_key)})
    apart = apart.where("least != most")
    few = apart.where(F.col("size_of_key") <= PAIRED_MEMBERS).groupBy("key").agg(F.collect_list(F.struct("set_id", "component")).alias("members"))
    few = few.select("members", F.explode("members").alias("m"))
    others = F.filter("members", lambda o: (o.set_id > F.col("m.set_id")) & (o.component != F.col("m.component")))
    paired = few.select(F.col("m.set_id").alias("a"), F.explode(others).alias("o")).select("a", F.col("o.set_id").alias("b"))

    apart = apart.where(F.col("size_of_key") > PAIRED_MEMBERS).withColumn("part", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("size_of_key") / COMPARED_AT_ONCE)))
    rows = apart.join(sketches.select("set_id", "size", "sketch"), "set_id")
    parts = rows.groupBy("key", "part").agg(F.collect_list(F.struct("set_id", "component", "size", "sketch")).alias("members"))
    two = parts.alias("p").join(parts.alias("q"), (F.col("p.key") == F.col("q.key")) & (F.col("p.part") <= F.col("q.part")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: set[tuple[int, int]] = set()
        for batch in batches:
            for one, other in zip(batch["x"], batch["y"]):
                ids, groups, sizes = (np.array([m[c] for m in other]) for c in ("set_id", "component", "size"))
                sketches = np.array([np.frombuffer(m["sketch"], np.uint64) for m in other])
                for m in one:
                    differing = np.bitwise_count(sketches ^ np.frombuffer(m["sketch"], np.uint64)).sum(1, dtype=int)
                    fits = (9 * differing <= sizes + m["size"]) & (groups != m["component"])
                    found.update((min(m["set_id"], i), max(m["set_id"], i)) for i in ids[fits].tolist())
        yield pd.DataFrame(list(found), columns=["a", "b"]).astype("int64")

    return two.select(F.col("p.members").alias("x"), F.col("q.members").alias("y")).mapInPandas(compare, "a long, b long").union(paired).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the intersection of their shingle sets is at
    least 0.8 of the union; ``component_id`` is the smallest id that links
    reach, the document's own included.  Documents without words are linked
    with nothing.  Rows that share an id count as documents of their own.
    """
    docs = in_small_batches(docs).select("doc_id", "text")
    rows = stored(_profiles(docs), "shingle-profiles")
    profiles = rows.where("texts = 0").drop("texts")
    common = _common_shingles(rows.where("texts > 0"), profiles.count())

    keys, per_key = _block_keys(docs, common), Window.partitionBy("key")
    blocks = keys.withColumns({"typical": F.min(F.struct("rare", "set_id")).over(per_key), "least": F.min("set_id").over(per_key), "most": F.max("set_id").over(per_key)})
    blocks = blocks.where("least != most and set_id != typical.set_id").select("key", "set_id", F.col("typical.set_id").alias("typical"))
    blocks = stored(blocks, "shared-blocks")

    pairs = stored(blocks.select(F.col("typical").alias("a"), F.col("set_id").alias("b")).distinct(), "block-pairs")
    sketches = _each_once(stored(_sketches(_texts_of(docs, profiles, pairs)), "sketches"))
    links = stored(_verified(pairs, sketches, docs, profiles), "verified-links")
    found = connected_components(links)

    members = blocks.select("key", "set_id").distinct().join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    more = stored(_verified(_still_apart(members, sketches), sketches, docs, profiles), "verified-links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    some = profiles.where("n_shingles > 0").join(found.withColumnRenamed("id", "set_id"), "set_id", "left")
    some = some.withColumn("component", F.coalesce("component", "set_id"))
    smallest = some.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    none = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(none)


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of nearly equal documents in ``documents``."""
    return similar_documents(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
