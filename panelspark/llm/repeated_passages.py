"""Removing passages of a hundred bytes and more that already stood somewhere earlier in the corpus.

Every window of 100 bytes belongs to one anchor: the substring of 32 bytes in
it with the smallest hash.  Neighbouring windows with the same anchor form a
passage, and equal windows have equal anchors wherever they stand, so only
passages that share an anchor can repeat each other.  Equal passages are
settled by their first occurrence.  Different ones with the same anchor are
compared through their Burrows-Wheeler transforms: each task sorts the
suffixes of its own passages once, and the transforms of many tasks are then
merged by refining how their rows interleave, until rows in the same interval
share 100 bytes; no suffix is sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import in_small_batches, stored
from panelspark.sources.tables import read_table

WINDOW = 100
ANCHOR = 32
#: Bytes of text whose windows are hashed at once; longer texts are cut with an overlap.
PIECE = 1_000_000
#: Bytes of passages whose transforms are merged at once, about.
MERGED = 1_000_000
#: Different passages of one anchor that are merged; the windows of more frequent anchors are compared by digest.
MERGED_PASSAGES = 20_000
#: Bytes that UTF-8 never uses, between passages and after the last one of a transform.
BETWEEN, LAST = 0xFF, 0xFE

PASSAGE_TYPE = "doc_id long, version long, start long, size int, anchor long, content long"


def window_passages(texts: list[bytes]) -> pd.DataFrame:
    """The passages of some texts: number of the text, ``start``, ``size`` in bytes, hashes of ``anchor`` and ``content``."""
    found = []
    pieces = [(i, at, text[at : at + PIECE + WINDOW - 1]) for i, text in enumerate(texts) for at in range(0, len(text) - WINDOW + 1, PIECE)]
    while pieces:
        some, size = [], 0
        while pieces and (not some or size + len(pieces[-1][2]) <= PIECE):
            some.append(pieces.pop())
            size += len(some[-1][2])
        found.append(_passages_of(some))
    return pd.concat(found) if found else _passages_of([])


def _passages_of(pieces: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    blob = b"".join(piece for _, _, piece in pieces)
    ends = np.cumsum([len(piece) for _, _, piece in pieces], dtype=np.int64)
    if not pieces:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("text", "start", "size", "anchor", "content")})
    hashes = (np.frombuffer(blob, np.uint8).astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    base, length = 0xD6E8FEB86659FD93, 1
    while length < ANCHOR:
        hashes = hashes[:-length] * np.uint64(base) + hashes[length:]
        base, length = base**2 % 2**64, 2 * length
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # The upper 40 bits choose the anchor, equal ones by place: both depend on the window's bytes only.
    least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    length, wanted = 1, WINDOW - ANCHOR + 1
    while 2 * length <= wanted:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    least = np.minimum(least[: len(least) - (wanted - length)], least[wanted - length :])
    whole = np.ones(len(least), bool)
    for end in ends.tolist():
        whole[max(0, end - WINDOW + 1) : end] = False
    at = np.flatnonzero(whole)
    chosen = least[at]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(at) != 1)]))
    low, high = at[first], at[np.append(first[1:], len(at)) - 1] + WINDOW
    piece = np.searchsorted(ends, low, "right")
    before = np.concatenate([[0], ends[:-1]])[piece]
    return pd.DataFrame(
        {
            "text": np.array([i for i, _, _ in pieces])[piece],
            "start": np.array([at for _, at, _ in pieces])[piece] + low - before,
            "size": high - low,
            "anchor": hashes[(chosen[first] & np.uint64(0xFFFFFF)).astype(np.int64)].view(np.int64),
            "content": np.array([xxhash.xxh3_64_intdigest(blob[a:b]) for a, b in zip(low.tolist(), high.tolist())], np.uint64).view(np.int64),
        }
    )


def transform(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of passages set one after the other, and the row of the mark that ends each.

    Rows stand for the rotations of the whole; those that begin alike are told
    apart by twice as many bytes in each round.
    """
    data = np.frombuffer(bytes([BETWEEN]).join(passages) + bytes([LAST]), np.uint8)
    n = len(data)
    key, length = data.astype(np.uint64), 1
    while length < 8:
        key = key << np.uint64(8 * length) | np.roll(key, -length)
        length *= 2
    order = key.argsort()
    rank = np.empty(n, np.int64)
    rank[order] = _interval_starts(key[order], np.arange(n))
    while True:
        size = np.bincount(rank, minlength=n)
        alike = np.flatnonzero(size[rank] > 1)
        if not len(alike):
            break
        key = rank[alike] * n + rank[(alike + length) % n]
        order = key.argsort()
        alike, key = alike[order], key[order]
        old = key // n
        new_interval = np.concatenate([[True], old[1:] != old[:-1]])
        within = np.arange(len(alike)) - np.maximum.accumulate(np.where(new_interval, np.arange(len(alike)), 0))
        rank[alike] = _interval_starts(key, old + within)
        length *= 2
    result = np.empty(n, np.uint8)
    result[rank] = np.roll(data, 1)
    return result, rank[np.cumsum([len(p) + 1 for p in passages]) - 1]


def _interval_starts(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For sorted keys in ascending rows, the row at which each one's run of equal keys begins."""
    return np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]]), rows, 0))


def shared_windows(transforms: list[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that occur more than once in the passages of several transforms: passage, start in it, and interval.

    ``sizes`` has the length of each passage, transform by transform.  The rows
    of all transforms first interleave by one byte.  A round goes from each row
    to that of as many bytes earlier in its text as are known, within whose
    interval it takes the place that its own order gives: so twice as many
    bytes tell rows apart.  Rows alone in their interval repeat nothing, nor do
    those before them, so they are left out.
    """
    previous, first, ends, rows_before = [], [], [], 0
    for rows, marks in transforms:
        order = rows.argsort(kind="stable")
        step = np.empty(len(rows), np.int32)
        step[order] = np.arange(rows_before, rows_before + len(rows), dtype=np.int32)
        previous.append(step)
        first.append(rows[order])
        ends.append(marks + rows_before)
        rows_before += len(rows)
    previous, first, ends = np.concatenate(previous), np.concatenate(first), np.concatenate(ends)
    back = {1: previous}
    interval_of, rows, known = first.astype(np.int64), first.argsort(kind="stable"), 1
    while known < WINDOW:
        step = min(known, WINDOW - known)
        if step not in back:
            longest = max(s for s in back if s < step)
            back[step] = back[longest][back[step - longest]]
        earlier, after = back[step][rows], interval_of[rows]
        own = interval_of[earlier]
        order = np.flatnonzero(own >= 0)
        order = np.sort(own[order] << 32 | order) & 0xFFFFFFFF
        rows, own, after = earlier[order], own[order], after[order]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (after[1:] != after[:-1]), [True]])[: len(rows) + 1]
        shared = ~(new[:-1] & new[1:])
        interval_of[:] = -1
        rows = rows[shared]
        interval_of[rows] = np.cumsum(new[:-1])[shared]
        known += step
    # From each passage's end, go back through all passages at once.
    found = []
    passages = np.arange(len(sizes))
    for back in range(1, int(sizes.max(initial=0)) + 1):
        longer = sizes[passages] >= back
        passages, ends = passages[longer], previous[ends[longer]]
        if back >= WINDOW:
            shared = interval_of[ends] >= 0
            found.append((passages[shared], sizes[passages[shared]] - back, interval_of[ends[shared]]))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))


def _runs(places: pd.DataFrame) -> pd.DataFrame:
    """Ranges that windows cover, which are given by ``doc_id``, ``version`` and ``start``."""
    places = places.sort_values(["doc_id", "version", "start"])
    key = [places[c].to_numpy() for c in ("doc_id", "version", "start")]
    new = np.concatenate([[True] * min(1, len(places)), (key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1]) | (np.diff(key[2]) > 1)]).astype(bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[: len(first)] - 1
    return pd.DataFrame({"doc_id": key[0][first], "version": key[1][first], "start": key[2][first], "size": key[2][last] - key[2][first] + WINDOW})


def _with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as bytes; where ids repeat, ``_version`` tells rows that share one apart by their text."""
    text, own_id = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    repeated = docs.groupBy(own_id.alias("_id")).count().where("count > 1").limit(1).count()
    return docs.withColumns({"_id": own_id, "_version": F.xxhash64(text) if repeated else F.lit(0).cast("long"), "_bytes": text.cast("binary")})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges that windows standing somewhere earlier cover: ``doc_id``, ``version``, ``start``, ``size``; they may overlap."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = window_passages(batch["_bytes"].tolist())
            own = batch.iloc[found["text"]]
            yield pd.DataFrame({"doc_id": own["_id"].to_numpy(), "version": own["_version"].to_numpy()}).join(found.drop(columns="text").reset_index(drop=True))

    passages = in_small_batches(docs).where(F.length("_bytes") >= WINDOW).select("_id", "_version", "_bytes").mapInPandas(find, PASSAGE_TYPE)
    # These joins and groups are keyed by hashes; nothing here is small at every size, so nothing is broadcast.
    repeated = passages.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(passages.join(repeated, "anchor"), "shared-passages")
    place = F.struct("doc_id", "version", "start")
    firsts = stored(shared.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.min("size").alias("size"), F.count("*").alias("n")), "first-passages")
    copied = firsts.where("n > 1").select("anchor", "content", "first")
    later = shared.join(copied, ["anchor", "content"]).where(place != F.col("first")).select("doc_id", "version", "start", "size")

    varied = firsts.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > MERGED_PASSAGES).alias("frequent"))
    wanted = firsts.select("anchor", "first.*", "size").join(varied, "anchor").groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    wanted = wanted.agg(F.collect_list(F.struct("anchor", "start", "size", "frequent")).alias("wanted"))
    texts = docs.select("_id", "_version", "_bytes").join(wanted, ["_id", "_version"]).select("_id", "_version", "_bytes", F.explode("wanted").alias("p"))
    cut = texts.select(
        F.col("_id").alias("doc_id"), F.col("_version").alias("version"), "p.*", F.substring("_bytes", F.col("p.start").cast("int") + 1, F.col("p.size")).alias("passage")
    )
    cut = stored(cut, "varied-passages")
    return later.unionByName(_merged(cut.where("not frequent"))).unionByName(_by_digest(cut.where("frequent")))


def _merged(passages: DataFrame) -> DataFrame:
    """Ranges of ``passages`` that stand earlier in other ones with the same anchor, found by merging transforms."""
    total = passages.agg(F.sum("size")).first()[0] or 0
    groups = -(-total // MERGED) or 1

    def sort_own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One transform for each group of anchors in a batch of a task."""
        for batch in batches:
            out = []
            for group, own in batch.groupby("group"):
                rows, marks = transform(own["passage"].tolist())
                columns = [own[c].to_numpy(np.int64).tobytes() for c in ("doc_id", "version", "start", "size")]
                out.append((group, rows.tobytes(), marks.astype(np.int64).tobytes(), *columns))
            yield pd.DataFrame(out, columns=["group", "rows", "marks", "doc_id", "version", "start", "size"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        doc_id, version, start, size = (np.frombuffer(b"".join(group[c]), np.int64) for c in ("doc_id", "version", "start", "size"))
        transforms = [(np.frombuffer(r, np.uint8), np.frombuffer(m, np.int64)) for r, m in zip(group["rows"], group["marks"])]
        passage, at, interval = shared_windows(transforms, size)
        windows = pd.DataFrame({"doc_id": doc_id[passage], "version": version[passage], "start": start[passage] + at, "interval": interval})
        # Repeated rows give the same windows again.
        windows = windows.sort_values(["interval", "doc_id", "version", "start"]).drop_duplicates()
        return _runs(windows[windows["interval"].duplicated()])

    binary = "group long, rows binary, marks binary, doc_id binary, version binary, start binary, size binary"
    grouped = passages.select(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"), "doc_id", "version", "start", "size", "passage")
    return grouped.mapInPandas(sort_own, binary).groupBy("group").applyInPandas(merge, "doc_id long, version long, start long, size long")


def _by_digest(passages: DataFrame) -> DataFrame:
    """The same for anchors with too many different passages for one task: each window's first place by its digest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (xxhash.xxh3_128_digest(p.passage[i : i + WINDOW]), p.doc_id, p.version, p.start + i)
                for p in batch.itertuples()
                for i in range(len(p.passage) - WINDOW + 1)
            ]
            yield pd.DataFrame(rows, columns=["digest", "doc_id", "version", "start"])

    windows = passages.mapInPandas(cut, "digest binary, doc_id long, version long, start long")
    place = F.struct("doc_id", "version", "start")
    firsts = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(firsts, "digest").where(place != F.col("first")).select("doc_id", "version", "start", F.lit(WINDOW).cast("long").alias("size"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``removed``, the byte ranges of each text that stand earlier in the corpus, and ``kept``, its other bytes.

    Earlier means in a document with a smaller id, or further left in the same
    one.  Every byte that a 100-byte string with an earlier occurrence covers is
    removed; all strings are judged on the given texts.  Null texts count as
    empty, null ids as the smallest.  Rows that share an id go by a hash of
    their texts; repeated rows are one document and get the same result.
    Columns named ``removed`` or ``kept`` are replaced.
    """
    keyed = _with_key(docs, id_col, text_col)
    ranges = repeated_ranges(keyed).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
    ranges = stored(ranges.agg(F.collect_list(F.struct("start", "size")).alias("_ranges")), "repeated-ranges")

    @F.pandas_udf("removed array<struct<start:long,end:long>>, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, found):
            spans = []
            for start, end in sorted((r["start"], r["start"] + r["size"]) for r in (() if ranges is None else ranges)):
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                else:
                    spans.append((start, end))
            borders = [0, *(b for span in spans for b in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
            out.append(([{"start": a, "end": b} for a, b in spans], kept))
        return pd.DataFrame(out, columns=["removed", "kept"])

    result = keyed.join(ranges, ["_id", "_version"], "left").withColumn("_result", remove("_bytes", "_ranges"))
    return result.select(*[c for c in docs.columns if c not in ("removed", "kept")], "_result.removed", "_result.kept")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document of ``documents``."""
    result = without_repeats(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))

    def total(spans: str) -> Column:
        return F.aggregate(spans, F.lit(0).cast("long"), lambda sum_, s: sum_ + s.end - s.start)

    return result.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
