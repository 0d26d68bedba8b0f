"""Finding licence texts and notices in documents with MinHash bands.

Known texts and documents are reduced to shingles of five words (a shorter
notice is one shingle).  Known texts of similar length form a group; a document
is cut into overlapping windows twice as long as the longest of the group, so
some window holds all of any occurrence.  Each MinHash value is a band of its
own: a window that holds a whole known text shares at least a sixth of its
shingles with it, so one of 64 bands collides with a probability of
1 - (5/6)^64 > 0.99999.  Retrieved texts are then verified by how many of their
shingles the window really contains.  A bit filter passes over windows with too
few shingles of known texts.  Only Spark's own functions are
used.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import broadcast_if_small, stored
from panelspark.llm.word_windows import hash_filter, starts, window_hashes, word_hashes, words_of
from panelspark.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 64
CONTAINED = 0.8
#: Least share of a window's shingles that a whole known text in it makes up.
LEAST_SHARE = 1 / 6


def known_licenses(spark: SparkSession) -> DataFrame:
    """Whole texts, standard file headers and usual short notices of common licences: ``license`` and ``text``."""
    lines = resources.files(__package__).joinpath("license_texts.jsonl").read_text(encoding="utf-8").splitlines()
    return spark.createDataFrame([(row["license"], row["text"]) for row in map(json.loads, lines)], "license string, text string")


def length_groups(lengths: list[int]) -> list[tuple[int, int]]:
    """Shortest and longest length in words of each group, so that windows for the longest still suit the shortest."""
    groups: list[tuple[int, int]] = []
    for n in sorted(lengths):
        if groups and (shortest := groups[-1][0]) >= SHINGLE_WORDS:
            if shortest - SHINGLE_WORDS + 1 >= LEAST_SHARE * (2 * n - SHINGLE_WORDS + 1) and n <= 2 * shortest:
                groups[-1] = (shortest, n)
                continue
        groups.append((n, n))
    return groups


def _min_hashes(shingles: Column) -> Column:
    """One smallest hash for each band, each under another hash function."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s))))


def _told_apart(found: DataFrame) -> DataFrame:
    """Merge each row's ``found`` by licence into ``licenses``, without those whose shingles all belong to another one found.

    Versions of a licence share most of their text, so they are found in each
    other's documents; only the right one has shingles there that the others lack.
    """

    def merged(name: Column) -> Column:
        own = F.filter("found", lambda f: f.license == name)
        shingles = F.array_distinct(F.flatten(F.transform(own, lambda f: f.shingles)))
        return F.struct(name.alias("license"), F.array_max(F.transform(own, lambda f: f.contained)).alias("contained"), shingles.alias("shingles"))

    def beaten(a: Column, b: Column) -> Column:
        fuller = (b.contained > a.contained) | ((b.contained == a.contained) & (b.license < a.license))
        more = F.size(b.shingles) > F.size(a.shingles)
        return (a.license != b.license) & (more | ((F.size(b.shingles) == F.size(a.shingles)) & fuller)) & (F.size(F.array_except(a.shingles, b.shingles)) == 0)

    names = F.array_distinct(F.transform("found", lambda f: f.license))
    by_name = found.withColumn("found", F.transform(names, merged))
    kept = F.filter("found", lambda a: ~F.exists("found", lambda b: beaten(a, b)))
    return by_name.withColumn("licenses", F.sort_array(F.transform(kept, lambda f: F.struct(f.license.alias("license"), f.contained.alias("contained"))))).drop("found")


def scan_licenses(docs: DataFrame, notices: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """The notices in each row of ``docs``: ``doc_id`` and ``licenses``, an array of ``license`` and ``contained``, by name.

    ``notices`` has ``license`` and ``text``, of any length; a licence may have
    several.  ``contained`` is the largest share of a notice's shingles that one
    window holds; notices below the threshold are left out.  Null, empty and
    other texts without notices have an empty array.
    """
    known = notices.select("license", words_of(F.col("text")).alias("words")).where(F.col("license").isNotNull() & (F.size("words") > 0)).distinct()
    groups = length_groups([r[0] for r in known.select(F.size("words")).distinct().collect()])
    widths = {longest: min(SHINGLE_WORDS, longest) for _, longest in groups}

    known = known.select("license", F.size("words").alias("n"), word_hashes(F.col("words")).alias("hashes"))
    length = F.coalesce(*[F.when(F.col("n").between(shortest, longest), longest) for shortest, longest in groups])
    by_width = [
        known.where(F.least("n", F.lit(SHINGLE_WORDS)) == w).select(length.alias("length"), "license", F.array_distinct(window_hashes(F.col("hashes"), w)).alias("wanted"))
        for w in sorted(set(widths.values()))
    ]
    templates = stored(reduce(DataFrame.union, by_width).coalesce(1), "known-licenses")
    fewest = {r.length: r.n for r in templates.groupBy("length").agg(F.min(F.size("wanted")).alias("n")).collect()}
    any_notice = {}
    for width in set(widths.values()):
        own = templates.where(F.col("length").isin([n for n in widths if widths[n] == width]))
        any_notice[width] = hash_filter(own.select(F.explode("wanted").alias("h")))
    templates = templates.select("length", "license", "wanted", F.xxhash64("length", "license", "wanted").alias("template"), _min_hashes(F.col("wanted")).alias("known_signature"))
    bands = templates.select("length", "template", F.posexplode("known_signature").alias("band", "hash"))
    templates = templates.drop("length")

    split = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    split = split.withColumn("hashes", word_hashes(F.col("words")))
    split = split.withColumns({f"shingles{w}": window_hashes(F.col("hashes"), w) for w in any_notice})
    # One pass per shingle width finds the few positions that the passes per group look at.
    split = split.withColumns(
        {f"found{w}": F.filter(starts(F.col("words"), w), lambda i: test(F.get(f"shingles{w}", i))) for w, test in any_notice.items()}
    )

    def windows(width: int) -> Column:
        """For each group with shingles of ``width`` words, the windows that may hold enough shingles of its notices.

        Windows have twice the group's longest length n and begin every n words.
        """
        found = F.col(f"found{width}")

        def of_group(group: Column) -> Column:
            # The first of enough shingles in a window has the last of them less than a window away.
            last = F.slice(found, group.enough, F.greatest(F.size(found), F.lit(1)))
            first = F.array_compact(F.zip_with(found, last, lambda i, j: F.when(j - i < 2 * group.n, i)))
            places = F.array_distinct(F.flatten(F.transform(first, lambda i: F.array(F.floor(i / group.n), F.greatest(F.floor(i / group.n) - 1, F.lit(0))))))
            shingles = lambda p: F.array_distinct(F.slice(f"shingles{width}", (p * group.n).cast("int") + 1, 2 * group.n - width + 1))
            return F.transform(places, lambda p: F.struct(group.n.alias("length"), shingles(p).alias("shingles")))

        enough = {n: max(1, math.ceil(contained * fewest[n] - 1e-9)) for n in widths if widths[n] == width}
        return F.flatten(F.transform(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(e).alias("enough")) for n, e in enough.items()]), of_group))

    scanned = split.select("doc_id", "row", F.explode_outer(reduce(F.concat, map(windows, any_notice))).alias("w"))
    scanned = scanned.select("doc_id", "row", "w.length", "w.shingles", _min_hashes(F.col("w.shingles")).alias("signature"))
    hashed = scanned.select("*", F.posexplode_outer("signature").alias("band", "hash"))
    retrieved = hashed.join(broadcast_if_small(bands), ["length", "band", "hash"], "left").join(broadcast_if_small(templates), "template", "left")
    # A window and a notice that collide in several bands are compared in the first.
    first = F.array_position(F.zip_with("signature", "known_signature", lambda a, b: a == b), True) == F.col("band") + 1
    common = F.array_intersect("shingles", "wanted")
    share = F.size(common) / F.size("wanted")
    verified = F.when(first & (share >= contained), F.struct("license", share.alias("contained"), common.alias("shingles")))
    # Band 0 stays, so that documents without notices do.
    found = retrieved.select("doc_id", "row", F.coalesce("band", F.lit(0)).alias("band"), verified.alias("found")).where("band = 0 or found is not null")
    return _told_apart(found.groupBy("row", "doc_id").agg(F.collect_list("found").alias("found"))).drop("row")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document of ``documents``."""
    found = scan_licenses(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), known_licenses(spark))
    return found.withColumn("n_licenses", F.size("licenses").cast("long"))
