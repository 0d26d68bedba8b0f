"""Finding and removing documents that hold passages of evaluation texts.

Both sides are reduced to words.  A window is ten consecutive words of an
evaluation item; an item with fewer words is one window.  Each document's
windows are tested against a filter made of the items' windows, and those that
pass are compared word by word.  Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import broadcast_if_small
from panelspark.llm.word_windows import starts, window, window_filter, window_hashes, word_hashes, words_of
from panelspark.sources.tables import read_table

WINDOW_WORDS = 10
#: Words of a window that the filter looks at.
FILTER_WORDS = 3


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per distinct window: ``words``, and the sorted ids of the ``items`` that hold it."""
    width = F.least(F.size("words"), F.lit(window_words))
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = split.select("item_id", F.explode(F.transform(starts(F.col("words"), width), lambda i: window(F.col("words"), i, width))).alias("words"))
    return windows.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """What each document has in common with the evaluation items, one row per row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (sorted ids of the items whose windows occur) and
    ``hits`` (position and width of each occurrence, counted in words).
    Null and empty texts have no words and no hits.
    """
    known = item_windows(items, window_words)
    widths = [r[0] for r in known.select(F.size("words")).distinct().collect()]
    # Few positions begin with the first words of a known window, so only those few windows are built and compared.
    first = {width: min(width, FILTER_WORDS) for width in widths}
    known_starts = known.select(F.size("words").alias("width"), "words")
    tests = {w: window_filter(known_starts.where(F.col("width") == w).select(F.slice("words", 1, n).alias("words")), "words", n) for w, n in first.items()}

    split = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    split = split.withColumn("hashes", word_hashes(F.col("words")))
    split = split.withColumns({f"starts{n}": window_hashes(F.col("hashes"), n) for n in set(first.values())})

    def occurrences(width: int) -> Column:
        found = F.filter(starts(F.col("words"), width), lambda i: tests[width](F.get(f"starts{first[width]}", i)))
        return F.transform(found, lambda i: F.struct(i.alias("start"), window(F.col("words"), i, width).alias("words")))

    nothing = F.array().cast("array<struct<start:int,words:array<string>>>")
    found = split.select(
        "doc_id", "row", F.size("words").alias("n_words"), F.explode_outer(reduce(F.concat, map(occurrences, widths), nothing)).alias("w")
    )
    matched = found.select("doc_id", "row", "n_words", "w.start", "w.words").join(broadcast_if_small(known), "words", "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("start", F.size("words").alias("width")))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, h: F.struct(
            F.greatest(a.upto, h.start + h.width).alias("upto"),
            (a.n + F.greatest(F.lit(0), h.start + h.width - F.greatest(a.upto, h.start))).alias("n"),
        ),
        lambda a: a.n.cast("long"),
    )
    return (
        matched.groupBy("row", "doc_id", "n_words")
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"), "items", "hits")
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose ids belong to no document with a window of the items."""
    hit = contamination(docs, items, window_words).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(broadcast_if_small(hit), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document of ``documents`` is in ``benchmark``, and in which of its items."""
    found = contamination(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
