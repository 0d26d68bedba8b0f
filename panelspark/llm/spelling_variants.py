"""Grouping words with the variants of their spelling.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Comparing all words with each other is avoided by reducing the
alphabet: letters are hashed to a few symbols, so many words share one reduced
word, and near words have reduced forms that are equal or one edit apart.  All
one-edit neighbours of every distinct reduced word are joined with the reduced
words that exist, and the words behind each match are compared letter by letter.
"""

from __future__ import annotations

import string
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import broadcast_if_small, stored

#: The letters of words: those of ASCII and of Latin-1.
LETTERS = string.ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
WORD = "[A-Za-zÀ-ÿ]+"
SYMBOLS = "0123"
SHORTEST, RAREST = 5, 3


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of every text, repeated ones too: ``doc_id`` and ``word``, with A-Z in lower case. Null texts have none."""
    lower = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """Distinct words of at least ``shortest`` letters with at least ``rarest`` occurrences: ``word`` and ``n``."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)


def reduced(word: Column) -> Column:
    """``word`` with each letter hashed to one of a few symbols; other characters stay."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[zlib.crc32(letter.encode()) % len(SYMBOLS)] for letter in LETTERS))


def one_edit_neighbours(word: Column) -> Column:
    """All reduced words that at most one edit makes of ``word``, itself included, as an array without repeats."""
    symbols = F.array(*map(F.lit, SYMBOLS))
    length = F.length(word)

    def edited(at: Column) -> Column:
        """Edits at one place: a symbol put before it, and, but for the end, the letter there deleted or replaced."""
        left, right, after = F.substring(word, F.lit(1), at), F.substring(word, at + 1, length), F.substring(word, at + 2, length)
        inserted = F.transform(symbols, lambda s: F.concat(left, s, right))
        replaced = F.transform(symbols, lambda s: F.concat(left, s, after))
        return F.when(at < length, F.concat(inserted, replaced, F.array(F.concat(left, after)))).otherwise(inserted)

    return F.array_distinct(F.concat(F.array(word), F.flatten(F.transform(F.sequence(F.lit(0), length), edited))))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different near words, both ways round: ``word``, ``near``, and ``near_n``, how often the latter occurs."""
    keyed = words.where(F.col("word").isNotNull()).withColumn("key", reduced(F.col("word")))
    keys = keyed.select("key").distinct()
    linked = keys.select("key", F.explode(one_edit_neighbours(F.col("key"))).alias("other")).join(
        broadcast_if_small(keys.withColumnRenamed("key", "other")), "other"
    )
    others = keyed.select(F.col("key").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    candidates = keyed.select("key", "word").join(linked, "key").join(others, "other")
    return candidates.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following forms leads to, for each ``word`` that has a ``form``: each round doubles the step.

    Forms are at least twice as frequent as their word, so there are no circles
    and few rounds.
    """
    step = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(step.join(broadcast_if_small(further), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not step.where("moved").limit(1).count():
            return step.drop("moved")
        step = step.drop("moved")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual spelling of each of ``words`` (distinct ``word`` and ``n``, its number of occurrences).

    ``form`` is the most frequent near word, of equally frequent ones the first
    in code-point order, if it occurs at least ``times`` (two or more) as often
    as the word; otherwise null.  ``root`` is where following forms ends, the
    word itself if it has none.  ``n_near`` counts the near words and
    ``form_n`` is the form's ``n``.  A null word is left out.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= times * F.col("n")
    known = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
