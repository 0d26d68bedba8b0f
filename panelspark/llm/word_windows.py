"""Finding windows of words that also occur in a small set of known texts.

The known windows' hashes set bits in a small filter that travels in the plan
as a constant.  A scan of all texts keeps the few positions whose bits are
set; what stands there is then compared exactly, in a join on the words.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Known windows up to which the filter is used: 32 bits for each make 4 MB.
FILTER_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text after lower-casing A-Z; none for null."""
    # lower() is much the faster, and the same unless there are other capitals.
    other_capitals = text.rlike(r"[^\x00-\x7F&&[\p{Lu}\p{Lt}]]")
    lower = F.when(other_capitals, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def starts(items: Column, width: Column | int) -> Column:
    """Positions, from 0, at which a window of ``width`` items begins."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def window(words: Column, start: Column, width: Column | int) -> Column:
    """The words of one window. This copies the whole array first, so it's for the few windows that are needed."""
    return F.slice(words, start + 1, width)


def window_hashes(hashes: Column, width: int) -> Column:
    """The hash of each window, by its start, from the hashes of the words."""
    return F.transform(starts(hashes, width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))


def window_filter(windows: DataFrame, words_col: str, width: int):
    """A test of window hashes that the given windows of ``width`` words pass, and few others."""
    return hash_filter(windows.select(F.get(window_hashes(word_hashes(F.col(words_col)), width), F.lit(0)).alias("h")))


def hash_filter(hashes: DataFrame):
    """A test that the window hashes in column ``h`` pass, and few others.

    Beyond ``FILTER_WINDOWS`` windows everything passes, and the exact
    comparison has all the work.
    """
    hashed = hashes.distinct()
    count = hashed.limit(FILTER_WINDOWS + 1).count()
    if count > FILTER_WINDOWS:
        return lambda hashed: F.lit(True)
    longs = max(1024, 1 << math.ceil(math.log2(max(2, count) / 2)))

    def places(hashed: Column) -> list[tuple[Column, Column]]:
        """Two places for a hash: the number of a long and of a bit in it."""
        part = [F.shiftright(hashed, by) for by in (0, 32)]
        return [(p.bitwiseAND(F.lit(longs - 1)).cast("int"), F.shiftright(p, 24).bitwiseAND(F.lit(63)).cast("int")) for p in part]

    both = F.array(*[F.struct(i.alias("i"), b.alias("b")) for i, b in places(F.col("h"))])
    set_bits = hashed.select(F.explode(both).alias("p")).groupBy("p.i").agg(F.bit_or(F.expr("shiftleft(1L, p.b)")).alias("bits"))
    bits = {row.i: row.bits for row in set_bits.collect()}
    constant = F.from_json(F.lit(str([bits.get(i, 0) for i in range(longs)])), "array<bigint>")

    def passes(hashed: Column) -> Column:
        first, second = (F.getbit(F.get(constant, i), b) == 1 for i, b in places(hashed))
        return first & second

    return passes
