"""Joins that keep rows with null keys out of the shuffle.

An equi-join never matches a null key, yet every null-key row is hashed to
the same shuffle partition.  When a source holds many such rows (accounts
without a register id, places without a brand) that one task carries them
all.  These helpers route null-key rows around the join and add them back,
so the join shuffles only rows that can match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def left_join_present_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left.join(right, keys, 'left')`` with null-key rows kept out of the shuffle."""
    keys = list(keys)
    present = _all_present(keys)
    matched = left.where(present).join(right.where(present), keys, "left")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name not in keys]
    missing = left.where(~F.coalesce(present, F.lit(False))).select(*left.columns, *extra)
    return matched.unionByName(missing)


def anti_join_present_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left_anti`` where rows with a null key are always kept (never shuffled)."""
    keys = list(keys)
    present = _all_present(keys)
    kept = left.where(present).join(right.where(present), keys, "left_anti")
    return kept.unionByName(left.where(~F.coalesce(present, F.lit(False))))
