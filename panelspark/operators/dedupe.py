"""Keeping one row per key.

``latest_by`` is a grouped ``max_by`` rather than a ``row_number`` window: the
aggregate is computed partially on the map side, so a key repeated millions
of times (a hot key) is collapsed before the shuffle instead of being sorted
inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import anti_join_present_keys


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Null ordering values rank below every non-null value.  Exact ties keep
    an arbitrary one of the tied rows.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranking = F.struct(
        *[item for i, o in enumerate(order_cols) for item in (o.isNotNull().alias(f"n{i}"), o.alias(f"v{i}"))]
    )
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, ranking).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def drop_claimed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row whose non-null key occurs more than once.

    Rows with a null in any key column are always kept and bypass the join.
    The count per key is a partial aggregate followed by an anti join on the
    key, so no group is ever materialised as a list.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    claimed = (
        df.where(not_null)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .select(*keys)
    )
    return anti_join_present_keys(df, claimed, keys)
