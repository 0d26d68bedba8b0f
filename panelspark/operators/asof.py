"""As-of alignment of dates between two datasets.

The panel joins each source at the latest export on or before the panel
date, for the dataset as a whole.  Instead of a range join over all rows, we
align the two sets of *distinct* dates (bounded by the calendar: one entry
per export) and then equi-join the big tables on the aligned date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align_dates(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    out_col: str = "aligned_date",
) -> DataFrame:
    """For each distinct ``left_col`` value, the greatest ``right_col`` <= it.

    Returns ``(left_col, out_col)``, with ``out_col`` null when no right date
    is early enough.  Both inputs are reduced to distinct dates first, so the
    single ordered window runs over at most a few thousand rows regardless of
    the size of the tables.
    """
    lhs = left.select(F.col(left_col).alias("_d")).where("_d is not null").distinct().withColumn("_side", F.lit(1))
    rhs = right.select(F.col(right_col).alias("_d")).where("_d is not null").distinct().withColumn("_side", F.lit(0))
    # Right dates sort before equal left dates so that "on or before" holds.
    w = Window.orderBy("_d", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lhs.unionByName(rhs)
        .withColumn(out_col, F.max(F.when(F.col("_side") == 0, F.col("_d"))).over(w))
        .where(F.col("_side") == 1)
        .select(F.col("_d").alias(left_col), out_col)
    )
