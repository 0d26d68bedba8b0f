"""Nulling implausible measurements.

Two families: per-entity rules (a value repeated for too long, a value far
from the entity's own median) and population thresholds (a high quantile of
deviations).  Population quantiles are computed exactly from a histogram of
distinct values - a partial aggregate - instead of sorting every value into
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import cut_lineage

def exact_quantile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: float,
    out: str = "quantile",
) -> DataFrame:
    """Exact quantile with linear interpolation between order statistics.

    For ``n`` values sorted ascending (0-based), position ``p = q * (n - 1)``;
    the result is ``x[floor(p)] + (p - floor(p)) * (x[ceil(p)] - x[floor(p)])``.

    Values are first counted per distinct value (map-side combined), then the
    cumulative counts locate the two order statistics.  The window runs over
    distinct values per group, which is small for bounded or discrete
    measures such as staff counts and their deviations from a median.
    """
    group_cols = list(group_cols)
    hist = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("_x"))
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    w_cum = Window.partitionBy(*group_cols).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group_cols)
    ranked = (
        hist.withColumn("_hi", F.sum("_k").over(w_cum))  # rank of the last copy (1-based)
        .withColumn("_n", F.sum("_k").over(w_all))
        .withColumn("_lo", F.col("_hi") - F.col("_k"))  # copies strictly below
        .withColumn("_p", F.lit(q) * (F.col("_n") - 1))
        .withColumn("_f", F.floor("_p"))
        .withColumn("_c", F.ceil("_p"))
    )
    # Order statistic j (0-based) lies in this bucket when _lo <= j < _hi.
    lower = F.min(F.when((F.col("_lo") <= F.col("_f")) & (F.col("_f") < F.col("_hi")), F.col("_x")))
    upper = F.min(F.when((F.col("_lo") <= F.col("_c")) & (F.col("_c") < F.col("_hi")), F.col("_x")))
    return ranked.groupBy(*group_cols).agg(
        lower.cast("double").alias("_xf"),
        upper.cast("double").alias("_xc"),
        F.first("_p").alias("_p"),
        F.first("_f").alias("_f"),
    ).select(
        *group_cols,
        (F.col("_xf") + (F.col("_p") - F.col("_f")) * (F.col("_xc") - F.col("_xf"))).alias(out),
    )


def null_long_repetitions(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    limit_days: Column,
    days_out: str = "days_repeated",
    out: str = "cleaned",
) -> DataFrame:
    """Null values an entity keeps repeating for longer than a limit.

    The series is forward-filled; a run is a maximal stretch of consecutive
    rows with the same filled value (leading nulls form their own run).
    ``days_out`` counts days since the run's first row.  ``limit_days`` is an
    expression of the row's own value.  Null values stay null.
    """
    w = Window.partitionBy(*partition).orderBy(time_col)
    filled = F.last(value_col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = df.withColumn("_ff", filled)
    change = F.when(F.lag("_ff").over(w).eqNullSafe(F.col("_ff")) & F.lag(F.lit(1)).over(w).isNotNull(), 0).otherwise(1)
    # Rows without a time come first; a run that has any starts at its first known time.
    starts = F.when((change == 1) | F.lag(time_col).over(w).isNull(), F.col(time_col))
    staged = staged.withColumn("_start", starts).withColumn(
        "_start", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    staged = staged.withColumn(days_out, F.datediff(F.col(time_col), F.col("_start")))
    cleaned = F.when(F.col(days_out) <= limit_days, F.col(value_col))
    return staged.withColumn(out, cleaned).drop("_ff", "_start")


def null_far_from_median(
    df: DataFrame,
    entity_cols: Sequence[str],
    group_cols: Sequence[str],
    value_col: str,
    q: float = 0.999,
    median_out: str = "location_median",
    out: str = "cleaned",
) -> DataFrame:
    """Null values whose distance from the entity median exceeds a quantile.

    The median is per entity (one entity's history is small).  The threshold
    is the exact ``q`` quantile of the absolute deviations over all rows of
    the same ``group_cols``.
    """
    median = F.median(value_col).over(Window.partitionBy(*entity_cols, *group_cols))
    # Both the threshold and the result read the deviations: written once, what led to them isn't repeated.
    staged = cut_lineage(df.withColumn(median_out, median).withColumn("_dev", F.abs(F.col(value_col) - F.col(median_out))))
    # One threshold per group.  Groups are few and large: a shuffle by group would leave all rows to a few tasks.
    # They are written too, so that the result can be read several times.
    thresholds = F.broadcast(cut_lineage(exact_quantile(staged, group_cols, "_dev", q, out="_thr")))
    return (
        staged.join(thresholds, list(group_cols), "left")
        .withColumn(out, F.when(F.col("_dev") <= F.col("_thr"), F.col(value_col)))
        .drop("_dev", "_thr")
    )
