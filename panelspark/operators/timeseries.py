"""Filling gaps in per-entity time series.

All operators here work on a long table with one row per entity and time
point.  They use windows partitioned by the entity, so a partition holds one
entity's history (bounded by the number of periods) and the work spreads
over all entities.  Time is measured in days for dates and as-is for
numeric periods such as years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, MapType


def _time_number(df: DataFrame, time_col: str) -> Column:
    """Time as a number: day count for dates, the value itself otherwise."""
    if isinstance(df.schema[time_col].dataType, DateType):
        return F.unix_date(F.col(time_col))
    return F.col(time_col).cast("double")


def _whole(partition: Sequence[str], time_col: str) -> Window:
    return Window.partitionBy(*partition).orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _neighbours(partition: Sequence[str], time_col: str) -> dict[str, Column]:
    """The nearest known values of ``_point`` before and after each row, as ``_p`` and ``_n``.

    Both are read in one order of the rows, so that they are sorted once.
    """
    w = Window.partitionBy(*partition).orderBy(time_col)
    return {
        "_p": F.last("_point", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "_n": F.expr("lead(_point, 1) ignore nulls").over(w),
    }


def interpolate_linear(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    out: str = "interpolated",
    keep_known: bool = False,
    extend: bool = False,
) -> DataFrame:
    """Straight-line values between an entity's known points.

    A row with a null value lying strictly between the nearest earlier known
    point (t0, v0) and the nearest later one (t1, v1) gets
    ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)``.  Rows before the first or
    after the last known point get null, or the nearest known value when
    ``extend`` is set.  Known rows get null, or their own value when
    ``keep_known`` is set.  A map from keys to doubles is
    interpolated key by key.
    """
    t = _time_number(df, time_col)
    maps = isinstance(df.schema[value_col].dataType, MapType)
    known = F.col(value_col) if maps else F.col(value_col).cast("double")
    point = F.when(F.col(value_col).isNotNull(), F.struct(t.alias("t"), known.alias("v")))
    staged = df.withColumns({"_t": t, "_point": point}).withColumns(_neighbours(partition, time_col))

    def between(start: Column, end: Column) -> Column:
        return start + (end - start) * (F.col("_t") - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))

    if maps:
        line = F.transform_values("_p.v", lambda key, start: between(start, F.try_element_at("_n.v", key)))
    else:
        line = between(F.col("_p.v"), F.col("_n.v"))
    filled = F.when(F.col(value_col).isNull() & F.col("_p").isNotNull() & F.col("_n").isNotNull(), line)
    if extend:
        nearest = F.coalesce(filled, F.col("_p.v"), F.col("_n.v"))
        filled = F.when(F.col(value_col).isNull(), nearest)
    if keep_known:
        filled = F.when(F.col(value_col).isNotNull(), known).otherwise(filled)
    return staged.withColumn(out, filled).drop("_p", "_n", "_t", "_point")


def forward_fill_limited(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    limit_days: Column,
    out: str = "filled",
) -> DataFrame:
    """Carry the last known value forward for a value-dependent number of days.

    ``limit_days`` is an expression of the column ``_last_value`` (the last
    known value).  Rows up to the last known point keep their own value.
    """
    known = F.when(F.col(value_col).isNotNull(), F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")))
    w = _whole(partition, time_col)
    staged = df.withColumn("_last", F.max(known).over(w)).withColumn("_last_value", F.col("_last.v"))
    after = F.col(time_col) > F.col("_last.t")
    within = F.datediff(F.col(time_col), F.col("_last.t")) <= limit_days
    filled = F.when(after, F.when(within, F.col("_last_value"))).otherwise(F.col(value_col))
    return staged.withColumn(out, filled).drop("_last", "_last_value")


def extrapolate_by_model(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    model_col: str,
    out: str = "extrapolated",
) -> DataFrame:
    """Extend a series beyond its known points in proportion to a model.

    After the last known point (tl, vl): ``vl * m(t) / m(tl)``; before the
    first (tf, vf): ``vf * m(t) / m(tf)``, where ``m(tx)`` is the model value
    on the row at ``tx``.  Rows between the first and last point get null, as
    do rows whose ratio has a null or zero model value.
    """
    known = F.when(
        F.col(value_col).isNotNull(),
        F.struct(
            F.col(time_col).alias("t"),
            F.col(value_col).cast("double").alias("v"),
            F.col(model_col).cast("double").alias("m"),
        ),
    )
    w = _whole(partition, time_col)
    staged = df.withColumn("_first", F.min(known).over(w)).withColumn("_lastp", F.max(known).over(w))
    m = F.col(model_col).cast("double")

    def ratio(anchor: str) -> Column:
        base = F.col(f"{anchor}.m")
        return F.when((base != 0) & (m != 0), F.col(f"{anchor}.v") * m / base)

    value = F.when(F.col(time_col) > F.col("_lastp.t"), ratio("_lastp")).when(
        F.col(time_col) < F.col("_first.t"), ratio("_first")
    )
    return staged.withColumn(out, value).drop("_first", "_lastp")


def follow_trend(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    trend_col: str,
    out: str = "filled",
    longest_gap: int | None = None,
) -> DataFrame:
    """Complete a series along a trend, so that it still meets every known value.

    After a known point (t0, v0) the series goes on as ``v0 * m(t) / m(t0)``,
    with ``m`` the trend on the row of that date.  What this misses the next
    known point by is spread evenly over the time between the two.  Before the
    first known point the trend is followed back from it.  A missing or zero
    trend gives null.  Gaps of more than ``longest_gap`` days stay empty, if it
    is given; known values always stay.
    """
    t, m = _time_number(df, time_col), F.col(trend_col).cast("double")
    point = F.when(F.col(value_col).isNotNull(), F.struct(t.alias("t"), F.col(value_col).cast("double").alias("v"), m.alias("m")))
    staged = df.withColumns({"_t": t, "_point": point}).withColumns(_neighbours(partition, time_col))

    def along(start: str, to: Column) -> Column:
        return F.when((to != 0) & (F.col(f"{start}.m") != 0), F.col(f"{start}.v") * to / F.col(f"{start}.m"))

    passed = (F.col("_t") - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))
    between = along("_p", m) + (F.col("_n.v") - along("_p", F.col("_n.m"))) * passed
    if longest_gap is not None:
        between = F.when(F.col("_n.t") - F.col("_p.t") <= longest_gap, between)
    filled = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col).cast("double"))
        .when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), between)
        .otherwise(F.coalesce(along("_p", m), along("_n", m)))
    )
    return staged.withColumn(out, filled).drop("_t", "_p", "_n", "_point")


def rolling_mean_days(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value_col: str,
    days: int,
    out: str = "rolling_average",
) -> DataFrame:
    """Mean of all values of a group dated in ``(t - days, t]``, per group and date.

    Rows are first reduced to a sum and count per group and date (a partial
    aggregate), so the range window runs over one row per date instead of
    one row per entity: the groups are few and large, and this keeps each
    window partition as small as the calendar.
    """
    daily = df.groupBy(*group_cols, time_col).agg(
        F.sum(F.col(value_col).cast("double")).alias("_s"), F.count(value_col).alias("_c")
    )
    w = (
        Window.partitionBy(*group_cols)
        .orderBy(F.unix_date(F.col(time_col)))
        .rangeBetween(-(days - 1), 0)
    )
    total = F.sum("_s").over(w)
    count = F.sum("_c").over(w)
    return daily.select(*group_cols, time_col, F.when(count > 0, total / count).alias(out))


def null_unchanged(
    df: DataFrame,
    partition: Sequence[str],
    time_col: str,
    value_col: str,
    out: str,
) -> DataFrame:
    """Keep a value only when it differs from the immediately previous row's."""
    w = Window.partitionBy(*partition).orderBy(time_col)
    prev = F.lag(value_col).over(w)
    keep = prev.isNull() | (prev != F.col(value_col))
    return df.withColumn(out, F.when(keep, F.col(value_col)))
