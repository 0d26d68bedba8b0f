"""Turning change deltas into full snapshots.

A delta table holds, per import date, only the entities that changed.  The
full snapshot at date ``d`` holds every entity seen at or before ``d`` in
the state of its latest delta.  Rather than replaying the deltas month by
month (a plan that grows with every month), each delta row is expanded to
the range of snapshot dates for which it is the entity's latest state:
``[its import date, the entity's next import date)``.  The snapshot dates
are indexed once (one row per distinct import date), so the expansion is an
``explode(sequence(...))`` followed by an equi-join on the date index.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.asof import align_dates


def index_dates(dates: DataFrame, date_col: str, idx_col: str = "_idx") -> DataFrame:
    """Number the distinct dates 1..n in ascending order.

    The input is the set of distinct import dates (one per monthly delta), so
    the single ordered window is bounded by the length of the history.
    """
    return (
        dates.select(date_col)
        .where(F.col(date_col).isNotNull())
        .distinct()
        .withColumn(idx_col, F.row_number().over(Window.orderBy(date_col)))
    )


def deltas_to_snapshots(
    deltas: DataFrame,
    key: str,
    delta_date: str,
    snapshot_col: str = "snapshot_date",
    snapshot_dates: DataFrame | None = None,
    delta_dates: DataFrame | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Full snapshots from deltas holding at most one row per (key, date).

    ``snapshot_dates`` is a one-column frame of dates, by default the
    distinct ``delta_date`` values.  Pass a cheap source for it (such as the
    raw date column of the delta files) so that the dates do not re-run the
    de-duplication that produced ``deltas``; ``delta_dates`` likewise
    supplies the delta dates (column named ``delta_date``).  The output keeps
    every delta column and adds ``snapshot_col``.

    ``prepare`` gets the states before they are repeated for every snapshot
    date, see ``delta_states``: filters and fills cost far less there, and what
    it drops is never repeated.
    """
    if snapshot_dates is None:
        snapshot_dates = deltas.select(delta_date)
    idx = index_dates(snapshot_dates.select(F.col(snapshot_dates.columns[0]).alias("_sd")), "_sd")
    states = delta_states(deltas, key, delta_date, snapshot_dates, delta_dates)
    if prepare is not None:
        states = prepare(states)
    return (
        states.withColumn("_idx", F.explode(F.sequence("_start", "_end")))
        .join(F.broadcast(idx), "_idx")
        .withColumnRenamed("_sd", snapshot_col)
        .drop("_idx", "_start", "_end", "months", "until")
    )


def delta_states(
    deltas: DataFrame, key: str, delta_date: str, snapshot_dates: DataFrame | None = None, delta_dates: DataFrame | None = None
) -> DataFrame:
    """The deltas that are an entity's latest state at any snapshot date.

    ``months`` is the number of these dates and ``until`` the last of them.
    """
    if snapshot_dates is None:
        snapshot_dates = deltas.select(delta_date)
    if delta_dates is None:
        delta_dates = deltas.select(delta_date)
    idx = index_dates(snapshot_dates.select(F.col(snapshot_dates.columns[0]).alias("_sd")), "_sd")
    last_idx = idx.agg(F.max("_idx").alias("_last"))
    # Index of each delta date: the latest snapshot date on or before it.
    start = align_dates(delta_dates, delta_date, idx, "_sd", "_start_date").join(
        idx.withColumnRenamed("_sd", "_start_date").withColumnRenamed("_idx", "_start"),
        "_start_date",
    )
    w = Window.partitionBy(key).orderBy(delta_date)
    ranged = (
        deltas.join(F.broadcast(start.select(delta_date, "_start")), delta_date)
        .crossJoin(F.broadcast(last_idx))
        .withColumn("_next", F.lead("_start").over(w))
        .withColumn("_end", F.coalesce(F.col("_next") - 1, F.col("_last")))
        .where(F.col("_end") >= F.col("_start"))
        .drop("_next", "_last")
    )
    last_dates = idx.select(F.col("_idx").alias("_end"), F.col("_sd").alias("until"))
    return ranged.join(F.broadcast(last_dates), "_end").withColumn("months", F.col("_end") - F.col("_start") + 1)
