"""Gap filling and estimates of tracker totals on the monthly panel.

All series are per place (or per place and care-home class); the class-level
model is a rolling mean computed on a per-date pre-aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.timeseries import (
    extrapolate_by_model,
    forward_fill_limited,
    interpolate_linear,
    rolling_mean_days,
)
from panelspark.plans.panel import merge_panel

VALUE = "tracker_total_employed"
# Forward fill limits by size of the last known value: (upper bound, days).
FORWARD_FILL_LIMITS = [(10, 250), (50, 125), (None, 65)]
ROLLING_DAYS = 95
# Tracker figures start in May 2021; earlier estimates are not made from it.
TRACKER_START = "2021-05-01"
MIN_TRACKER_POSTS = 1.0


def _limit(value, limits):
    expr = None
    for upper, days in limits:
        cond = value < upper if upper is not None else F.lit(True)
        expr = F.when(cond, days) if expr is None else expr.when(cond, days)
    return expr


def forward_fill_latest_known(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir).select("location_id", "snapshot_date", VALUE)
    out = forward_fill_limited(
        panel, ["location_id"], "snapshot_date", VALUE, _limit(F.col("_last_value"), FORWARD_FILL_LIMITS)
    )
    return out.withColumn("filled", F.col("filled").cast("int"))


def linear_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir).select("location_id", "snapshot_date", VALUE)
    return interpolate_linear(panel, ["location_id"], "snapshot_date", VALUE, "interpolated")


def class_rolling_average(panel: DataFrame) -> DataFrame:
    return rolling_mean_days(panel, ["care_home"], "snapshot_date", VALUE, ROLLING_DAYS, "rolling_average")


def rolling_day_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_rolling_average(merge_panel(spark, base_dir))


def with_class_model(panel: DataFrame) -> DataFrame:
    """Attach the class rolling average at each row's date as ``_model``.

    The model table has one row per class and date, so it is broadcast.
    """
    model = class_rolling_average(panel).select(
        F.col("care_home").alias("_mc"), F.col("snapshot_date").alias("_md"), F.col("rolling_average").alias("_model")
    )
    cond = F.col("care_home").eqNullSafe(F.col("_mc")) & (F.col("snapshot_date") == F.col("_md"))
    return panel.join(F.broadcast(model), cond, "left").drop("_mc", "_md")


def model_extrapolation(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = with_class_model(merge_panel(spark, base_dir))
    out = extrapolate_by_model(panel, ["location_id"], "snapshot_date", VALUE, "_model", "extrapolated")
    return out.select("location_id", "snapshot_date", VALUE, "extrapolated")


def impute_series(panel: DataFrame, partition, value: str = VALUE, out: str = "imputed") -> DataFrame:
    """Known value, else model extrapolation, else straight-line interpolation."""
    staged = extrapolate_by_model(panel, partition, "snapshot_date", value, "_model", "_extrap")
    staged = interpolate_linear(staged, partition, "snapshot_date", value, "_interp")
    return staged.withColumn(
        out, F.coalesce(F.col(value).cast("double"), F.col("_extrap"), F.col("_interp")).cast("float")
    ).drop("_extrap", "_interp")


def model_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = with_class_model(merge_panel(spark, base_dir))
    out = impute_series(panel, ["location_id", "care_home"])
    return out.select("location_id", "snapshot_date", "care_home", "imputed")


def rate_of_change_thresholds_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir).where(F.col("care_home") == "N").select("location_id", "snapshot_date", VALUE)
    w = Window.partitionBy("location_id").orderBy("snapshot_date")
    pairs = (
        panel.withColumn("_prev", F.lag(VALUE).over(w))
        .where(
            F.col("_prev").isNotNull()
            & F.col(VALUE).isNotNull()
            & (F.col("_prev") != F.col(VALUE))
            & ((F.col("_prev") > 10) | (F.col(VALUE) > 10))
        )
        .select(
            F.abs(F.col(VALUE) - F.col("_prev")).cast("double").alias("_abs"),
            F.try_divide(F.col(VALUE).cast("double"), F.col("_prev")).alias("_ratio"),
        )
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("_abs", 0.99, 10000).alias("abs_threshold"),
        F.percentile_approx("_ratio", 0.99, 10000).alias("ratio_threshold"),
    )


def tracker_posts(panel: DataFrame) -> DataFrame:
    """Community tracker totals as filled posts through one national ratio.

    The ratio is one scalar (sum of posts over sum of tracker totals where
    both are known), computed as a global aggregate and broadcast.  When no
    row has both figures the ratio is undefined and the job fails.
    """
    both = F.col("workplace_posts").isNotNull() & (F.col(VALUE) > 0)
    ratio = panel.agg(
        (F.sum(F.when(both, F.col("workplace_posts"))) / F.sum(F.when(both, F.col(VALUE)))).alias("_ratio")
    ).where(
        F.when(F.col("_ratio").isNull(), F.raise_error(F.lit("no rows with both workplace and tracker figures"))).otherwise(F.lit(True))
    )
    posts = F.when(
        F.col(VALUE).isNotNull() & (F.col("snapshot_date") >= F.lit(TRACKER_START).cast("date")),
        F.greatest(F.col(VALUE) * F.col("_ratio"), F.lit(MIN_TRACKER_POSTS)),
    )
    staged = panel.crossJoin(F.broadcast(ratio)).withColumn("tracker_posts", posts)
    return staged.withColumn("estimate", F.coalesce(F.col("workplace_posts"), F.col("tracker_posts"))).withColumn(
        "estimate_source",
        F.when(F.col("workplace_posts").isNotNull(), "workplace").when(F.col("tracker_posts").isNotNull(), "tracker"),
    ).drop("_ratio")


def tracker_estimate_to_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir).where(F.col("care_home") == "N")
    return tracker_posts(panel).select("location_id", "snapshot_date", "tracker_posts", "estimate", "estimate_source")


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level residuals of tracker-based posts against workplace posts."""
    panel = merge_panel(spark, base_dir).where(F.col("care_home") == "N")
    rows = tracker_posts(panel).where(F.col("workplace_posts").isNotNull() & F.col("tracker_posts").isNotNull())
    r = F.col("workplace_posts") - F.col("tracker_posts")
    return rows.select(
        "location_id",
        "snapshot_date",
        "workplace_posts",
        "tracker_posts",
        r.alias("residual"),
        F.abs(r).alias("abs_residual"),
        (F.abs(r) / F.col("tracker_posts")).alias("pct_residual"),
        (r / F.sqrt("workplace_posts")).alias("std_residual"),
    )


def summarise_residuals(rows: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))

    def share(cond):
        return F.try_divide(F.count(F.when(cond, 1)).cast("double"), n)

    return rows.agg(
        n.alias("rows"),
        F.avg("abs_residual").alias("avg_abs_residual"),
        F.avg("pct_residual").alias("avg_pct_residual"),
        F.max("residual").alias("max_residual"),
        F.min("residual").alias("min_residual"),
        share(F.col("abs_residual") <= 10).alias("share_abs_le_10"),
        share(F.col("pct_residual") <= 0.25).alias("share_pct_le_0_25"),
        share(F.abs("std_residual") <= 1).alias("share_std_le_1"),
        share((F.col("abs_residual") <= 10) | (F.col("pct_residual") <= 0.25)).alias("share_either"),
    )


def residual_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarise_residuals(residuals(spark, base_dir))


def distribution_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of workplace posts and tracker totals per care-home class."""
    panel = merge_panel(spark, base_dir)
    long = panel.select(
        "care_home",
        F.explode(
            F.array(
                F.struct(F.lit("workplace").alias("source"), F.col("workplace_posts").cast("double").alias("x")),
                F.struct(F.lit("tracker").alias("source"), F.col(VALUE).cast("double").alias("x")),
            )
        ).alias("_v"),
    ).select("care_home", "_v.source", "_v.x")
    long = long.where(F.col("x").isNotNull())
    # Spark's skewness and kurtosis are the population forms (m3 / m2^1.5 and
    # m4 / m2^2 - 3), computed with a numerically stable one-pass update.
    stats = long.groupBy("source", "care_home").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("_sd"),
        F.var_pop("x").alias("_m2"),
        F.skewness("x").alias("_skew"),
        F.kurtosis("x").alias("_kurt"),
    )
    return stats.select(
        "source",
        "care_home",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("_sd")).alias("stddev"),
        F.when(F.col("_m2") > 0, F.col("_skew")).alias("skewness"),
        F.when(F.col("_m2") > 0, F.col("_kurt")).alias("kurtosis"),
    )
