"""How far estimates of filled posts are from the posts that workplaces report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.estimates import ESTIMATE_PRIORITY, estimate_frame
from panelspark.plans.panel import merge_panel

FINAL = "estimate_filled_posts"
#: Candidates that are compared: all but the known posts themselves.
COMPARED = [(column, label) for column, label in ESTIMATE_PRIORITY if column != "workplace_posts_cleaned"]
WITHIN_POSTS, WITHIN_SHARE, WITHIN_STANDARD = 10, 0.25, 1.0


def residuals(known: DataFrame, estimates: DataFrame) -> DataFrame:
    """One row for each estimate of a place and month whose posts are known.

    ``known`` has ``known_posts`` and ``care_home``; ``estimates`` a column for
    each candidate and the final estimate.  Missing estimates give no row.
    """
    candidates = [F.struct(F.lit(label).alias("source"), F.col(column).cast("double").alias("value")) for column, label in [*COMPARED, (FINAL, FINAL)]]
    listed = F.explode(F.filter(F.array(*candidates), lambda c: c.value.isNotNull())).alias("_e")
    key = ["location_id", "snapshot_date"]
    rows = known.join(estimates, key).select(*key, "primary_service_type", "care_home", "known_posts", listed)
    rows = rows.select(*key, F.col("_e.source").alias("estimate_source"), "primary_service_type", "care_home", "known_posts", F.col("_e.value").alias("estimate"))
    residual = F.col("known_posts") - F.col("estimate")
    return rows.withColumns(
        {
            "residual": residual,
            "abs_residual": F.abs(residual),
            "pct_residual": F.try_divide(F.abs(residual), F.col("estimate")),
            "std_residual": residual / F.sqrt("known_posts"),
        }
    )


def summarise(rows: DataFrame) -> DataFrame:
    """Shape of each source's estimates per service class, and how many of them are close to the known posts."""

    def share(condition) -> F.Column:
        return F.avg(F.coalesce(condition, F.lit(False)).cast("double"))

    return rows.groupBy("estimate_source", "primary_service_type").agg(
        F.count("*").alias("rows"),
        F.avg("estimate").alias("mean"),
        F.stddev("estimate").alias("standard_deviation"),
        F.skewness("estimate").alias("skewness"),
        F.kurtosis("estimate").alias("kurtosis"),
        share(F.col("abs_residual") <= WITHIN_POSTS).alias("within_10_posts"),
        share(F.col("pct_residual") <= WITHIN_SHARE).alias("within_25_percent"),
        share(F.abs("std_residual") <= WITHIN_STANDARD).alias("within_1_standardised"),
    )


def known_posts_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = merge_panel(spark, base_dir).where("workplace_posts is not null")
    known = panel.select("location_id", "snapshot_date", "care_home", F.col("workplace_posts").alias("known_posts"))
    return residuals(known, estimate_frame(spark, base_dir).drop("care_home"))


def known_posts_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return known_posts_residuals(spark, base_dir).drop("primary_service_type")


def write_known_posts_diagnostics(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the residuals of every row, and their summary per source and service class."""
    known_posts_residuals(spark, base_dir).write.mode("overwrite").parquet(f"{out_path}/residuals")
    summarise(spark.read.parquet(f"{out_path}/residuals")).write.mode("overwrite").parquet(f"{out_path}/summary")
