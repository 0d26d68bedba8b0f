"""Features, training and prediction of the filled-posts models (MLlib)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.split import group_split
from panelspark.plans.panel import merge_panel


def group_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = merge_panel(spark, base_dir).where(F.col("workplace_posts").isNotNull()).select("location_id", "snapshot_date")
    return group_split(rows, "location_id", 0.8, seed=42)
