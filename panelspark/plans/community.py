"""Posts of community places: one series from two sources, completed along the national trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.timeseries import follow_trend, null_unchanged
from panelspark.plans.panel import merged_panel_full
from panelspark.plans.registry import primary_service
from panelspark.session import cut_lineage, spread
from panelspark.sources.annual import clean_annual_returns, read_annual_returns

#: Least posts per employed person for a pair of figures to count for the national ratio.
LEAST_RATIO = 0.75
#: A return replaces workplace figures that are this many months older and differ by more than both limits.
OLDER_MONTHS, APART_POSTS, APART_SHARE = 24, 100, 0.5


def people_in_returns(spark: SparkSession, base_dir: str, panel: DataFrame) -> DataFrame:
    """``panel`` with ``people``: those that the place's latest annual return up to the row's date says it employs."""
    returns = clean_annual_returns(read_annual_returns(spark, base_dir)).where("care_home = 'N'")
    yearly = returns.groupBy("location_id", F.col("submission_date").alias("snapshot_date")).agg(F.max(F.struct(F.lit(1), "people_directly_employed")).alias("_return"))
    # Returns and panel rows of a place in one order: each row takes the return before it.
    both = spread(panel.withColumn("_row", F.lit(True)).unionByName(yearly, allowMissingColumns=True), "location_id")
    until = Window.partitionBy("location_id").orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("_return", ignorenulls=True).over(until)
    return both.withColumn("people", latest["people_directly_employed"]).where("_row").drop("_return", "_row")


def combine_workplaces_and_returns(panel: DataFrame) -> DataFrame:
    """``posts`` of each row of ``panel`` (``location_id``, ``snapshot_date``, ``workplace_posts``, ``people``).

    Both series first lose figures that only repeat the one before.  Employed
    people become posts by one national ratio.  A place keeps its workplace
    figures, unless its returns go on for more than two years after them and
    say something quite different, or unless it has no other figures.
    """
    place = ["location_id"]
    staged = null_unchanged(null_unchanged(panel, place, "snapshot_date", "workplace_posts", "known_posts"), place, "snapshot_date", "people", "people")
    posts, people = F.col("known_posts"), F.col("people")
    fair = (posts > 0) & (people > 0) & (posts / people >= LEAST_RATIO)
    ratio = staged.where(fair).agg((F.sum("known_posts") / F.sum("people")).alias("_ratio"))
    staged = staged.crossJoin(F.broadcast(ratio)).withColumn("return_posts", people * F.col("_ratio"))

    whole = Window.partitionBy("location_id")
    until = whole.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def last_date(column: str):
        return F.max(F.when(F.col(column).isNotNull(), F.col("snapshot_date"))).over(whole)

    staged = staged.withColumns(
        {"_carried": F.last("known_posts", ignorenulls=True).over(until), "_last": last_date("known_posts"), "_last_return": last_date("return_posts")}
    )
    apart = F.abs(F.col("return_posts") - F.col("_carried"))
    outdated = F.add_months("_last", OLDER_MONTHS) < F.col("_last_return")
    replaced = outdated & (apart > APART_POSTS) & (apart > APART_SHARE * (F.col("return_posts") + F.col("_carried")) / 2)
    staged = staged.withColumn("posts", F.when(F.coalesce(replaced, F.lit(False)), F.col("return_posts")).otherwise(posts))
    nothing = F.count("posts").over(whole) == 0
    return staged.withColumn("posts", F.when(nothing, F.col("return_posts")).otherwise(F.col("posts"))).drop("_ratio", "_carried", "_last", "_last_return", "people")


def community_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    def classify(states: DataFrame) -> DataFrame:
        names = states.where("care_home = 'N'").withColumn("_names", F.transform("services", lambda s: s["name"]))
        return names.withColumn("service", primary_service("_names")).drop("_names", "services")

    panel = merged_panel_full(spark, base_dir, ["services"], classify)
    # The national ratio and the series both read these rows: written once, the panel isn't merged again for each.
    staged = cut_lineage(panel.select("location_id", "snapshot_date", "care_home", "service", "workplace_posts"))
    return combine_workplaces_and_returns(people_in_returns(spark, base_dir, staged))


def workplace_and_return_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return community_panel(spark, base_dir).select("location_id", "snapshot_date", "known_posts", "return_posts", "posts")


def community_posts_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every community place's posts in every month that its own figures and its service's trend can give."""
    from panelspark.plans.estimates import rate_of_change_trendline_query

    trend = rate_of_change_trendline_query(spark, base_dir).select(F.col("primary_service_type").alias("service"), "snapshot_date", F.col("trendline").alias("trend"))
    staged = community_panel(spark, base_dir).join(F.broadcast(trend), ["service", "snapshot_date"], "left")
    completed = follow_trend(staged, ["location_id"], "snapshot_date", "posts", "trend", "imputed")
    return completed.select("location_id", "snapshot_date", "service", "posts", "trend", "imputed")
