"""Places whose one workplace account reports for a whole multi-site provider.

Such an account's posts belong to several places, so they must not shape the
estimate of the place that it is registered at.  The history says since when a
place has been reported like this, and whether it still is, so that the account
holders can be contacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.operators.joins import left_join_present_keys
from panelspark.plans.panel import merged_panel_full
from panelspark.session import cut_lineage, shuffled
from panelspark.sources.annual import clean_annual_returns, read_annual_returns
from panelspark.sources.sinks import latest_run, write_run
from panelspark.sources.tables import read_table

# Fewest posts that can be a whole provider's, and how many times a place's own
# or all its provider's beds, or people in annual returns, they must reach.
CARE_HOME_POSTS, OWN_BEDS_TIMES, ALL_BEDS_TIMES = 25, 4, 3
COMMUNITY_POSTS, OWN_RETURN_TIMES, ALL_RETURNS_TIMES = 50, 2.5, 1.5

HISTORY_COLUMNS = [
    "location_id", "provider_id", "care_home", "locations", "number_of_beds", "return_mean", "posts", "status",
    "first_flagged", "last_flagged", "fixed_date",
]


def stated_posts(spark: SparkSession, base_dir: str, panel: DataFrame) -> DataFrame:
    """``panel`` with ``posts``: the account's separate head count, where it has one, else its workplace posts."""
    totals = read_table(spark, base_dir, "account_totals").select(
        "establishment_id", parse_compact_date("import_date").alias("workplace_date"), F.col("posts").cast("double").alias("_stated")
    )
    joined = left_join_present_keys(panel, totals, ["establishment_id", "workplace_date"])
    return joined.withColumn("posts", F.coalesce("_stated", "workplace_posts")).drop("_stated")


def only_accounts(panel: DataFrame) -> DataFrame:
    """The rows of ``panel`` (with ``return_mean``) whose account is the only one of a provider with several places.

    They get the provider's figures for that month.  There are few of them,
    and no other row can stand for a whole provider.
    """
    provider = F.struct("provider_id", "snapshot_date").alias("_key")
    totals = panel.groupBy(provider).agg(
        F.count("*").alias("locations"),
        F.count("establishment_id").alias("_with_account"),
        F.sum("number_of_beds").alias("_beds"),
        F.count("return_mean").alias("_returns"),
        F.sum("return_mean").alias("_return_sum"),
    )
    totals = totals.where("locations > 1 and _with_account = 1").drop("_with_account")
    return panel.where("establishment_id is not null").withColumn("_key", provider).join(shuffled(totals), "_key").drop("_key")


def whole_provider_rows(accounts: DataFrame) -> DataFrame:
    """The rows of ``only_accounts`` (with ``posts``) whose account reports for its whole provider.

    Its posts are too many for the place's beds, or outside care homes for the
    people of its annual returns.  Unknown and zero bed counts say nothing.
    """
    posts = F.col("posts")

    def reaches(times: float, figure: str):
        return F.coalesce((F.col(figure) > 0) & (posts >= times * F.col(figure)), F.lit(False))

    care_home = (posts >= CARE_HOME_POSTS) & (reaches(OWN_BEDS_TIMES, "number_of_beds") | reaches(ALL_BEDS_TIMES, "_beds"))
    many_returns = (F.col("_returns") > 1) & reaches(ALL_RETURNS_TIMES, "_return_sum")
    community = (posts >= COMMUNITY_POSTS) & F.col("return_mean").isNotNull() & (reaches(OWN_RETURN_TIMES, "return_mean") | many_returns)
    flagged = F.when(F.col("care_home") == "Y", care_home).when(F.col("care_home") == "N", community)
    return accounts.where(flagged).drop("_beds", "_returns", "_return_sum")


def mark_whole_providers(panel: DataFrame, hits: DataFrame) -> DataFrame:
    """``panel`` with ``whole_provider``, whether a row is in ``hits``, and then its provider's number of ``locations``.

    The months of a place join together, so that the panel can stay dealt by place.
    """
    months = hits.groupBy("location_id", "snapshot_date").agg(F.max("locations").alias("locations"))
    places = months.groupBy("location_id").agg(F.map_from_entries(F.collect_list(F.struct("snapshot_date", "locations"))).alias("_months"))
    marked = panel.join(places.hint("shuffle_hash"), "location_id", "left").withColumn("locations", F.try_element_at("_months", F.col("snapshot_date")))
    return marked.withColumn("whole_provider", F.col("locations").isNotNull()).drop("_months")


def flag_whole_provider_accounts(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """``panel`` (with ``posts``) and whether a row's account reports for its whole provider, in ``whole_provider``."""
    staged = panel.join(returns, "location_id", "left")
    return mark_whole_providers(staged, whole_provider_rows(only_accounts(staged)))


def return_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean staff reported in annual returns per place (all years)."""
    return clean_annual_returns(read_annual_returns(spark, base_dir)).groupBy("location_id").agg(F.avg("people_directly_employed").alias("return_mean"))


def dated_history(flagged: DataFrame) -> DataFrame:
    """One row per place that was ever flagged, with its figures when it was first."""
    return history_of(flagged.where("whole_provider"), flagged)


def history_of(hits: DataFrame, panel: DataFrame) -> DataFrame:
    """``dated_history`` of the flagged rows ``hits`` among the months of ``panel``."""
    dates = panel.select("snapshot_date").distinct()
    following = dates.select(F.col("snapshot_date").alias("last_flagged"), F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("fixed_date"))
    first = latest_by(
        hits.withColumn("first_flagged", F.col("snapshot_date")),
        ["location_id"],
        [-F.unix_date("snapshot_date")],
        columns=["provider_id", "care_home", "locations", "number_of_beds", "return_mean", "posts", "first_flagged"],
    )
    last = hits.groupBy("location_id").agg(F.max("snapshot_date").alias("last_flagged"))
    status = F.when(F.col("fixed_date").isNull(), "problem").otherwise("fixed")
    return first.join(last, "location_id").join(F.broadcast(following), "last_flagged").withColumn("status", status).select(HISTORY_COLUMNS)


def grouped_provider_history(spark: SparkSession, base_dir: str) -> DataFrame:
    returns = return_means(spark, base_dir)
    # Returns belong to places: they join the register's states before these are repeated for every month.
    panel = merged_panel_full(spark, base_dir, prepare=lambda states: states.join(shuffled(returns), "location_id", "left"))
    # Written once with the few columns that the history needs, as the months, the providers and the accounts are read apart.
    panel = cut_lineage(panel.select("location_id", "snapshot_date", "provider_id", "care_home", "number_of_beds", "return_mean", "establishment_id", "workplace_date", "workplace_posts"))
    return history_of(cut_lineage(whole_provider_rows(stated_posts(spark, base_dir, only_accounts(panel)))), panel)


def merge_history(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` with what only an earlier version knows.

    Each place keeps the figures of its earliest ``first_flagged`` and takes the
    newest status; places that the current panel no longer flags stay as they
    were, but count as fixed.
    """
    first = ["provider_id", "care_home", "locations", "number_of_beds", "return_mean", "posts", "first_flagged"]
    both = earlier.withColumn("_version", F.lit(0)).unionByName(current.withColumn("_version", F.lit(1)))
    oldest = latest_by(both, ["location_id"], [-F.unix_date("first_flagged"), -F.col("_version")], columns=first)
    newest = latest_by(both, ["location_id"], ["_version"], columns=["status", "last_flagged", "fixed_date", "_version"])
    gone = (F.col("_version") == 0) & (F.col("status") == "problem")
    return oldest.join(newest, "location_id").withColumn("status", F.when(gone, "fixed").otherwise(F.col("status"))).select(HISTORY_COLUMNS)


def write_grouped_provider_history(spark: SparkSession, base_dir: str, out_path: str) -> str:
    """Write the history as a new run under ``out_path``, merged with the run before; returns the run's folder."""
    current, earlier = grouped_provider_history(spark, base_dir), latest_run(spark, out_path)
    return write_run(current if earlier is None else merge_history(earlier, current), out_path)
