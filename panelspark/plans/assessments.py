"""Ratings from the newer assessments of places, one row per rated service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.parsing import ISO_DATE, parse_compact_date
from panelspark.operators.dedupe import latest_by
from panelspark.plans.panel import SOCIAL_CARE
from panelspark.plans.ratings import KEY_QUESTIONS, RATING_COLUMNS, UNKNOWN_LABELS
from panelspark.sources.tables import read_table

PUBLISHED_AT = "yyyy-MM-dd HH:mm:ss"
HASH_CHARACTERS = 20


def location_hash(location_id: str = "location_id") -> F.Column:
    """Short digest of a place's id: it links published files without naming the place."""
    return F.substring(F.sha2(F.col(location_id), 256), 1, HASH_CHARACTERS)


def flatten_assessments(places: DataFrame) -> DataFrame:
    """One row per different rated service of ``places`` (``location_id`` and ``assessments``).

    Labels that mean "no rating" become null; rows without any rating are left
    out.  A place-wide rating isn't expected for social care: it raises an
    error, because publishing only the services' ratings would hide it.
    """
    assessed = places.select("location_id", F.explode("assessments").alias("a"))
    place_wide = F.exists("a.ratings.overall", lambda o: o["rating"].isNotNull())
    message = F.concat(F.lit("place-wide rating in an assessment of "), F.col("location_id"))
    # The error is in a filter, so it is raised whichever columns are read.
    checked = assessed.where(F.when(F.coalesce(place_wide, F.lit(False)), F.raise_error(message).isNull()).otherwise(F.lit(True)))
    rows = checked.select("location_id", F.col("a.published_at").alias("published_at"), F.explode("a.ratings.service_groups").alias("s")).where("s is not null")

    def rating(name: str):
        return F.get(F.filter("s.key_questions", lambda q: q["name"] == name), F.lit(0))["rating"]

    def known(label):
        return F.when(~label.isin(UNKNOWN_LABELS), label)

    flat = rows.select(
        "location_id",
        location_hash().alias("location_hash"),
        F.to_date(F.try_to_timestamp("published_at", F.lit(PUBLISHED_AT))).alias("published_date"),
        "s.plan_id",
        "s.title",
        F.try_to_date("s.assessment_date", ISO_DATE).alias("assessment_date"),
        "s.plan_status",
        F.col("s.name").alias("service_group"),
        F.col("s.status").alias("current_or_historic"),
        known(F.col("s.rating")).alias("overall_rating"),
        *[known(rating(name)).alias(column) for column, name in KEY_QUESTIONS],
    )
    return flat.where(F.coalesce(*RATING_COLUMNS).isNotNull()).distinct()


def assessment_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = latest_by(read_table(spark, base_dir, "assessment_deltas"), ["location_id"], [parse_compact_date("import_date"), F.col("last_updated")])
    return flatten_assessments(latest.where(F.col("location_type") == SOCIAL_CARE))


def write_assessment_ratings(spark: SparkSession, base_dir: str, out_path: str) -> None:
    assessment_ratings(spark, base_dir).write.mode("overwrite").parquet(out_path)
