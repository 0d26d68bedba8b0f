"""Inspection ratings: flattening, merging, scoring and the benchmark flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import ISO_DATE, blank_to_null, parse_compact_date, parse_date
from panelspark.plans.registry import latest_rows
from panelspark.sources import registry as reg
from panelspark.sources import workplace

# Key questions: output column and the name used in rating records.  In the
# current rating they appear in this order.
KEY_QUESTIONS = [
    ("safe", "Safe"),
    ("well_led", "Well-led"),
    ("caring", "Caring"),
    ("responsive", "Responsive"),
    ("effective", "Effective"),
]
RATING_COLUMNS = ["overall_rating"] + [c for c, _ in KEY_QUESTIONS]
# Labels that mean "no rating given".
UNKNOWN_LABELS = [
    "No rating",
    "Insufficient evidence to rate",
    "Not yet rated",
    "Not rated",
    "Insufficient evidence",
    "Not applicable",
]
# Scores of the rating labels (compared case-insensitively); others score 0.
RATING_SCORES = {"outstanding": 4, "good": 3, "requires improvement": 2, "inadequate": 1}
GOOD = 3

OUTPUT_COLUMNS = ["location_id", "rating_date", *RATING_COLUMNS]


def latest_ratings_source(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = reg.read_registry_deltas(spark, base_dir)
    return latest_rows(deltas, ["current_rating", "historic_ratings"])


def flatten_current(rows: DataFrame) -> DataFrame:
    kq = F.col("current_rating.key_questions")
    return rows.where(F.col("current_rating").isNotNull()).select(
        "location_id",
        parse_date(F.col("current_rating.report_date"), ISO_DATE).alias("rating_date"),
        F.col("current_rating.overall_rating").alias("overall_rating"),
        *[F.get(kq, i)["rating"].alias(c) for i, (c, _) in enumerate(KEY_QUESTIONS)],
    )


def flatten_historic(rows: DataFrame) -> DataFrame:
    exploded = rows.select("location_id", F.explode("historic_ratings").alias("_h"))

    def by_name(name: str):
        return F.get(F.filter(F.col("_h.key_questions"), lambda q: q["name"] == name), 0)["rating"]

    flat = exploded.select(
        "location_id",
        parse_date(F.col("_h.report_date"), ISO_DATE).alias("rating_date"),
        F.col("_h.overall_rating").alias("overall_rating"),
        *[by_name(n).alias(c) for c, n in KEY_QUESTIONS],
    )
    # Identical elements collapse; two different elements sharing a date and
    # overall rating are both kept.
    return flat.dropDuplicates()


def flatten_current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_current(latest_ratings_source(spark, base_dir))


def flatten_historic_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_historic(latest_ratings_source(spark, base_dir))


def score(col):
    expr = F.lit(0)
    lowered = F.lower(col)
    for label, value in RATING_SCORES.items():
        expr = F.when(lowered == label, value).otherwise(expr)
    return F.coalesce(expr, F.lit(0))


def merge_ratings(current: DataFrame, historic: DataFrame) -> DataFrame:
    union = current.withColumn("current_rating", F.lit(1)).unionByName(historic.withColumn("current_rating", F.lit(0)))
    cleaned = union.select(
        "location_id",
        "rating_date",
        "current_rating",
        *[F.when(~F.col(c).isin(*UNKNOWN_LABELS), F.col(c)).alias(c) for c in RATING_COLUMNS],
    )
    any_rating = F.lit(False)
    for c in RATING_COLUMNS:
        any_rating = any_rating | F.col(c).isNotNull()
    kept = cleaned.where(any_rating).dropDuplicates()
    w = Window.partitionBy("location_id").orderBy("rating_date", F.desc("current_rating"), *RATING_COLUMNS)
    seq = kept.withColumn("rating_sequence", F.row_number().over(w).cast("int"))
    latest = F.max("rating_sequence").over(Window.partitionBy("location_id"))
    total = score(F.col(KEY_QUESTIONS[0][0]))
    for c, _ in KEY_QUESTIONS[1:]:
        total = total + score(F.col(c))
    return seq.withColumn("latest_rating", F.when(F.col("rating_sequence") == latest, 1).otherwise(0)).withColumn(
        "total_score", total.cast("int")
    ).select(
        "location_id",
        "rating_date",
        "current_rating",
        *RATING_COLUMNS,
        "rating_sequence",
        "latest_rating",
        "total_score",
    )


def merged_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = latest_ratings_source(spark, base_dir)
    return merge_ratings(flatten_current(rows), flatten_historic(rows))


def benchmark_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = merged_ratings(spark, base_dir).where((F.col("latest_rating") == 1) & (F.col("current_rating") == 1))
    good = F.lit(True)
    for c in RATING_COLUMNS:
        good = good & (score(F.col(c)) >= GOOD)
    flagged = ratings.select(
        "location_id", "rating_date", "overall_rating", F.when(good, 1).otherwise(0).alias("good_and_outstanding")
    )
    wp = workplace.read_workplace_returns(spark, base_dir).select(
        "establishment_id",
        parse_compact_date("import_date").alias("_d"),
        blank_to_null("location_id").alias("location_id"),
    )
    latest = wp.agg(F.max("_d").alias("_d"))
    accounts = (
        wp.join(F.broadcast(latest), "_d")
        .where(F.col("location_id").isNotNull())
        .select("location_id", "establishment_id")
        .distinct()
    )
    return flagged.join(accounts, "location_id", "left").select(
        "location_id", "establishment_id", "rating_date", "overall_rating", "good_and_outstanding"
    )
