"""Annual returns: one yearly return per place, with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import ANNUAL_RETURN_DATE, parse_date, trimmed
from panelspark.sources.tables import read_table

RETURN_TYPES = {"Residential": "Y", "Community": "N"}
# A place submitting once with at least this many staff is implausible.
SINGLE_SUBMISSION_LIMIT = 100


def read_annual_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "annual_returns")


def ingest_annual_returns(raw: DataFrame) -> DataFrame:
    submitted = parse_date("submission_date", ANNUAL_RETURN_DATE)
    return raw.select(
        "location_id",
        "return_type",
        submitted.alias("submission_date"),
        F.year(submitted).alias("submission_year"),
        "people_directly_employed",
        "staff_leavers",
        "staff_vacancies",
        "number_of_beds",
        F.coalesce(F.lower(trimmed("domiciliary_care")) == "yes", F.lit(False)).alias("domiciliary_care"),
        "status",
    )


def clean_annual_returns(raw: DataFrame) -> DataFrame:
    """Valid returns, latest per place and year (ties kept), exact repeats dropped."""
    typed = ingest_annual_returns(raw).where(
        (F.col("people_directly_employed") > 0) & F.col("return_type").isin(*RETURN_TYPES)
    )
    w = Window.partitionBy("location_id", "submission_year")
    care_home = F.when(F.col("return_type") == "Residential", "Y").otherwise("N")
    return (
        typed.withColumn("_latest", F.max("submission_date").over(w))
        .where(F.col("submission_date") == F.col("_latest"))
        .select(
            "location_id",
            "submission_date",
            "submission_year",
            care_home.alias("care_home"),
            "people_directly_employed",
            "staff_leavers",
            "staff_vacancies",
            "number_of_beds",
        )
        .dropDuplicates()
    )


def null_large_single_submissions(raw: DataFrame, limit: int = SINGLE_SUBMISSION_LIMIT) -> DataFrame:
    """Null staff counts of places with one known count that is very large."""
    stats = raw.groupBy("location_id").agg(
        F.count("people_directly_employed").alias("_n"), F.max("people_directly_employed").alias("_mx")
    )
    drop = (F.col("_mx") >= limit) & (F.col("_n") < 2)
    return (
        raw.join(stats, "location_id", "left")
        .withColumn("people_cleaned", F.when(~drop, F.col("people_directly_employed")))
        .drop("_n", "_mx")
    )
