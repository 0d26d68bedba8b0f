"""Checks that must fail a job whichever of its columns are read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.plans import cleaning
from panelspark.plans.imputation import tracker_posts
from panelspark.sources.files import reject_if_contains

D = dt.date


def test_rejected_value_fails_a_count(spark):
    rows = spark.createDataFrame([(1, "ok"), (2, "bad")], "a int, b string")
    with pytest.raises(Exception, match="holds the value bad"):
        reject_if_contains(rows, "b", "bad").count()
    assert reject_if_contains(rows, "b", "other").select("a").count() == 2


def test_tracker_ratio_without_common_rows_fails_a_count(spark):
    rows = spark.createDataFrame([("a", D(2022, 1, 1), 5, None), ("b", D(2022, 1, 1), None, 4)], "location_id string, snapshot_date date, workplace_posts int, tracker_total_employed int")
    with pytest.raises(Exception, match="no rows with both"):
        tracker_posts(rows).count()


def _directory(spark):
    rows = [("AB1 2CD", "north"), ("AB1 2CE", "north"), ("EF3 4GH", "south")]
    made = spark.createDataFrame(rows, "pc string, region string").withColumn("release", F.lit(D(2020, 1, 1)))
    for name in ("local_authority_code", "local_authority", "icb_code", "rural_urban"):
        made = made.withColumn(name, F.lit("x"))
    return made.withColumn("tpc", F.expr("substring(pc, 1, length(pc) - 2)"))


def test_posts_per_bed_floor_is_raised_to_three_quarters(spark):
    # A ratio of 0.5 lies in range, but the lower bound is never under 0.75.
    rows = [(f"h{i}", "Y", "home", 10, "b", p) for i, p in enumerate([5, 10, 10, 10, 11, 9, 10])]
    df = spark.createDataFrame(rows, "location_id string, care_home string, primary_service_type string, number_of_beds int, beds_band string, posts int")
    got = {r.location_id: r.out for r in cleaning.winsorise_posts_per_bed(df, "posts", "out").collect()}
    assert got["h0"] >= 7.5 and got["h1"] == 10


def test_bounds_of_posts_per_bed_read_the_homes_once(spark):
    rows = [(f"h{i}", "Y", "home", 10, "b", p) for i, p in enumerate([8, 10, 10, 12])]
    df = spark.createDataFrame(rows, "location_id string, care_home string, primary_service_type string, number_of_beds int, beds_band string, posts int")
    out = cleaning.winsorise_posts_per_bed(df.repartition(2, "location_id"), "posts", "out")
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    assert out.count() == 4
