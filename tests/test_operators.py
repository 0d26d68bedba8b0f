"""Operators on small hand-built rows, including nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from panelspark.functions.parsing import ANNUAL_RETURN_DATE, parse_date, to_int
from panelspark.operators.asof import align_dates
from panelspark.operators.dedupe import drop_claimed_keys, latest_by
from panelspark.operators.outliers import exact_quantile, null_far_from_median, null_long_repetitions
from panelspark.operators.quality import count_failures, duplicate_key_rows, report
from panelspark.operators.snapshots import deltas_to_snapshots
from panelspark.operators.timeseries import (
    extrapolate_by_model,
    follow_trend,
    forward_fill_limited,
    interpolate_linear,
    rolling_mean_days,
)
from panelspark.session import cut_lineage, shuffled

D = dt.date


def test_parsing_is_null_safe(spark):
    df = spark.createDataFrame(
        [(" 12 ", "01-jan-20"), ("x", "31-FEB-20"), ("", None), (None, "05-Mar-99")], "n string, d string"
    )
    out = df.select(to_int("n").alias("n"), parse_date("d", ANNUAL_RETURN_DATE).alias("d")).collect()
    assert [r.n for r in out] == [12, None, None, None]
    assert [r.d for r in out] == [D(2020, 1, 1), None, None, D(2099, 3, 5)]


def test_latest_by_keeps_greatest_and_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 3, "new"), ("a", None, "unknown"), ("b", None, "only")],
        "k string, t int, v string",
    )
    got = {r.k: r.v for r in latest_by(df, ["k"], ["t"]).collect()}
    assert got == {"a": "new", "b": "only"}


def test_drop_claimed_keys_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [("x", 1), ("x", 1), ("y", 1), (None, 1), (None, 1), ("x", 2)], "loc string, d int"
    )
    got = sorted((str(r.loc), r.d) for r in drop_claimed_keys(df, ["loc", "d"]).collect())
    assert got == sorted([("y", 1), ("None", 1), ("None", 1), ("x", 2)])


def test_align_dates_on_or_before(spark):
    left = spark.createDataFrame([(D(2020, 1, 1),), (D(2020, 2, 1),), (D(2019, 1, 1),), (D(2020, 2, 1),)], "d date")
    right = spark.createDataFrame([(D(2020, 2, 1),), (D(2019, 6, 1),)], "w date")
    got = {r.d: r.aligned_date for r in align_dates(left, "d", right, "w").collect()}
    assert got == {D(2019, 1, 1): None, D(2020, 1, 1): D(2019, 6, 1), D(2020, 2, 1): D(2020, 2, 1)}


def test_deltas_to_snapshots_carries_latest_state(spark):
    deltas = spark.createDataFrame(
        [("a", D(2020, 1, 1), "R"), ("b", D(2020, 2, 1), "R"), ("a", D(2020, 3, 1), "D"), ("c", D(2020, 3, 1), "R")],
        "k string, d date, s string",
    )
    got = sorted((r.snapshot_date, r.k, r.s) for r in deltas_to_snapshots(deltas, "k", "d").collect())
    assert got == [
        (D(2020, 1, 1), "a", "R"),
        (D(2020, 2, 1), "a", "R"),
        (D(2020, 2, 1), "b", "R"),
        (D(2020, 3, 1), "a", "D"),
        (D(2020, 3, 1), "b", "R"),
        (D(2020, 3, 1), "c", "R"),
    ]


def _series(spark, rows):
    return spark.createDataFrame(rows, "e string, t date, v int, m double")


def test_interpolation_only_strictly_between_points(spark):
    df = _series(
        spark,
        [("a", D(2020, 1, 1), None, 1.0), ("a", D(2020, 1, 11), 10, 1.0), ("a", D(2020, 1, 21), None, 1.0),
         ("a", D(2020, 1, 31), 30, 1.0), ("a", D(2020, 2, 10), None, 1.0), ("b", D(2020, 1, 1), 5, 1.0)],
    )
    got = {(r.e, r.t): r.interpolated for r in interpolate_linear(df, ["e"], "t", "v").collect()}
    assert got[("a", D(2020, 1, 21))] == 20.0
    assert got[("a", D(2020, 1, 1))] is None and got[("a", D(2020, 2, 10))] is None
    assert got[("a", D(2020, 1, 11))] is None and got[("b", D(2020, 1, 1))] is None


def test_forward_fill_limit_depends_on_last_value(spark):
    df = _series(
        spark,
        [("s", D(2020, 1, 1), 5, 1.0), ("s", D(2020, 9, 1), None, 1.0), ("s", D(2020, 9, 10), None, 1.0),
         ("l", D(2020, 1, 1), 80, 1.0), ("l", D(2020, 3, 1), None, 1.0), ("l", D(2020, 4, 1), None, 1.0)],
    )
    limit = F.when(F.col("_last_value") < 10, 250).when(F.col("_last_value") < 50, 125).otherwise(65)
    got = {(r.e, r.t): r.filled for r in forward_fill_limited(df, ["e"], "t", "v", limit).collect()}
    assert got[("s", D(2020, 9, 1))] == 5  # 244 days
    assert got[("s", D(2020, 9, 10))] is None  # 253 days
    assert got[("l", D(2020, 3, 1))] == 80 and got[("l", D(2020, 4, 1))] is None


def test_extrapolation_follows_model_ratio(spark):
    df = _series(
        spark,
        [("a", D(2020, 1, 1), None, 2.0), ("a", D(2020, 2, 1), 10, 4.0), ("a", D(2020, 3, 1), None, 5.0),
         ("a", D(2020, 4, 1), 20, 5.0), ("a", D(2020, 5, 1), None, 10.0), ("a", D(2020, 6, 1), None, 0.0)],
    )
    got = {r.t: r.extrapolated for r in extrapolate_by_model(df, ["e"], "t", "v", "m").collect()}
    assert got[D(2020, 1, 1)] == 5.0 and got[D(2020, 5, 1)] == 40.0
    assert got[D(2020, 3, 1)] is None and got[D(2020, 6, 1)] is None


def test_rolling_mean_days_window_is_left_open(spark):
    rows = [("Y", D(2020, 1, 1), 10), ("Y", D(2020, 1, 1), None), ("Y", D(2020, 4, 5), 20), ("N", D(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, "c string, t date, v int")
    got = {(r.c, r.t): r.rolling_average for r in rolling_mean_days(df, ["c"], "t", "v", 95).collect()}
    # 2020-04-05 minus 95 days is 2020-01-01, which is outside (t - 95, t].
    assert got[("Y", D(2020, 4, 5))] == 20.0
    assert got[("Y", D(2020, 1, 1))] == 10.0 and got[("N", D(2020, 1, 1))] is None


def test_repetition_runs_and_limits(spark):
    rows = [("a", D(2020, m, 1), v) for m, v in [(1, None), (2, 5), (3, None), (4, 5), (9, 5), (10, 6)]]
    df = spark.createDataFrame(rows, "e string, t date, v int")
    out = {r.t: (r.days_repeated, r.cleaned) for r in null_long_repetitions(df, ["e"], "t", "v", F.lit(100)).collect()}
    assert out[D(2020, 1, 1)] == (0, None)
    assert out[D(2020, 4, 1)] == (60, 5)
    assert out[D(2020, 9, 1)] == (213, None)
    assert out[D(2020, 10, 1)] == (0, 6)


def test_exact_quantile_matches_numpy(spark):
    values = [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 55, 89]
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("g", None)], "g string, x double")
    for q in (0.0, 0.25, 0.5, 0.999, 1.0):
        got = exact_quantile(df, ["g"], "x", q).collect()[0]["quantile"]
        assert math.isclose(got, float(np.quantile(values, q)), rel_tol=1e-12)


def test_far_from_median_keeps_nulls_null(spark):
    rows = [("a", i, v) for i, v in enumerate([10, 10, 11, 10, 500, None])] + [("b", 0, 3)]
    df = spark.createDataFrame(rows, "e string, t int, v int").withColumn("k", F.lit("x"))
    out = {(r.e, r.t): r.cleaned for r in null_far_from_median(df, ["e"], ["k"], "v", 0.5).collect()}
    assert out[("a", 4)] is None and out[("a", 5)] is None and out[("a", 0)] == 10


def test_quality_rules_count_failing_rows(spark):
    df = spark.createDataFrame([(1, "Y"), (1, None), (2, "Q"), (3, "N")], "k int, c string")
    rows = {r.rule: (r.failing_rows, r.passed) for r in report(
        count_failures(df, {"complete": F.col("c").isNull(), "in_set": F.col("c").isNotNull() & ~F.col("c").isin("Y", "N")}),
        duplicate_key_rows(df, ["k"]),
    ).collect()}
    assert rows == {"complete": (1, False), "in_set": (1, False), "key_unique": (2, False)}


def test_rule_dictionary_report(spark):
    import pytest

    from panelspark.operators.quality import run_rules

    df = spark.createDataFrame([(1, "Y", 5), (2, None, 0), (2, "Q", 3)], "k int, c string, n int")
    rules = {
        "complete": ["c"],
        "unique": ["k"],
        "in_set": {"c": (["Y", "N"], True)},
        "min": {"n": 1},
        "expression": {"n_small": "n < 10"},
        "row_count": 3,
        "types": {"k": "int", "n": "bigint"},
        "distinct_max": {"c": 1},
    }
    got = {r.rule: r.failing_rows for r in run_rules(df, rules).collect()}
    assert got == {
        "c_complete": 1, "key_unique": 2, "c_in_set": 1, "n_min": 1, "n_small": 0,
        "row_count": 0, "types": 1, "c_distinct_max": 1,
    }
    with pytest.raises(ValueError):
        run_rules(df, {"no_such_rule": 1})


def test_row_and_key_rules_read_the_table_once(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", -1), (None, 2)], "k string, v int")
    read = spark.sparkContext.accumulator(0)
    counted = spark.createDataFrame(rows.rdd.map(lambda r: (read.add(1), r)[1]), rows.schema)
    expected = spark.range(3).agg(F.count("*"))
    got = {r.rule: r.failing_rows for r in report(count_failures(counted, {"v_min": F.col("v") < 0}, ["k"], expected)).collect()}
    assert got == {"v_min": 1, "key_unique": 2, "row_count": 1}
    assert read.value == 4


def test_tables_marked_to_be_shuffled_are_not_broadcast(spark):
    few = spark.range(5)
    plan = few.join(shuffled(few.groupBy("id").count()), "id", "left")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_states_are_prepared_before_they_are_repeated(spark):
    deltas = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "x")], "k string, d int, s string")
    seen = {}

    def prepare(states):
        seen.update({(r.k, r.d): r.months for r in states.collect()})
        return states.where("s = 'x'")

    got = sorted((r.snapshot_date, r.k, r.s) for r in deltas_to_snapshots(deltas, "k", "d", prepare=prepare).collect())
    assert seen == {("a", 1): 2, ("a", 3): 1, ("b", 2): 2}
    assert got == [(1, "a", "x"), (2, "a", "x"), (2, "b", "x"), (3, "b", "x")]


def test_maps_are_interpolated_key_by_key(spark):
    rows = [("a", 1, {1: 0.0, 2: 1.0}), ("a", 2, None), ("a", 3, {1: 1.0, 2: 0.0}), ("a", 4, None)]
    df = spark.createDataFrame(rows, "k string, t int, v map<int, double>")
    got = {r.t: r.i for r in interpolate_linear(df, ["k"], "t", "v", "i", keep_known=True).collect()}
    assert got == {1: {1: 0.0, 2: 1.0}, 2: {1: 0.5, 2: 0.5}, 3: {1: 1.0, 2: 0.0}, 4: None}


def test_distances_from_the_median_are_worked_out_once(spark):
    values = spark.range(40).selectExpr("cast(id % 4 as string) as place", "'all' as kind", "cast(id as double) as value")
    out = null_far_from_median(values.repartition(2), ["place"], ["kind"], "value", 0.5)
    assert "Repartition" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.where("cleaned is not null").count() == 24


def test_months_outside_the_known_ones_take_the_nearest_value(spark):
    series = spark.createDataFrame([("a", t, {1: v} if v else None) for t, v in enumerate([None, 2.0, None, 4.0, None])], "place string, t int, value map<int,double>")
    out = interpolate_linear(series, ["place"], "t", "value", "filled", keep_known=True, extend=True)
    assert [r.filled[1] for r in out.orderBy("t").collect()] == [2.0, 2.0, 3.0, 4.0, 4.0]
    # One window looks both back and ahead: no further sorts of the filled values.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_series_are_completed_and_judged_in_one_sort(spark):
    rows = [("a", dt.date(2024, m, 1), v, 1.0) for m, v in enumerate([None, 4.0, None, None, 10.0, None], 1)]
    df = spark.createDataFrame(rows, "place string, month date, value double, trend double").repartition(2, "place")
    filled = follow_trend(interpolate_linear(df, ["place"], "month", "value", "line"), ["place"], "month", "value", "trend", "along")
    out = null_long_repetitions(filled, ["place"], "month", "value", F.lit(60))
    assert out._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    got = [(r.line and round(r.line, 2), round(r.along, 2), r.days_repeated, r.cleaned) for r in out.orderBy("month").collect()]
    assert got == [(None, 4.0, 0, None), (None, 4.0, 0, 4.0), (5.93, 5.93, 29, None), (8.0, 8.0, 60, None), (None, 10.0, 0, 10.0), (None, 10.0, 31, None)]


def test_repetitions_count_from_the_first_known_time(spark):
    rows = [("a", None, 5), ("a", dt.date(2024, 1, 1), 5), ("a", dt.date(2024, 3, 1), 5)]
    out = null_long_repetitions(spark.createDataFrame(rows, "place string, month date, value int"), ["place"], "month", "value", F.lit(30))
    assert [(r.days_repeated, r.cleaned) for r in out.orderBy("month").collect()] == [(None, None), (0, 5), (60, None)]


def test_thresholds_join_without_dealing_rows_by_group(spark):
    df = spark.createDataFrame([("a", "k", 1), ("a", "k", 9), ("b", "k", 2)], "place string, kind string, value int")
    plan = null_far_from_median(df, ["place"], ["kind"], "value")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_written_tables_are_read_by_part(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "model string, value int")
    part = cut_lineage(df, "model").where("model = 'a'")
    assert "PartitionFilters: [isnotnull(model" in part._jdf.queryExecution().executedPlan().toString()
    assert part.columns == df.columns and [tuple(r) for r in part.collect()] == [("a", 1)]
