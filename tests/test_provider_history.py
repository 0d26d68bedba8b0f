"""Histories of whole-provider accounts over several runs, and series completed along a trend."""

from __future__ import annotations

import datetime as dt

import pytest

from panelspark.operators.timeseries import follow_trend
from panelspark.plans.grouped_providers import dated_history, flag_whole_provider_accounts, merge_history

MONTHS = [dt.date(2024, m, 1) for m in range(1, 7)]
PANEL = "location_id string, snapshot_date date, provider_id string, care_home string, number_of_beds int, establishment_id long, posts double"


def flagged(spark, rows):
    returns = spark.createDataFrame([("c", 20.0), ("d", 40.0)], "location_id string, return_mean double")
    return flag_whole_provider_accounts(spark.createDataFrame(rows, PANEL), returns)


def test_only_accounts_for_a_whole_provider_are_flagged(spark):
    day = MONTHS[0]
    rows = [
        ("a", day, "p1", "Y", 10, 1, 40.0), ("b", day, "p1", "Y", 30, None, None),  # four times its own beds
        ("c", day, "p2", "N", None, 2, 50.0), ("d", day, "p2", "N", None, None, None),  # two and a half times its return
        ("e", day, "p3", "Y", 10, 3, 40.0), ("f", day, "p3", "Y", 10, 4, 5.0),  # two accounts
        ("g", day, "p4", "Y", 10, 5, 400.0),  # one place
        ("h", day, "p5", "Y", 0, 6, 400.0), ("i", day, "p5", "Y", None, None, None),  # unknown beds
        ("j", day, "p6", "N", None, 7, 900.0), ("k", day, "p6", "N", None, None, None),  # no return
        ("l", day, "p7", "Y", 1, 8, 24.0), ("m", day, "p7", "Y", 1, None, None),  # few posts
    ]
    assert {r.location_id for r in flagged(spark, rows).where("whole_provider").collect()} == {"a", "c"}


def test_only_rows_with_accounts_meet_their_providers(spark):
    day = MONTHS[0]
    rows = [("a", day, "p1", "Y", 10, 1, 40.0), ("b", day, "p1", "Y", 30, None, None), ("c", day, "p2", "Y", 10, 2, 40.0)]
    out = flagged(spark, rows)
    assert {(r.location_id, r.whole_provider, r.locations) for r in out.collect()} == {("a", True, 2), ("b", False, None), ("c", False, None)}
    # The panel itself is joined by place alone, so that it can stay dealt by place.
    joins = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert joins and all("location_id" in line for line in joins)


def test_a_later_run_keeps_earlier_dates(spark):
    def rows(months, posts):
        return [row for m, p in zip(months, posts) for row in (("a", m, "p", "Y", 10, 1, p), ("b", m, "p", "Y", 10, None, None))]

    first = dated_history(flagged(spark, rows(MONTHS[:3], [90.0, 95.0, 99.0])))
    assert [tuple(r)[6:] for r in first.collect()] == [(90.0, "problem", MONTHS[0], MONTHS[2], None)]
    # The next panel begins later, and the account was mended in its third month.
    second = dated_history(flagged(spark, rows(MONTHS[2:], [99.0, 98.0, 12.0, 12.0])))
    assert [tuple(r)[6:] for r in second.collect()] == [(99.0, "fixed", MONTHS[2], MONTHS[3], MONTHS[4])]
    assert [tuple(r)[6:] for r in merge_history(first, second).collect()] == [(90.0, "fixed", MONTHS[0], MONTHS[3], MONTHS[4])]
    assert [tuple(r)[7:10] for r in merge_history(first, second.limit(0)).collect()] == [("fixed", MONTHS[0], MONTHS[2])]


@pytest.mark.parametrize(("gap", "between"), [(None, 14.0), (10, None)])
def test_series_follow_the_trend_and_meet_known_values(spark, gap, between):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in (0, 10, 20, 30, 40)]
    rows = [("a", d, v, m) for d, v, m in zip(days, [None, 10.0, None, 20.0, None], [1.0, 2.0, 2.4, 3.2, 1.6])] + [("b", days[0], None, 1.0)]
    frame = spark.createDataFrame(rows, "place string, day date, posts double, trend double")
    got = {(r.place, r.day): r.filled for r in follow_trend(frame, ["place"], "day", "posts", "trend", longest_gap=gap).collect()}
    # At day 20 the trend gives 12; at day 30 it would give 16, which is 4 too few, and half of that is due by then.
    assert [got["a", d] for d in days] == pytest.approx([5.0, 10.0, between, 20.0, 10.0]) if gap is None else got["a", days[2]] is None
    assert got["b", days[0]] is None
