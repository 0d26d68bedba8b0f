"""The register snapshot stream against a brute-force replay of small deltas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelspark.sources.registry import REGISTRY_DELTA_SCHEMA
from panelspark.streaming import registry_snapshots

T = dt.datetime
MONTHS = ["20200101", "20200201", "20200301", "20200401", "20200501"]

# (location_id, import_date, last_updated, registration_status).  Odd rows: a
# place repeated within one month with different update times, an update
# time that is missing, a place that only appears once and is carried
# forward, and a row without an import date.
ROWS = [
    ("a", "20200101", T(2020, 1, 1), "Registered"),
    ("a", "20200101", T(2020, 1, 5), "Deregistered"),
    ("b", "20200101", None, "Registered"),
    ("b", "20200101", T(2019, 12, 1), "Registered"),
    ("a", "20200201", T(2020, 2, 1), "Registered"),
    ("c", "20200301", T(2020, 3, 1), "Registered"),
    ("c", "20200301", None, "Deregistered"),
    ("b", "20200401", T(2020, 4, 1), "Deregistered"),
    ("d", "20200501", T(2020, 5, 1), "Registered"),
    ("e", None, T(2020, 5, 2), "Registered"),
]


def brute_force(rows):
    """Replay month by month: each place's latest delta, best update time first."""

    def rank(r):
        return (r[2] is not None, r[2] or T.min)

    out = set()
    for m in MONTHS:
        state = {}
        for month in [x for x in MONTHS if x <= m]:
            for loc in {r[0] for r in rows if r[1] == month}:
                best = max((r for r in rows if r[1] == month and r[0] == loc), key=rank)
                state[loc] = best
        for loc, r in state.items():
            out.add((dt.datetime.strptime(m, "%Y%m%d").date(), loc, dt.datetime.strptime(r[1], "%Y%m%d").date(), r[3], r[2]))
    return out


def _frame(spark, rows):
    small = spark.createDataFrame(rows, "location_id string, import_date string, last_updated timestamp, registration_status string")
    return small.select(
        *[
            F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in REGISTRY_DELTA_SCHEMA.fields
        ]
    )


def _deliver(spark, rows, month, input_dir):
    _frame(spark, [r for r in rows if r[1] == month]).coalesce(1).write.parquet(f"{input_dir}/{month or 'none'}")


def _result(spark, output_dir):
    got = registry_snapshots.read_snapshots(spark, output_dir).collect()
    return {(r.snapshot_date, r.location_id, r.source_import_date, r.registration_status, r.last_updated) for r in got}


def test_register_stream_equals_replay_and_survives_restart_and_redelivery(spark):
    run = tempfile.mkdtemp(prefix="register-stream-")
    paths = {k: os.path.join(run, k) for k in ("input", "snapshots", "manifest", "checkpoint")}

    def run_stream():
        registry_snapshots.start_registry_snapshot_stream(
            spark, paths["input"], paths["snapshots"], paths["manifest"], paths["checkpoint"], files_per_batch=2
        ).awaitTermination()

    # First two months, stop, then the rest (and the undated row).
    for m in MONTHS[:2]:
        _deliver(spark, ROWS, m, paths["input"])
    run_stream()
    for m in MONTHS[2:] + [None]:
        _deliver(spark, ROWS, m, paths["input"])
    run_stream()
    expected = brute_force(ROWS)
    assert _result(spark, paths["snapshots"]) == expected

    # A closed month that comes again changes nothing, altered rows neither; they are reported.
    assert registry_snapshots.read_late_rows(spark, paths["snapshots"]) is None
    again = [r for r in ROWS if r[1] == "20200201"] + [("a", "20200201", T(2020, 2, 9), "Deregistered")]
    _frame(spark, again).coalesce(1).write.parquet(f"{paths['input']}/20200201-again")
    run_stream()
    assert _result(spark, paths["snapshots"]) == expected
    late = registry_snapshots.read_late_rows(spark, paths["snapshots"]).collect()
    assert {(r.location_id, r.registration_status) for r in late} == {("a", "Registered"), ("a", "Deregistered")}
    # The last month is still open.
    more = [("d", "20200501", T(2020, 5, 9), "Deregistered"), ("f", "20200501", None, "Registered")]
    _frame(spark, more).coalesce(1).write.parquet(f"{paths['input']}/20200501-more")
    run_stream()
    assert _result(spark, paths["snapshots"]) == brute_force(ROWS + more)


def test_register_stream_takes_months_from_many_files_and_batches(spark):
    run = tempfile.mkdtemp(prefix="register-stream-")
    for i in range(9):
        _frame(spark, [ROWS[i]]).coalesce(1).write.parquet(f"{run}/input/{i}")
    registry_snapshots.start_registry_snapshot_stream(
        spark, f"{run}/input", f"{run}/snapshots", f"{run}/manifest", f"{run}/checkpoint", files_per_batch=1
    ).awaitTermination()
    assert _result(spark, f"{run}/snapshots") == brute_force(ROWS)


# (location_id, report_date, care_workers_employed, submitted_at).  Odd rows: a
# late submission for an old month, a missing submission time, a count that
# is not a number, and two reports of one place within the same month.
TRACKER_ROWS = [
    ("p", "2021-01-10", "5", T(2021, 1, 11)),
    ("p", "2021-01-20", "6", T(2021, 1, 21)),
    ("p", "2021-02-10", "7", T(2021, 2, 11)),
    ("q", "2021-01-05", "x", None),
    ("q", "2021-01-06", "3", T(2021, 1, 7)),
    ("p", "2021-01-15", "9", T(2021, 6, 1)),
    ("r", "2021-02-01", None, None),
]


def test_tracker_stream_keeps_latest_submission_in_any_order(spark):
    from panelspark.streaming import tracker_latest
    from panelspark.streaming.tracker_latest import TRACKER_SCHEMA

    run = tempfile.mkdtemp(prefix="tracker-stream-")
    frame = spark.createDataFrame(
        TRACKER_ROWS, "location_id string, report_date string, care_workers_employed string, submitted_at timestamp_ntz"
    )
    frame = frame.select(
        *[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRACKER_SCHEMA.fields]
    )

    def run_stream():
        tracker_latest.start_tracker_stream(
            spark, f"{run}/input", f"{run}/table", f"{run}/checkpoint", files_per_batch=2
        ).awaitTermination()

    # Rows in reverse order, one file each; stop part way and resume.
    order = list(reversed(range(len(TRACKER_ROWS))))
    rows = frame.collect()
    for i in order[:3]:
        spark.createDataFrame([rows[i]], frame.schema).coalesce(1).write.parquet(f"{run}/input/{i}")
    run_stream()
    for i in order[3:]:
        spark.createDataFrame([rows[i]], frame.schema).coalesce(1).write.parquet(f"{run}/input/{i}")
    run_stream()

    def rank(r):
        return (r[3] is not None, r[3] or T.min)

    expected = {}
    for r in TRACKER_ROWS:
        key = (r[0], dt.date.fromisoformat(r[1]).replace(day=1))
        if key not in expected or rank(r) > rank(expected[key]):
            expected[key] = r
    got = tracker_latest.read_latest(spark, f"{run}/table").collect()
    assert {(g.location_id, g.report_month): (g.care_workers_employed, g.submitted_at) for g in got} == {
        k: (v[2], v[3]) for k, v in expected.items()
    }


# (establishment_id, import_date, location_id, total_staff).  Odd rows: an
# exact repeat, the 999 "unknown" sentinel, a blank register id, and a row
# that arrives late for an import date already loaded.
WORKPLACE_ROWS = [
    (1, "20220101", "1-001", "10"),
    (1, "20220101", "1-001", "10"),
    (2, "20220101", " ", "999"),
    (3, "20220201", "1-003", "4"),
    (4, "20220301", None, None),
]
LATE_WORKPLACE_ROW = (5, "20220101", "1-005", "7")


def test_workplace_stream_loads_each_file_once_and_adds_late_rows(spark):
    from panelspark.sources.workplace import ingest_workplace
    from panelspark.streaming import workplace_exports
    from panelspark.streaming.workplace_exports import WORKPLACE_SCHEMA

    def frame(rows):
        small = spark.createDataFrame(rows, "establishment_id long, import_date string, location_id string, total_staff string")
        return small.select(
            *[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WORKPLACE_SCHEMA.fields]
        )

    run = tempfile.mkdtemp(prefix="workplace-stream-")

    def run_stream():
        workplace_exports.start_workplace_stream(
            spark, f"{run}/input", f"{run}/table", f"{run}/checkpoint", files_per_batch=1
        ).awaitTermination()

    for d in ("20220301", "20220101", "20220201"):
        frame([r for r in WORKPLACE_ROWS if r[1] == d]).coalesce(1).write.parquet(f"{run}/input/{d}")
    run_stream()
    run_stream()
    frame([LATE_WORKPLACE_ROW]).coalesce(1).write.parquet(f"{run}/input/late")
    run_stream()

    got = spark.read.parquet(f"{run}/table").select("establishment_id", F.col("import_date").cast("date"), "location_id", "total_staff")
    expected = ingest_workplace(frame(WORKPLACE_ROWS + [LATE_WORKPLACE_ROW])).select(*got.columns)
    assert got.count() == len(WORKPLACE_ROWS) + 1
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    late = got.where("establishment_id = 5").collect()[0]
    assert late.import_date == dt.date(2022, 1, 1)
