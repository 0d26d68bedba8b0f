"""Raw file readers and writers on small files written by the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from panelspark.plans.file_ingest import read_exports, write_exports
from panelspark.sources.files import (
    EmptySourceError,
    clean_column_names,
    conform,
    drift_report,
    read_delimited,
    read_parquet,
    reject_if_contains,
    typed_records,
    without_complex_columns,
)
from panelspark.sources.sinks import dated_output_path, latest_run, with_date_partitions, write_parquet, write_run


def test_conform_inserts_missing_and_drops_extra(spark):
    df = spark.createDataFrame([(1, "x", (5,))], "a int, extra string, s struct<p:int>")
    schema = StructType(
        [
            StructField("a", IntegerType()),
            StructField("missing", StringType()),
            StructField("s", StructType([StructField("p", IntegerType()), StructField("q", StringType())])),
        ]
    )
    row = conform(df, schema).collect()[0]
    assert row.a == 1 and row.missing is None and row.s.p == 5 and row.s.q is None


def test_empty_parquet_source_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], "a int").write.mode("overwrite").parquet(path)
    with pytest.raises(EmptySourceError):
        read_parquet(spark, path)


def write_text(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_each_file_has_its_own_separator_and_column_order(spark, tmp_path):
    # Values made up to hold the separators, quotes and line breaks that break rows apart.
    write_text(f"{tmp_path}/in/2024", "a.csv", 'id|total staff|(notes)\n1| 012 |"a,|""b""\nc"\n2||x,y,z\n')
    write_text(f"{tmp_path}/in/2024", "b.csv", 'notes,id\n"line\r\nbreak",3\n')
    write_text(f"{tmp_path}/in/2025", "c.csv", 'id,total staff,(notes)\n4,"",|\n')
    df = read_delimited(spark, f"{tmp_path}/in", keep_path=True)
    assert sorted(df.columns) == ["id", "notes", "source_file", "total_staff"]
    got = {r.id: (r.total_staff, r.notes, r.source_file.rsplit("/", 1)[-1]) for r in df.collect()}
    assert got == {
        "1": (" 012 ", 'a,|"b"\nc', "a.csv"), "2": (None, "x,y,z", "a.csv"), "3": (None, "line\r\nbreak", "b.csv"), "4": (None, "|", "c.csv"),
    }
    typed = read_delimited(spark, f"{tmp_path}/in", StructType([StructField("id", IntegerType()), StructField("notes", IntegerType()), StructField("other", StringType())]))
    assert sorted(map(tuple, typed.collect())) == [(i, None, None) for i in (1, 2, 3, 4)]


def test_export_folders_keep_their_relative_path(spark, tmp_path):
    write_text(f"{tmp_path}/in/2024/05", "a.csv", "id,last_logged_in\n1,12/31/2023\n")
    write_text(f"{tmp_path}/in/2024/06", "a.csv", "id|last_logged_in\n2|31/12/2023\n3|\n")
    assert write_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out") == ["2024/05", "2024/06"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/2024/05").collect()] == [("1", "31/12/2023")]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/2024/06").collect())) == [("2", None), ("3", None)]
    write_text(f"{tmp_path}/early", "a.csv", "worker_id,main_job_role\n1,8\n2,-1\n")
    with pytest.raises(Exception, match="holds the value -1"):
        read_exports(spark, f"{tmp_path}/early").count()


def test_reject_if_contains_raises_on_action(spark):
    df = spark.createDataFrame([("1",), ("-1",)], "role string")
    with pytest.raises(Exception):
        reject_if_contains(df, "role", "-1").collect()
    assert reject_if_contains(df, "absent", "-1").count() == 2


def test_json_records_fit_the_schema_at_every_depth(spark):
    # Made-up register records.
    lines = [
        '{"id": "a", "at": 1, "tags": ["old"]}',
        '{"at": 2, "new": {"x": 1}, "id": "a", "items": [null, {"name": "n", "more": true}], "own": {"parts": [null, {}], "code": 7}}',
        '{"id": null, "at": 9}', '{"at": 9}', '{"id": "b", "at": 1, "items": null}',
    ]
    item = "struct<name:string,size:int>"
    schema = spark.createDataFrame([], f"id string, at int, tags array<string>, items array<{item}>, own struct<parts:array<{item}>,note:string>").schema
    frame = spark.createDataFrame([(line,) for line in lines], "value string")
    got = {r.id: r.asDict(recursive=True) for r in typed_records(frame, schema, ["id"], ["at"]).collect()}
    nothing = {"name": None, "size": None}
    assert got == {
        "a": {"id": "a", "at": 2, "tags": [], "items": [nothing, {"name": "n", "size": None}], "own": {"parts": [nothing, nothing], "note": None}},
        "b": {"id": "b", "at": 1, "tags": [], "items": [], "own": {"parts": None, "note": None}},
    }
    drift = {(r.field, r.records, r.sample) for r in drift_report(frame, schema).collect()}
    assert drift == {("new", 1, '{"x":1}'), ("items.more", 1, "true"), ("own.code", 1, "7")}


def test_runs_follow_each_other(spark, tmp_path):
    assert latest_run(spark, str(tmp_path / "runs")) is None
    for n in range(11):
        folder = write_run(spark.createDataFrame([(n,)], "n int"), str(tmp_path / "runs"))
    assert folder.endswith("/run=11") and latest_run(spark, str(tmp_path / "runs")).first().n == 10


def test_without_complex_and_names(spark):
    df = spark.createDataFrame([(1, [1], "x")], "a int, b array<int>, `c d` string")
    assert without_complex_columns(df).columns == ["a", "c d"]
    assert clean_column_names(df).columns == ["a", "b", "c_d"]


def test_writer_skips_empty_and_pads_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    assert not write_parquet(spark.createDataFrame([], "d date"), path)
    df = with_date_partitions(spark.createDataFrame([(dt.date(2024, 3, 5),)], "d date"), "d")
    assert write_parquet(df, path, partition_cols=["year", "month", "day"])
    assert os.path.isdir(os.path.join(path, "year=2024", "month=03", "day=05"))
    assert dated_output_path("s3://b/p", "reg", "loc", dt.date(2024, 3, 5)).endswith(
        "year=2024/month=03/day=05/import_date=20240305"
    )
