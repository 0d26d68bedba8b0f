"""Every writing job writes what its query returns, and snapshots only once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelspark.plans import panel, registry, tables

from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(tables.TABLES))
def test_tables_hold_every_row(spark, tmp_path, name):
    job, partition = tables.TABLES[name]
    tables.write_job(spark, data_dir("odd"), name, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == job(spark, data_dir("odd")).count()
    assert partition is None or any(f.startswith(f"{partition}=") for f in os.listdir(tmp_path / "out"))


def test_written_snapshots_stay_as_they_are(spark, tmp_path):
    target = str(tmp_path / "snapshots")
    rows = registry.registry_full_snapshots(spark, data_dir("sf0.001"))
    months = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    # An earlier run that stopped half-way, with a mark to know its rows by.
    earlier = rows.where(F.col("snapshot_date").isin(months[:5])).withColumn("provider_id", F.lit("earlier"))
    earlier.write.partitionBy("snapshot_date").parquet(target)
    tables.write_job(spark, data_dir("sf0.001"), "registry_full_snapshots", target)
    written = spark.read.parquet(target)
    assert written.count() == rows.count()
    assert {r[0] for r in written.where("provider_id = 'earlier'").select("snapshot_date").distinct().collect()} == set(months[:5])


@pytest.mark.parametrize("name", sorted(tables.PAIRS))
def test_jobs_with_two_tables(spark, tmp_path, name):
    tables.write_job(spark, data_dir("sf0.001"), name, str(tmp_path))
    parts = {part: spark.read.parquet(str(tmp_path / part)).count() for part in tables.PAIRS[name](spark, data_dir("sf0.001"))}
    assert len(parts) == 2 and all(parts.values())
    if name == "coverage_merge":
        assert parts["full"] == panel.coverage_merge(spark, data_dir("sf0.001")).count() > parts["latest"]
