"""Workers followed from one export to the next."""

from __future__ import annotations

import datetime as dt

from panelspark.plans.turnover import workplace_turnover
from panelspark.sources.worker import UNKNOWN_ROLE, resolve_unknown_roles


def test_turnover_shuffles_a_workers_records_once(spark):
    days = [dt.date(year, 3, 1) for year in (2022, 2023, 2024)]
    records = [(1, "a", days[0]), (1, "a", days[0]), (1, "b", days[1]), (2, "a", days[0]), (2, "a", days[1]), (3, "b", days[0]), (3, "b", days[2])]
    out = workplace_turnover(spark.createDataFrame(records, "worker_id long, establishment_id string, import_date date"))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(worker_id") == 1
    counts = {(r.establishment_id, r.import_date.year): (r.workers, r.stayers, r.movers, r.leavers, r.joiners) for r in out.collect()}
    assert counts == {("a", 2022): (2, 1, 1, 0, 0), ("b", 2022): (1, 0, 0, 1, 1), ("b", 2023): (1, 0, 0, 1, 1)}


def test_unknown_roles_are_resolved_over_all_partitions(spark):
    records = [(1, dt.date(2023, 3, 1), "8"), (1, dt.date(2024, 3, 1), UNKNOWN_ROLE), (2, dt.date(2023, 3, 1), UNKNOWN_ROLE)]
    out = resolve_unknown_roles(spark.createDataFrame(records, "worker_id long, import_date date, main_job_role string"))
    assert "REPARTITION_BY_NUM" in out._jdf.queryExecution().executedPlan().toString()
    assert [(r.worker_id, r.main_job_role) for r in out.collect()] == [(1, "8"), (1, "8")]
