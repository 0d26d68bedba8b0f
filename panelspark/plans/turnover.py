"""Following care workers from one yearly export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import parse_compact_date
from panelspark.session import spread
from panelspark.sources.worker import read_worker_records


def workplace_turnover(records: DataFrame) -> DataFrame:
    """How many workers each workplace kept, lost and won by the following export.

    ``records`` has ``worker_id``, ``establishment_id`` and ``import_date`` (a
    date); repeated rows count once.  Workplaces that are missing from one of
    two exports in a row have no row for them: they sent nothing, which doesn't
    mean that their staff left.
    """
    dates = records.select("import_date").distinct().where("import_date is not null")
    order = Window.orderBy("import_date")
    steps = dates.select("import_date", F.lead("import_date").over(order).alias("_next"), F.lag("import_date").over(order).alias("_previous"))

    # A record counts for the step from its export and for the step to it.  All records of a worker are in one
    # partition, so that they are shuffled once.
    def step(start: str, end: str, side: int):
        return F.struct(F.col(start).alias("import_date"), F.col(end).alias("next_import_date"), F.lit(side).alias("_side"))

    both = F.array(step("import_date", "_next", 0), step("_previous", "import_date", 1))
    places = spread(records.select("worker_id", "establishment_id", "import_date"), "worker_id").join(F.broadcast(steps), "import_date")
    worker = Window.partitionBy("worker_id", "import_date")
    per_place = (
        places.select("worker_id", "establishment_id", F.inline(both))
        .where("import_date is not null and next_import_date is not null")
        .groupBy("worker_id", "import_date", "next_import_date", "establishment_id")
        .agg((F.min("_side") == 0).alias("_now"), (F.max("_side") == 1).alias("_then"))
        .withColumn("_anywhere", F.max("_then").over(worker))
    )
    here, there = F.col("_now"), F.col("_then")
    counted = per_place.groupBy("establishment_id", "import_date", "next_import_date").agg(
        F.count_if(here).alias("workers"),
        F.count_if(here & there).alias("stayers"),
        F.count_if(here & ~there & F.col("_anywhere")).alias("movers"),
        F.count_if(here & ~F.col("_anywhere")).alias("leavers"),
        F.count_if(~here).alias("joiners"),
    )
    in_both = (F.col("workers") > 0) & (F.col("stayers") + F.col("joiners") > 0)
    return counted.where(in_both).withColumn("turnover_rate", (F.col("movers") + F.col("leavers")) / F.col("workers"))


def worker_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    records = read_worker_records(spark, base_dir)
    return workplace_turnover(records.select("worker_id", "establishment_id", parse_compact_date("import_date").alias("import_date")))
