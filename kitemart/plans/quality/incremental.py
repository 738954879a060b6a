"""A daily event-count table kept current by incremental runs.

Each run takes the rows received after the last committed mark, up to a cutoff, and
stores through a commit log (see :mod:`kitemart.streaming.batchlog`):

* ``counts``  -- per (event_date, event_type) it touched: rows and newly seen users
* ``edge``    -- rows counted of the last instant it reached, since more rows of that instant
  may arrive later
* ``members`` -- the (event_date, event_type, user_id) triples first seen, partitioned by
  day so that a run reads back only the days it touches

and then a commit record with the received_at it reached. Only committed runs are read,
so a run stopped midway is ignored and its rows are taken again by the next run:
nothing is lost or counted twice, and no file is ever rewritten or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.streaming.batchlog import BatchLog

GROUP = ["event_date", "event_type"]
MEMBERS = "event_date date, event_type string, user_id bigint"
EDGE = "event_date date, event_type string, events bigint, received_at timestamp_ntz"
COUNTS = "event_date date, event_type string, events bigint, users bigint"


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _in_days(days: list):
    known = [d for d in days if d is not None]
    cond = F.col("event_date").isin(*known) if known else F.lit(False)
    return cond | F.col("event_date").isNull() if None in days else cond


class DailyEventCounts:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.log = BatchLog(spark, location)

    def commits(self) -> list:
        return self.log.records()

    def watermark(self):
        records = self.commits()
        return records[-1]["mark"] if records else None

    def run(self, events: DataFrame, cutoff=None) -> str | None:
        """Count the rows received since the last mark and up to ``cutoff`` (inclusive).

        The mark's own instant is read again, less the rows already counted for it.
        """
        records = self.commits()
        mark = records[-1]["mark"] if records else None
        batch = events
        if mark is not None:
            batch = batch.filter(F.col("received_at") >= F.lit(mark).cast("timestamp_ntz"))
        if cutoff is not None:
            batch = batch.filter(F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz"))
        batch = batch.select(F.to_date("timestamp").alias("event_date"), "event_type",
                             "user_id", "received_at").checkpoint(eager=True)
        reached = batch.agg(F.max("received_at")).first()[0]
        if reached is None:
            return mark
        run_no = (records[-1]["batch_id"] + 1) if records else 1
        members = (batch.filter(F.col("user_id").isNotNull())
                   .select(*GROUP, "user_id").distinct())
        # The days of one run: bounded by the time span its rows cover.
        days = [r[0] for r in batch.select("event_date").distinct().collect()]
        seen = self.log.read("members", MEMBERS).filter(_in_days(days))
        members = members.join(seen, _null_safe(members, seen, GROUP + ["user_id"]), "left_anti")
        members = members.checkpoint(eager=True)
        counted = self.log.read("edge", EDGE).filter(
            F.col("received_at") == F.lit(mark).cast("timestamp_ntz")).withColumn("events", -F.col("events"))
        fresh = batch.groupBy(*GROUP, "received_at").agg(F.count(F.lit(1)).alias("events"))
        fresh = (fresh.unionByName(counted).groupBy(*GROUP, "received_at").agg(F.sum("events").alias("events"))
                 .filter("events <> 0").checkpoint(eager=True))
        if fresh.isEmpty():
            return mark
        rows = fresh.groupBy(*GROUP).agg(F.sum("events").alias("events"))
        new_users = members.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("users"))
        delta = rows.join(new_users, _null_safe(rows, new_users, GROUP), "left").select(
            rows["event_date"], rows["event_type"], "events",
            F.coalesce("users", F.lit(0)).alias("users"))
        part = self.log.new_part(run_no)
        members.write.partitionBy("event_date").parquet(self.log.path(part, "members"))
        delta.write.parquet(self.log.path(part, "counts"))
        fresh.filter(F.col("received_at") == F.lit(reached)).write.parquet(self.log.path(part, "edge"))
        stamp = reached.isoformat(sep=" ")
        self.log.commit(run_no, part, stamp)
        return stamp

    def table(self) -> DataFrame:
        counts = self.log.read("counts", COUNTS)
        return counts.groupBy(*GROUP).agg(F.sum("events").cast("long").alias("events"),
                                          F.sum("users").cast("long").alias("users"))
