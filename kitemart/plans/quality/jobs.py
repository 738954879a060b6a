"""Entry points of the source checks and event clean-up jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.plans.quality import builders as B
from kitemart.plans.quality.incremental import DailyEventCounts
from kitemart.session import fresh_location, prepare
from kitemart.sources.tables import WAREHOUSE_SOURCES, read_table, warehouse_sources


def source_profile_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return B.source_profile({name: read_table(spark, root, name) for name in WAREHOUSE_SOURCES})


def primary_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return B.primary_key_report(read_table(spark, root, "users"),
                                read_table(spark, root, "shapes"),
                                read_table(spark, root, "country_pages"))


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    s = warehouse_sources(prepare(spark), root)
    return B.orphan_references(s.users, s.events, s.transactions, s.facebook, s.instagram)


def quarantine_events(spark: SparkSession, events: DataFrame, users: DataFrame,
                      target: str) -> tuple[str, str]:
    """Write the valid rows to ``<target>/events_clean`` and the rest, with their
    reason, to ``<target>/events_quarantine``; return both locations."""
    reasons = B.event_reasons(events, users).checkpoint(eager=True)
    clean, bad = f"{target}/events_clean", f"{target}/events_quarantine"
    reasons.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean)
    reasons.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(bad)
    return clean, bad


def event_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    s = warehouse_sources(prepare(spark), root)
    _, bad = quarantine_events(spark, s.events, s.users, fresh_location(spark, "quarantine"))
    return spark.read.parquet(bad)


def event_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    path = fresh_location(spark, "events_dedup")
    B.event_dedup(read_table(spark, root, "user_events")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def late_events_job(spark: SparkSession, root: str) -> DataFrame:
    return B.late_events(read_table(prepare(spark), root, "user_events"))


def event_payload_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return B.event_payload_keys(read_table(prepare(spark), root, "user_events"))


def daily_conversion_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_conversion_revenue(read_table(prepare(spark), root, "user_events"))


def incremental_daily_events_job(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Bring a new daily-count table up to date in ``runs`` successive runs, each taking
    the rows received in the next slice of arrival time, and return the table."""
    prepare(spark)
    events = read_table(spark, root, "user_events")
    table = DailyEventCounts(spark, fresh_location(spark, "daily_counts"))
    micros = F.unix_micros(F.col("received_at").cast("timestamp")).cast("double")
    probs = [i / runs for i in range(1, runs)]
    cuts = events.select(micros.alias("us")).approxQuantile("us", probs, 0.01) if probs else []
    epoch = dt.datetime(1970, 1, 1)
    for us in cuts:
        table.run(events, (epoch + dt.timedelta(microseconds=int(us))).isoformat(sep=" "))
    table.run(events)
    return table.table()
