"""Builders of the approximate reports.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a relative
standard deviation of 1%, quantiles use ``percentile_approx`` whose rank error is at
most 1/accuracy, and samples use a seeded Bernoulli draw per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.operators.sessions import previous_time
from kitemart.plans.warehouse.builders import stacked_ads
from kitemart.sources.tables import WarehouseSources

RSD = 0.01
ACCURACY = 10_000


def ad_reach_approx(src: WarehouseSources, rsd: float = RSD) -> DataFrame:
    ads = stacked_ads(src)
    return ads.groupBy("ads_id").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_approx"),
        F.approx_count_distinct("id", rsd).cast("double").alias("clients_approx"))


def daily_active_users_approx(events: DataFrame, rsd: float = RSD) -> DataFrame:
    ev = events.filter(F.col("timestamp").isNotNull())
    return ev.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_approx"))


def event_gap_quantiles_approx(events: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    rows = previous_time(events.select("user_id", "event_type", "timestamp"), "user_id",
                         "timestamp")
    gaps = rows.filter(F.col("_prev").isNotNull()).select(
        "event_type", ((F.col("_us") - F.col("_prev")) / F.lit(1_000_000.0)).alias("gap"))
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    out = gaps.groupBy("event_type").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
    return out.select("event_type", "gaps", *[F.col("q")[i].alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def event_sample_stratified(events: DataFrame, fraction: float = 0.01,
                            seed: int | None = 42) -> DataFrame:
    """Keep each row with probability ``fraction``; a stratum left empty keeps one row.

    The draw is ``rand(seed)``, which is fixed per partition and row, so a recomputed
    task draws the same rows. The fallback row of a stratum is the one with the
    smallest draw, found by an aggregation that combines map-side.
    """
    cols = events.columns
    drawn = events.withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    kept = drawn.filter(F.col("_u") < fraction)
    per_stratum = drawn.groupBy("event_type").agg(
        F.min(F.struct("_u", *[F.col(c) for c in cols if c != "event_type"])).alias("_first"),
        F.min("_u").alias("_min_u"))
    fallback = per_stratum.filter(F.col("_min_u") >= fraction).select(
        "event_type", "_first.*").drop("_u")
    return kept.select(*cols).unionByName(fallback.select(*cols))


def top_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users behind at least ``share`` of all rows, with their row counts.

    Counts are exact (a map-side-combined aggregation), which meets any error bound. The
    log is read once: the row total is the sum of the counts.
    """
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    out = counts.filter(F.col("user_id").isNotNull() & (F.col("n") >= F.lit(total * share)))
    return out.select("user_id", F.col("n").cast("double").alias("events_approx"))
