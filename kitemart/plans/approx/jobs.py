"""Entry points of the approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitemart.plans.approx import builders as B
from kitemart.session import prepare
from kitemart.sources.tables import read_table, warehouse_sources


def ad_reach_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_reach_approx(warehouse_sources(prepare(spark), root))


def daily_active_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_active_users_approx(read_table(prepare(spark), root, "user_events"))


def event_gap_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return B.event_gap_quantiles_approx(read_table(prepare(spark), root, "user_events"))


def event_sample_stratified_job(spark: SparkSession, root: str) -> DataFrame:
    return B.event_sample_stratified(read_table(prepare(spark), root, "user_events"))


def top_users_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return B.top_users(read_table(prepare(spark), root, "user_events"))
