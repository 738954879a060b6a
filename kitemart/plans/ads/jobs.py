"""Entry points of the ad-log reports, reading sources from ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitemart.plans.ads import builders as B
from kitemart.session import checkpoint_root, prepare
from kitemart.sources.tables import warehouse_sources


def _src(spark: SparkSession, root: str):
    return warehouse_sources(prepare(spark), root)


def ad_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_reach(_src(spark, root))


def ad_platform_split_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_platform_split(_src(spark, root))


def ad_frequency_per_client_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_frequency_per_client(_src(spark, root))


def device_sharing_job(spark: SparkSession, root: str) -> DataFrame:
    return B.device_sharing(_src(spark, root))


def hourly_ad_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return B.hourly_ad_activity(_src(spark, root))


def weekly_ads_rolling_job(spark: SparkSession, root: str) -> DataFrame:
    return B.weekly_ads_rolling(_src(spark, root))


def top_ads_per_week_job(spark: SparkSession, root: str) -> DataFrame:
    return B.top_ads_per_week(_src(spark, root))


def device_type_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return B.device_type_audit(_src(spark, root))


def client_households_job(spark: SparkSession, root: str) -> DataFrame:
    return B.client_households(_src(spark, root))


def last_touch_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return B.last_touch_attribution(_src(spark, root))


def ad_audience_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_audience_overlap(_src(spark, root))


def ad_exposure_to_conversion_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return B.ad_exposure_to_conversion_lag(_src(spark, root))


def identity_components_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return B.identity_components(spark, _src(spark, root))
