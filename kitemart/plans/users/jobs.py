"""Entry points of the user and event reports, reading ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitemart.plans.users import builders as B
from kitemart.plans.users import identity, timeline
from kitemart.session import fresh_location, prepare
from kitemart.sources.tables import warehouse_sources


def monthly_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    return B.monthly_registrations(warehouse_sources(prepare(spark), root))


def age_gender_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return B.age_gender_profile(warehouse_sources(prepare(spark), root))


def email_domain_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return B.email_domain_counts(warehouse_sources(prepare(spark), root))


def duplicate_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return B.duplicate_emails(warehouse_sources(prepare(spark), root))


def monthly_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return B.monthly_transactions(warehouse_sources(prepare(spark), root))


def event_weekday_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return B.event_weekday_hour(warehouse_sources(prepare(spark), root))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_active_users(warehouse_sources(prepare(spark), root))


def event_type_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return B.event_type_pivot(warehouse_sources(prepare(spark), root))


def user_first_last_seen_job(spark: SparkSession, root: str) -> DataFrame:
    return B.user_first_last_seen(warehouse_sources(prepare(spark), root))


def inactive_users_job(spark: SparkSession, root: str) -> DataFrame:
    return B.inactive_users(warehouse_sources(prepare(spark), root))


def transaction_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return B.transaction_gaps(warehouse_sources(prepare(spark), root))


def user_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return B.user_sessions(warehouse_sources(prepare(spark), root))


def login_to_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return B.login_to_conversion(warehouse_sources(prepare(spark), root))


def weekly_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return B.weekly_retention(warehouse_sources(prepare(spark), root))


def user_engagement_direct_job(spark: SparkSession, root: str) -> DataFrame:
    return B.user_engagement_direct(warehouse_sources(prepare(spark), root))


def session_conversion_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return B.session_conversion_rate(warehouse_sources(prepare(spark), root))


def page_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return B.page_flow(warehouse_sources(prepare(spark), root))


def user_merge_job(spark: SparkSession, root: str) -> DataFrame:
    src = warehouse_sources(prepare(spark), root)
    return identity.merge_users(spark, src, fresh_location(spark, "user-merge"))


def cart_recovery_audience_job(spark: SparkSession, root: str) -> DataFrame:
    src = warehouse_sources(prepare(spark), root)
    return identity.export_cart_recovery_audience(spark, src, fresh_location(spark, "cart-recovery"))


def user_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return timeline.user_timeline(warehouse_sources(prepare(spark), root))


def warehouse_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return B.warehouse_reconciliation(warehouse_sources(prepare(spark), root))
