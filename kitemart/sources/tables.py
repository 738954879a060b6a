"""Declared schemas of the source tables and readers that apply them.

Sources are stored one Parquet dataset per table under a root folder, as
``<root>/<table>.parquet``. Reading with a declared schema keeps jobs independent of
schema inference and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("client_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("register_date", T.DateType()),
])

USER_TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
])

USER_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("event_data", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType(), False),
])

AD_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ads_id", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

COUNTRY_PAGES = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

GEOCODE_RESPONSES = T.StructType([
    T.StructField("query", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType(), False),
    T.StructField("shape", T.StringType()),
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
    T.StructField("h", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType(), False),
])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "user_transactions": USER_TRANSACTIONS,
    "user_events": USER_EVENTS,
    "facebook_ads": AD_LOG,
    "instagram_ads": AD_LOG,
    "country_pages": COUNTRY_PAGES,
    "geocode_responses": GEOCODE_RESPONSES,
    "shapes": SHAPES,
}

WAREHOUSE_SOURCES = ("users", "user_events", "user_transactions", "facebook_ads", "instagram_ads")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class WarehouseSources:
    """The five raw inputs of the marketing warehouse."""

    users: DataFrame
    events: DataFrame
    transactions: DataFrame
    facebook: DataFrame
    instagram: DataFrame


def warehouse_sources(spark: SparkSession, root: str) -> WarehouseSources:
    return WarehouseSources(
        users=read_table(spark, root, "users"),
        events=read_table(spark, root, "user_events"),
        transactions=read_table(spark, root, "user_transactions"),
        facebook=read_table(spark, root, "facebook_ads"),
        instagram=read_table(spark, root, "instagram_ads"),
    )
