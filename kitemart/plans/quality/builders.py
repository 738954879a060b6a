"""Builders of the source checks and event clean-up jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.functions.expressions import json_is_valid, json_text_kind, json_value
from kitemart.operators.keys import foreign_key_check, primary_key_check

EVENT_KEY = ["user_id", "event_type", "timestamp", "event_data"]


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, distinct non-NULL values and repeated rows.

    An empty table has a row of zeros for each column.
    """
    out = None
    for name, df in tables.items():
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns])).alias("cell")).select("cell.*")
        per_col = cells.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_distinct("value").alias("distinct_values"))
        names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        per_col = names.join(per_col, "column_name", "left").fillna(0, ["rows", "nulls", "distinct_values"])
        # Repeated whole rows of the table: one scalar, attached as a literal.
        repeated = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0))).first()[0]
        part = per_col.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls",
                              "distinct_values", F.lit(repeated).cast("long").alias("repeated_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def primary_key_report(users: DataFrame, shapes: DataFrame, pages: DataFrame) -> DataFrame:
    """Repeated or NULL keys of users(id), shapes(shape_id), country_pages(url, fetched_at)."""
    u = primary_key_check(users, ["id"]).select(
        F.lit("users").alias("table_name"), F.col("id").cast("string").alias("key_text"), "rows")
    s = primary_key_check(shapes, ["shape_id"]).select(
        F.lit("shapes").alias("table_name"), F.col("shape_id").cast("string").alias("key_text"),
        "rows")
    p = primary_key_check(pages, ["url", "fetched_at"]).select(
        F.lit("country_pages").alias("table_name"),
        F.concat(F.col("url"), F.lit(" "),
                 F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("key_text"),
        "rows")
    return u.unionByName(s).unionByName(p)


def orphan_references(users: DataFrame, events: DataFrame, transactions: DataFrame,
                      facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    checks = [("user_transactions", "user_id", transactions, "id"),
              ("user_events", "user_id", events, "id"),
              ("facebook_ads", "id", facebook, "client_id"),
              ("instagram_ads", "id", instagram, "client_id")]
    out = None
    for table, col, child, parent_col in checks:
        bad = foreign_key_check(child, col, users, parent_col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows")
        out = bad if out is None else out.unionByName(bad)
    return out


def event_reasons(events: DataFrame, users: DataFrame) -> DataFrame:
    """Every event row with the first reason that bars it from the warehouse, or NULL."""
    known = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_known"))
    rows = events.join(known, events["user_id"] == known["_uid"], "left")
    payload_bad = F.col("event_data").isNotNull() & ~json_is_valid(F.col("event_data"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(F.col("event_type").isNull(), F.lit("null_type"))
              .when(F.col("timestamp").isNull(), F.lit("null_time"))
              .when(payload_bad, F.lit("bad_payload")))
    return rows.select(*events.columns, reason.alias("reason"))


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per distinct event with its first arrival and number of deliveries."""
    return events.groupBy(*EVENT_KEY).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))


def late_events(events: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    ev = events.filter(F.col("timestamp").isNotNull())
    delay = (F.unix_micros(F.col("received_at").cast("timestamp"))
             - F.unix_micros(F.col("timestamp").cast("timestamp"))) / F.lit(1_000_000.0)
    ev = ev.withColumn("delay", delay)
    out = ev.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > lag_seconds).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def event_payload_keys(events: DataFrame) -> DataFrame:
    """Top-level JSON keys per event type with the JSON kind of their values."""
    v = events.select("event_type", json_value(F.col("event_data")).alias("v"))
    objects = v.filter(F.col("v").isNotNull()).select(
        "event_type", F.col("v").try_cast("map<string,variant>").alias("m"))
    objects = objects.filter(F.col("m").isNotNull())
    kv = objects.select("event_type", F.explode("m").alias("json_key", "value"))
    return kv.groupBy("event_type", "json_key", json_text_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"))


def daily_conversion_revenue(events: DataFrame) -> DataFrame:
    """Revenue per day and currency from distinct conversion events' payloads."""
    conv = (events.filter((F.col("event_type") == "conversion") & F.col("timestamp").isNotNull())
            .select(*EVENT_KEY).distinct())
    v = conv.withColumn("v", json_value(F.col("event_data")))
    obj = v.withColumn("m", F.col("v").try_cast("map<string,variant>"))
    amount_v = F.col("m")["amount"]
    kind = json_text_kind(amount_v)
    as_text = F.try_variant_get(amount_v, "$", "string")
    plain = as_text.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    amount = (F.when(kind == "number", F.try_variant_get(amount_v, "$", "decimal(38,10)"))
              .when((kind == "string") & plain, as_text.try_cast("decimal(38,10)")))
    currency_v = F.col("m")["currency"]
    currency = F.when(json_text_kind(currency_v) == "string",
                      F.try_variant_get(currency_v, "$", "string"))
    rows = obj.select(F.to_date("timestamp").alias("event_date"), currency.alias("currency"),
                      amount.alias("amount"))
    return rows.groupBy("event_date", "currency").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_if(F.col("amount").isNull()).alias("unpriced"))
