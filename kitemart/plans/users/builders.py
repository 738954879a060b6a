"""Builders of the user, purchase and event reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitemart.functions.expressions import (json_text_kind, json_value, mean_of_three, month_start,
                                            strip_text, week_start, year_difference)
from kitemart.operators.lookahead import next_value
from kitemart.operators.sessions import session_numbers, sessionize
from kitemart.plans.warehouse.builders import stacked_ads
from kitemart.sources.tables import WarehouseSources

EVENT_TYPES = ["page_view", "click", "login", "add_to_cart", "conversion", "logout", "search"]


def seconds_between(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / F.lit(1_000_000.0)


def normalized_email(col: Column) -> Column:
    return F.lower(strip_text(col))


def monthly_registrations(src: WarehouseSources) -> DataFrame:
    users = src.users.filter(F.col("register_date").isNotNull())
    return users.groupBy(month_start(F.col("register_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count("client_id").alias("with_client"),
        F.count_distinct("client_id").alias("clients"))


def age_gender_profile(src: WarehouseSources) -> DataFrame:
    age = year_difference(F.col("register_date"), F.col("dob"))
    band = (F.floor(age / 10) * 10).cast("int")
    return src.users.groupBy("gender", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("users"))


def email_domain_counts(src: WarehouseSources) -> DataFrame:
    email = normalized_email(F.col("email"))
    users = src.users.select(email.alias("email")).filter(
        F.col("email").isNotNull() & F.col("email").contains("@"))
    return users.groupBy(F.substring_index("email", "@", -1).alias("domain")).agg(
        F.count(F.lit(1)).alias("users"), F.count_distinct("email").alias("distinct_emails"))


def duplicate_emails(src: WarehouseSources) -> DataFrame:
    users = src.users.select("id", normalized_email(F.col("email")).alias("email")).filter(
        F.col("email").isNotNull() & (F.col("email") != ""))
    out = users.groupBy("email").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("user_ids"))
    return out.filter(F.col("users") >= 2)


def monthly_transactions(src: WarehouseSources) -> DataFrame:
    tx = src.transactions.filter(F.col("transaction_date").isNotNull())
    known = src.users.select(F.col("id").alias("uid"), F.lit(True).alias("known"))
    tx = tx.join(known, tx["user_id"] == known["uid"], "left")
    return tx.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("buyers"),
        F.count_if(F.col("user_id").isNotNull() & F.col("known").isNull())
        .alias("unknown_user_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"))


def event_weekday_hour(src: WarehouseSources) -> DataFrame:
    ev = src.events.filter(F.col("timestamp").isNotNull())
    return ev.groupBy((F.weekday("timestamp") + 1).alias("weekday"),
                      F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def daily_active_users(src: WarehouseSources) -> DataFrame:
    ev = src.events.filter(F.col("timestamp").isNotNull())
    return ev.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def event_type_pivot(src: WarehouseSources) -> DataFrame:
    ev = src.events.filter(F.col("user_id").isNotNull())
    t = F.col("event_type")
    known = F.coalesce(t.isin(*EVENT_TYPES), F.lit(False))
    return ev.groupBy("user_id").agg(
        *[F.count_if(t == name).alias(name) for name in EVENT_TYPES],
        F.count_if(~known).alias("other"),
        F.count(F.lit(1)).alias("total"))


def user_first_last_seen(src: WarehouseSources) -> DataFrame:
    ev = (src.events.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("e_uid"))
          .agg(F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event")))
    tx = (src.transactions.filter(F.col("user_id").isNotNull())
          .groupBy(F.col("user_id").alias("t_uid"))
          .agg(F.min("transaction_date").alias("first_purchase"),
               F.max("transaction_date").alias("last_purchase")))
    ads = (stacked_ads(src).filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("client"))
           .agg(F.min("timestamp").alias("first_ad"), F.max("timestamp").alias("last_ad")))
    u = src.users.select("id", "client_id")
    u = (u.join(ev, u["id"] == ev["e_uid"], "left").join(tx, u["id"] == tx["t_uid"], "left")
         .join(ads, u["client_id"] == ads["client"], "left"))
    return u.select(F.col("id").alias("user_id"), "first_event", "last_event",
                    "first_purchase", "last_purchase", "first_ad", "last_ad")


def inactive_users(src: WarehouseSources) -> DataFrame:
    # One row per active user: the right side of an anti join can't be split when one is hot.
    active = (src.events.select(F.col("user_id").alias("active"))
              .unionByName(src.transactions.select(F.col("user_id").alias("active"))).distinct())
    u = src.users.join(active, F.col("id") == F.col("active"), "left_anti")
    return u.select(F.col("id").alias("user_id"), "register_date", "email")


def transaction_gaps(src: WarehouseSources) -> DataFrame:
    tx = src.transactions.filter(F.col("user_id").isNotNull()
                                 & F.col("transaction_date").isNotNull())
    out = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("transaction_date").alias("purchase_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))
    span = F.datediff("last_date", "first_date").cast("double")
    return out.withColumn("mean_gap_days", F.when(
        F.col("purchase_days") > 1, span / (F.col("purchase_days") - 1)))


def user_sessions(src: WarehouseSources, gap_seconds: int = 1800) -> DataFrame:
    return sessions_of(src.events, gap_seconds)


def sessions_of(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    rows = sessionize(events.select("user_id", "event_type", "timestamp"), "user_id",
                      "timestamp", gap_seconds)
    return rows.groupBy("user_id", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "login").alias("logins"),
        F.count_if(F.col("event_type") == "conversion").alias("conversions"))


def login_to_conversion(src: WarehouseSources) -> DataFrame:
    ev = src.events.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    logins = (ev.filter(F.col("event_type") == "login").groupBy("user_id")
              .agg(F.min("timestamp").alias("first_login")))
    conv = ev.filter(F.col("event_type") == "conversion").select(
        F.col("user_id").alias("c_uid"), F.col("timestamp").alias("c_ts"))
    # Conversions come down to one row per user before the outer join.
    first = (conv.join(logins, F.col("c_uid") == F.col("user_id")).filter("c_ts >= first_login")
             .groupBy("c_uid").agg(F.min("c_ts").alias("first_conversion")))
    out = (logins.join(first, F.col("user_id") == F.col("c_uid"), "left")
           .select("user_id", "first_login", "first_conversion"))
    return out.withColumn("hours_to_convert", F.when(
        F.col("first_conversion").isNotNull(),
        seconds_between(F.col("first_conversion"), F.col("first_login")) / 3600.0))


def weekly_retention(src: WarehouseSources) -> DataFrame:
    cohort = src.users.filter(F.col("register_date").isNotNull()).select(
        F.col("id").alias("uid"), week_start(F.col("register_date")).alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (src.events.filter(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", week_start(F.col("timestamp")).alias("activity_week"))
              .distinct())
    joined = active.join(cohort, active["user_id"] == cohort["uid"], "inner")
    weeks_after = (F.datediff("activity_week", "cohort_week") / 7).cast("int")
    out = joined.groupBy("cohort_week", weeks_after.alias("weeks_after")).agg(
        F.count_distinct("user_id").alias("active_users"))
    return out.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_after", "active_users", "cohort_size")


def user_engagement_direct(src: WarehouseSources) -> DataFrame:
    """Plain per-user totals, as the warehouse's comments describe the user fact."""
    ev = (src.events.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("e_uid"))
          .agg(F.count(F.lit(1)).alias("total_events"),
               F.max(F.when(F.col("event_type") == "login", F.col("timestamp"))).alias("login"),
               F.max("timestamp").alias("ev_max")))
    tx = (src.transactions.filter(F.col("user_id").isNotNull())
          .groupBy(F.col("user_id").alias("t_uid"))
          .agg(F.count(F.lit(1)).alias("total_transactions"),
               F.max("transaction_date").alias("tx_max")))
    ads = (stacked_ads(src).filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("client"))
           .agg(F.count(F.lit(1)).alias("total_ads_clicks"), F.max("timestamp").alias("ad_max")))
    u = src.users.select("id", "client_id", "register_date")
    u = (u.join(ev, u["id"] == ev["e_uid"], "left").join(tx, u["id"] == tx["t_uid"], "left")
         .join(ads, u["client_id"] == ads["client"], "left"))
    tt = F.coalesce("total_transactions", F.lit(0))
    ta = F.coalesce("total_ads_clicks", F.lit(0))
    te = F.coalesce("total_events", F.lit(0))
    reg = F.col("register_date").cast("timestamp_ntz")
    return u.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("login"), reg).alias("last_login"),
        F.greatest(reg, F.col("tx_max").cast("timestamp_ntz"), F.col("ad_max"),
                   F.col("ev_max")).alias("last_activity"),
        tt.alias("total_transactions"), ta.alias("total_ads_clicks"), te.alias("total_events"),
        mean_of_three(tt + ta + te).alias("engagement_score"))


def session_conversion_rate(src: WarehouseSources, gap_seconds: int = 1800) -> DataFrame:
    """Per day of session start: sessions, sessions holding a conversion, and their share."""
    sessions = sessions_of(src.events, gap_seconds)
    out = sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("conversions") > 0).alias("converting_sessions"))
    return out.withColumn("conversion_rate", F.col("converting_sessions") / F.col("sessions"))


def page_flow(src: WarehouseSources, gap_seconds: int = 1800) -> DataFrame:
    """Where visitors go next from each page within a session; NULL where they leave.

    A session ends after ``gap_seconds`` without any event. Repeated deliveries of a view count once.
    """
    views = src.events.filter((F.col("event_type") == "page_view") & F.col("user_id").isNotNull()
                              & F.col("timestamp").isNotNull()).select("user_id", "timestamp", "event_data").distinct()
    # One step for each value, so that each payload is parsed once. Pages are filtered once they are stored.
    data = views.select("user_id", "timestamp", json_value(F.col("event_data")).alias("data"))
    found = data.select("user_id", "timestamp", json_text_kind(F.col("data")).alias("kind"),
                        F.try_variant_get("data", "$.page", "variant").alias("page"))
    is_text = (F.col("kind") == "object") & (json_text_kind(F.col("page")) == "string")
    pages = found.select("user_id", "timestamp", F.when(is_text, F.try_variant_get("page", "$", "string")).alias("page"))
    views = pages.checkpoint().filter(F.col("page").isNotNull()).join(
        session_numbers(src.events, "user_id", "timestamp", gap_seconds), ["user_id", "timestamp"])
    steps = next_value(views, ["user_id", "session_no"], ["timestamp", "page"], "page", "next_page")
    per_user = steps.groupBy("page", "next_page", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("page", "next_page").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("users"))


def warehouse_reconciliation(src: WarehouseSources) -> DataFrame:
    """Per user, the user fact's totals beside the plain totals and how much each is inflated.

    A ratio is NULL when the plain total is 0.
    """
    from kitemart.plans.warehouse.builders import fact_user_performance
    fact = fact_user_performance(src).select(
        "user_id", F.col("total_transactions").alias("fact_transactions"),
        F.col("total_ads_clicks").alias("fact_ads_clicks"),
        F.col("total_events").alias("fact_events"))
    plain = user_engagement_direct(src).select(
        "user_id", F.col("total_transactions").alias("plain_transactions"),
        F.col("total_ads_clicks").alias("plain_ads_clicks"),
        F.col("total_events").alias("plain_events"))
    out = fact.join(plain, "user_id")
    for m in ("transactions", "ads_clicks", "events"):
        out = out.withColumn(f"{m}_inflation", F.when(
            F.col(f"plain_{m}") > 0, F.col(f"fact_{m}") / F.col(f"plain_{m}")))
    return out
