"""DataFrame builders of the warehouse tables.

Notation for one user id ``x``: ``T`` transactions, ``D`` transaction-date groups
(a NULL date is one group), ``E`` events, ``H`` (event_type, timestamp) groups with
NULLs included. ``A`` is the ad rows of both logs whose id is x's client_id,
``C = |A| * T``, ``G`` the timestamp groups of ``A`` when ``C > 0``, ``K = C + E``.
Primed values take x = the user's client_id. ``n+`` is ``max(1, n)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitemart.functions.expressions import (full_name, json_array_text, mean_of_three,
                                            week_start, year_difference)
from kitemart.operators.keys import assign_id_blocks, assign_ids, assign_ids_in_order
from kitemart.operators.skew import salted_join
from kitemart.sources.tables import WarehouseSources

AD_COLUMNS = ["id", "ads_id", "device_type", "device_id", "timestamp"]


def at_least_one(c: Column) -> Column:
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1)).cast("long")


def stacked_ads(src: WarehouseSources, with_platform: bool = False) -> DataFrame:
    """Both ad logs, row for row, optionally tagged with their platform."""
    fb = src.facebook.select(*AD_COLUMNS)
    ig = src.instagram.select(*AD_COLUMNS)
    if with_platform:
        fb = fb.withColumn("platform", F.lit("facebook"))
        ig = ig.withColumn("platform", F.lit("instagram"))
    return fb.unionByName(ig)


# ---------------------------------------------------------------- summaries

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL ``key`` value, as columns ``k_<name>`` and ``<name>``."""
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("k_" + name))
            .agg(F.count(F.lit(1)).alias(name)))


def transaction_summary(src: WarehouseSources) -> DataFrame:
    """Per user id: T, D, the latest date and whether a NULL date occurs."""
    return (src.transactions.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("T"),
                 (F.count_distinct("transaction_date")
                  + F.max(F.col("transaction_date").isNull().cast("int"))).alias("D"),
                 F.max("transaction_date").alias("max_date"),
                 F.bool_or(F.col("transaction_date").isNull()).alias("null_date")))


def event_summary(src: WarehouseSources) -> DataFrame:
    """Per user id: E, H and the event times the user fact needs.

    Events are first grouped by (user, type, timestamp); that grouping is spread by
    timestamp, so a user with a large share of all events does not load one task.
    """
    groups = (src.events.filter(F.col("user_id").isNotNull())
              .groupBy("user_id", "event_type", "timestamp")
              .agg(F.count(F.lit(1)).alias("n")))
    t = F.col("event_type")
    return (groups.groupBy("user_id")
            .agg(F.sum("n").alias("E"),
                 F.count(F.lit(1)).alias("H"),
                 F.max(F.when(~t.eqNullSafe("NULL"), F.col("timestamp"))).alias("x_max"),
                 F.max("timestamp").alias("ev_max"),
                 F.max(F.when(t == "login", F.col("timestamp"))).alias("login_max"),
                 F.bool_or(t.isNull() | (t != "login")).alias("non_login"),
                 F.sum(F.when(t == "conversion", F.col("n")).otherwise(0)).alias("conversions")))


def ad_client_summary(src: WarehouseSources) -> DataFrame:
    """Per client id of the ad logs: rows, timestamp groups, latest time, NULL time seen."""
    groups = (stacked_ads(src).filter(F.col("id").isNotNull())
              .groupBy("id", "timestamp").agg(F.count(F.lit(1)).alias("n")))
    return (groups.groupBy(F.col("id").alias("client"))
            .agg(F.sum("n").alias("ad_rows"),
                 F.count(F.lit(1)).alias("ad_groups"),
                 F.max("timestamp").alias("ad_max"),
                 F.bool_or(F.col("timestamp").isNull()).alias("ad_null")))


def client_weights(src: WarehouseSources) -> DataFrame:
    """Per client: w = sum of E+ over its users, conv = their conversion events."""
    ev = (src.events.filter(F.col("user_id").isNotNull()).groupBy("user_id")
          .agg(F.count(F.lit(1)).alias("E"),
               F.count_if(F.col("event_type") == "conversion").alias("conversions")))
    users = src.users.filter(F.col("client_id").isNotNull()).select("id", "client_id")
    return (users.join(ev, users["id"] == ev["user_id"], "left")
            .groupBy(F.col("client_id").alias("client"))
            .agg(F.sum(at_least_one(F.col("E"))).alias("w"),
                 F.sum(F.coalesce(F.col("conversions"), F.lit(0))).alias("conv")))


def weighted_ads(src: WarehouseSources, ads: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the summed weights and conversions of the clients of its ad rows (1 and
    0 for an unknown client). Ad rows are counted per client before they meet the weights."""
    counted = ads.groupBy("id", *keys).agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(client_weights(src), F.col("id") == F.col("client"), "left")
    return joined.groupBy(*keys).agg(
        F.sum(F.col("n") * F.coalesce("w", F.lit(1))).cast("long").alias("w"),
        F.sum(F.col("n") * F.coalesce("conv", F.lit(0))).cast("long").alias("conv"))


# ---------------------------------------------------------------- dimensions

def dim_ads(src: WarehouseSources) -> DataFrame:
    """Both ad logs stacked row for row, without client id or platform."""
    return stacked_ads(src).select("ads_id", "device_type", "device_id", "timestamp")


def dim_ads_keyed(src: WarehouseSources) -> DataFrame:
    """``dim_ads`` with a surrogate id 1..N, one per row, repeats included."""
    return assign_ids(dim_ads(src), "id")


def _client_ad_sources(src: WarehouseSources) -> DataFrame:
    """Per client: each ads_source text (Facebook ads_id then Instagram ads_id) and its
    number of (Facebook row, Instagram row) combinations."""
    fb = (src.facebook.filter(F.col("id").isNotNull()).groupBy("id", "ads_id")
          .agg(F.count(F.lit(1)).alias("nf")).withColumnRenamed("ads_id", "fb_ad"))
    ig = (src.instagram.filter(F.col("id").isNotNull()).groupBy("id", "ads_id")
          .agg(F.count(F.lit(1)).alias("ni")).withColumnRenamed("ads_id", "ig_ad"))
    pairs = fb.join(ig, "id", "full_outer")
    return (pairs.groupBy(F.col("id").alias("client"),
                          F.concat_ws("", F.col("fb_ad"), F.col("ig_ad")).alias("ads_source"))
            .agg(F.sum(F.coalesce(F.col("nf"), F.lit(1)) * F.coalesce(F.col("ni"), F.lit(1)))
                 .alias("ad_combos")))


def _user_profiles(src: WarehouseSources) -> DataFrame:
    """Per user and ads_source text, the user's columns and the copies of each of its events."""
    users = src.users
    ad_sources = _client_ad_sources(src)
    tx = (src.transactions.filter(F.col("user_id").isNotNull()).groupBy("user_id")
          .agg(F.count(F.lit(1)).alias("T")))
    base = users.join(ad_sources, users["client_id"] == ad_sources["client"], "left")
    base = base.join(tx, base["id"] == tx["user_id"], "left")
    return base.select(
        F.col("id").alias("uid"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "email", "gender",
        year_difference(F.col("register_date"), F.col("dob")).alias("age"),
        F.coalesce(F.col("ads_source"), F.lit("")).alias("ads_source"),
        (F.coalesce(F.col("ad_combos"), F.lit(1)) * at_least_one(F.col("T")))
        .cast("long").alias("profile_copies"))


def dim_user_weighted(src: WarehouseSources) -> DataFrame:
    """The rows of ``dim_user`` without ids, each with its number of copies."""
    profile = _user_profiles(src)
    events = src.events.filter(F.col("user_id").isNotNull()).select(
        "user_id", "event_type", "timestamp", "event_data")
    # One account may hold a large share of all events: its rows are salted over several
    # tasks when they exceed one task's share, and the profile rows repeated per salt.
    with_events = salted_join(events, profile, "user_id", "uid", "inner")
    active = events.select(F.col("user_id").alias("active")).distinct()
    without_events = profile.join(active, F.col("uid") == F.col("active"), "left_anti")
    cols = ["name", "email", "gender", "age", "ads_source"]
    matched = with_events.select(
        F.col("uid").alias("user_id"), *cols, "event_type", "timestamp", "event_data",
        F.col("profile_copies").alias("copies"))
    unmatched = without_events.select(
        F.col("uid").alias("user_id"), *cols,
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("string").alias("event_data"),
        F.col("profile_copies").alias("copies"))
    return matched.unionByName(unmatched)


def dim_user(src: WarehouseSources, rows_per_task: int = 5_000_000, chunk_copies: int = 10_000) -> DataFrame:
    """Each user combined with every one of its events, purchases and ad rows.

    Ids are given out in blocks, one for each profile row and all events of its user, before the
    events are joined: only source rows and profiles are shuffled or stored, not their combinations.
    The events of a user with more than ``rows_per_task`` output rows are dealt to several blocks.
    """
    profiles = _user_profiles(src)
    events = src.events.filter(F.col("user_id").isNotNull()).select("user_id", "event_type", "timestamp", "event_data")
    sizes = dim_user_fanout(src).filter(F.col("dim_rows") > rows_per_task).groupBy(F.col("user_id").alias("_hot")).agg(
        F.ceil(F.max("dim_rows") / rows_per_task).alias("_deals"))
    # At most one row for each ``rows_per_task`` rows of the result.
    events = events.join(F.broadcast(sizes), F.col("user_id") == F.col("_hot"), "left")
    deal = F.pmod(F.xxhash64("timestamp", "event_type", "event_data"), F.coalesce("_deals", F.lit(1)))
    events = events.withColumn("_deal", deal).drop("_hot", "_deals")
    counts = events.groupBy(F.col("user_id").alias("_user"), F.col("_deal").alias("_part_of")).agg(F.count(F.lit(1)).alias("_events"))

    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("profile_copies") - 1, F.lit(chunk_copies).cast("long")))
    blocks = profiles.withColumn("_first", first).withColumn(
        "_copies", F.least(F.lit(chunk_copies).cast("long"), F.col("profile_copies") - F.col("_first")))
    blocks = blocks.join(counts, F.col("uid") == F.col("_user"), "left").withColumn(
        "_size", F.col("_copies") * F.coalesce("_events", F.lit(1)))
    cols = ["name", "email", "gender", "age", "ads_source"]
    blocks = assign_id_blocks(blocks.select("uid", *cols, "_part_of", "_copies", "_size"), "_size", "_first_id")

    # Equal events are interchangeable, so a repeated task gives the same ids.
    inside = Window.partitionBy("user_id", "_deal").orderBy("timestamp", "event_type", "event_data")
    numbered = events.withColumn("_number", F.row_number().over(inside) - 1)
    rows = blocks.join(numbered, (F.col("uid") == F.col("user_id")) & (F.col("_part_of") == F.col("_deal")), "left")
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))
    rows = rows.withColumn("_copy", copy)
    event_id = F.col("_first_id") + F.coalesce("_number", F.lit(0)) * F.col("_copies") + F.col("_copy")
    return rows.select(event_id.cast("long").alias("id"), F.col("uid").alias("user_id"), *cols, "event_type", "timestamp", "event_data")


def dim_user_fanout(src: WarehouseSources) -> DataFrame:
    """Per user, the number of ``dim_user`` rows and the four counts behind it."""
    ev = _count_by(src.events, "user_id", "events")
    tx = _count_by(src.transactions, "user_id", "transactions")
    fb = _count_by(src.facebook, "id", "fb_rows")
    ig = _count_by(src.instagram, "id", "ig_rows")
    u = src.users.select("id", "client_id")
    u = u.join(ev, u["id"] == ev["k_events"], "left")
    u = u.join(tx, u["id"] == tx["k_transactions"], "left")
    u = u.join(fb, u["client_id"] == fb["k_fb_rows"], "left")
    u = u.join(ig, u["client_id"] == ig["k_ig_rows"], "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("events", "transactions", "fb_rows", "ig_rows")]
    out = u.select(F.col("id").alias("user_id"), *counts)
    dim_rows = (at_least_one(F.col("events")) * at_least_one(F.col("transactions"))
                * at_least_one(F.col("fb_rows")) * at_least_one(F.col("ig_rows")))
    return out.withColumn("dim_rows", dim_rows.cast("long"))


# ---------------------------------------------------------------- user fact

def _user_fact_inputs(src: WarehouseSources) -> DataFrame:
    """Each users row with its own summaries and the primed ones of its client_id."""
    users = src.users.select("id", "client_id", "register_date")
    # Each summary is joined twice (by the user's own id and by its client_id) with
    # different columns, which Spark would plan as two scans of the source; the
    # summaries, one row per id, are materialised once instead.
    tx = transaction_summary(src).checkpoint(eager=True)
    ev = event_summary(src).checkpoint(eager=True)
    ad = ad_client_summary(src)

    # Per user v: C, G and the ad times behind C (present only when v has transactions).
    v = users.join(tx, users["id"] == tx["user_id"], "left").drop("user_id")
    v = v.join(ad, v["client_id"] == ad["client"], "left")
    c_rows = F.coalesce(F.col("ad_rows"), F.lit(0)) * F.coalesce(F.col("T"), F.lit(0))
    per_v = v.select(
        F.col("id").alias("vid"),
        c_rows.cast("long").alias("C"),
        F.when(c_rows > 0, F.col("ad_groups")).otherwise(0).cast("long").alias("G"),
        F.when(c_rows > 0, F.col("ad_max")).alias("a_max"),
        F.when(c_rows > 0, F.col("ad_null")).otherwise(False).alias("a_null"))
    # Per id x over users and event ids: K = C + E and the latest time behind K.
    ev_k = ev.select(F.col("user_id").alias("eid"), F.col("E").alias("E_x"),
                     F.col("ev_max").alias("ev_max_x"))
    kx = per_v.join(ev_k, per_v["vid"] == ev_k["eid"], "full_outer").select(
        F.coalesce("vid", "eid").alias("x"),
        F.coalesce("C", F.lit(0)).alias("C_p"),
        F.coalesce("G", F.lit(0)).alias("G_p"),
        "a_max",
        F.coalesce("a_null", F.lit(False)).alias("a_null"),
        (F.coalesce("C", F.lit(0)) + F.coalesce("E_x", F.lit(0))).cast("long").alias("K_p"),
        F.greatest("a_max", "ev_max_x").alias("k_max"))

    u = users.join(tx, users["id"] == tx["user_id"], "left").drop("user_id")
    u = u.join(ev, u["id"] == ev["user_id"], "left").drop("user_id")
    u = u.join(kx, u["client_id"] == kx["x"], "left")
    return u


def user_fact_columns(u: DataFrame) -> DataFrame:
    T_, E_ = F.coalesce("T", F.lit(0)), F.coalesce("E", F.lit(0))
    Dp, Hp = at_least_one(F.col("D")), at_least_one(F.col("H"))
    C_p, K_p = F.coalesce("C_p", F.lit(0)), F.coalesce("K_p", F.lit(0))
    Gp = at_least_one(F.col("G_p"))
    total_tx = (T_ * Gp * Hp).cast("long")
    total_ads = (C_p * Dp * Hp + K_p * Dp * Gp * Hp).cast("long")
    total_ev = (E_ * Dp * Gp).cast("long")
    reg = F.col("register_date").cast("timestamp_ntz")
    last_login = F.greatest(
        F.col("login_max"),
        F.when((E_ == 0) | F.coalesce("non_login", F.lit(False)), reg))
    last_activity = F.greatest(F.col("x_max"), _fallback_activity(reg, T_, C_p))
    return u.select(
        F.col("id").alias("user_id"),
        last_login.alias("last_login"),
        last_activity.alias("last_activity"),
        total_tx.alias("total_transactions"),
        total_ads.alias("total_ads_clicks"),
        total_ev.alias("total_events"),
        mean_of_three(total_tx + total_ads + total_ev).alias("engagement_score"))


def _fallback_activity(reg: Column, T_: Column, C_p: Column) -> Column:
    """The registration-or-fallback part of last activity, in the source warehouse's order."""
    after_ads = F.when((C_p == 0) | F.coalesce("a_null", F.lit(False)),
                       F.coalesce(F.col("k_max"), F.col("ev_max")))
    after_tx = F.when((T_ == 0) | F.coalesce("null_date", F.lit(False)),
                      F.greatest(F.col("a_max"), after_ads))
    return F.when(reg.isNotNull(), reg).otherwise(
        F.greatest(F.col("max_date").cast("timestamp_ntz"), after_tx))


def fact_user_performance(src: WarehouseSources) -> DataFrame:
    """One row per user: last login, last activity, three totals and engagement score."""
    return user_fact_columns(_user_fact_inputs(src))


def user_last_activity(src: WarehouseSources) -> DataFrame:
    """The last_activity column of the user fact, on its own."""
    return fact_user_performance(src).select("user_id", "last_activity")


# ---------------------------------------------------------------- ad facts

def fact_ads_performance(src: WarehouseSources) -> DataFrame:
    """Per ad: distinct click times per exact device type, conversions, impressions."""
    ads = stacked_ads(src)
    devices = {"Desktop": "total_clicks_desktop", "Android": "total_clicks_android", "IOS": "total_clicks_ios"}
    # One row per click time first: the distinct counts then become plain conditional
    # counts, with no row-copying Expand for three distinct aggregates.
    times = (ads.filter(F.col("timestamp").isNotNull() & F.col("device_type").isin(*devices))
             .select("ads_id", "device_type", "timestamp").distinct())
    clicks = times.groupBy("ads_id").agg(
        *[F.count_if(F.col("device_type") == device).alias(name) for device, name in devices.items()])
    totals = weighted_ads(src, ads, ["ads_id"]).select(
        "ads_id", F.col("conv").alias("total_converted"), F.col("w").alias("total_impressions"))
    # Stacked instead of joined, so that rows without an ad id stay one group.
    per_ad = totals.unionByName(clicks, allowMissingColumns=True).groupBy("ads_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
          for name in [*devices.values(), "total_converted", "total_impressions"]])
    return assign_ids(per_ad, "ad_id")


def fact_weekly_ads_performance(src: WarehouseSources) -> DataFrame:
    """Per week, ad and exact device type: weighted clicks (equal to impressions)."""
    keys = ["week_start_date", "ads_id", "device_type"]
    ads = stacked_ads(src).withColumn("week_start_date", week_start(F.col("timestamp")))
    weekly = weighted_ads(src, ads, keys).select(
        *keys, F.col("w").alias("total_clicks"), F.col("w").alias("total_impressions"))
    return assign_ids(weekly, "ad_id")


# ---------------------------------------------------------------- daily event fact

def daily_event_long(src: WarehouseSources) -> DataFrame:
    """Per day, event type and distinct payload: its number of ``dim_user`` rows.

    Each event of a users row appears ``T+ * Fb+ * Ig+`` times in ``dim_user``.
    """
    tx = _count_by(src.transactions, "user_id", "transactions")
    fb = _count_by(src.facebook, "id", "fb_rows")
    ig = _count_by(src.instagram, "id", "ig_rows")
    u = src.users.select("id", "client_id")
    u = (u.join(tx, u["id"] == tx["k_transactions"], "left")
         .join(fb, u["client_id"] == fb["k_fb_rows"], "left")
         .join(ig, u["client_id"] == ig["k_ig_rows"], "left"))
    fanout = u.select(F.col("id").alias("uid"),
                      (at_least_one(F.col("transactions")) * at_least_one(F.col("fb_rows"))
                       * at_least_one(F.col("ig_rows"))).alias("m"))
    events = src.events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                               & F.col("event_data").isNotNull())
    pre = (events.groupBy("user_id", F.to_date("timestamp").alias("event_date"),
                          "event_type", "event_data")
           .agg(F.count(F.lit(1)).alias("n")))
    joined = pre.join(fanout, pre["user_id"] == fanout["uid"], "inner")
    return (joined.groupBy("event_date", "event_type", "event_data")
            .agg(F.sum(F.col("n") * F.col("m")).cast("long").alias("copies")))


def daily_event_long_from_dim(dim: DataFrame, user_fact: DataFrame) -> DataFrame:
    """The same long form, computed from a stored ``dim_user`` and user fact."""
    keep = user_fact.select(F.col("user_id").alias("uid"))
    rows = dim.filter(F.col("event_type").isNotNull() & F.col("event_data").isNotNull())
    rows = rows.join(keep, rows["user_id"] == keep["uid"], "left_semi")
    return (rows.groupBy(F.to_date("timestamp").alias("event_date"), "event_type",
                         "event_data")
            .agg(F.count(F.lit(1)).alias("copies")))


def daily_fact_from_long(long_form: DataFrame, task_bytes: int = 32 << 20) -> DataFrame:
    """Fold the long form into one row per day and type with the JSON array of payloads.

    There are enough tasks for each to write about ``task_bytes`` of arrays.
    """
    # Read twice below (keys and payloads), so computed once.
    long_form = long_form.checkpoint(eager=True)
    # Ids follow ascending day with undated rows last, the order the fact is listed in. They are
    # given to the keys alone, so that finished arrays are not moved again.
    keys = assign_ids_in_order(long_form.select("event_date", "event_type").distinct(),
                               ["event_date", "event_type"], "id", nulls_last=True)
    keys = keys.select("id", F.col("event_date").alias("_date"), F.col("event_type").alias("_type"))
    numbered = long_form.join(keys, F.col("event_date").eqNullSafe(F.col("_date")) & (F.col("event_type") == F.col("_type")))
    text_bytes = long_form.agg(F.sum((F.octet_length("event_data") + 2) * F.col("copies"))).first()[0] or 0
    numbered = numbered.repartition(1 + text_bytes // task_bytes, "id")
    grouped = numbered.groupBy("id", "event_date", "event_type").agg(
        F.sum("copies").cast("long").alias("total_events"),
        F.collect_list(F.struct("event_data", "copies")).alias("_payloads"))
    # Repeats are written as text, so the array holds each payload once.
    repeated = F.transform(F.array_sort(F.col("_payloads")), lambda p: F.concat(
        F.repeat(F.concat(p["event_data"], F.lit(", ")), p["copies"].cast("int") - 1), p["event_data"]))
    return grouped.select("id", "event_date", "event_type", "total_events",
                          json_array_text(repeated).alias("event_data"))


def fact_daily_event_performance(src: WarehouseSources) -> DataFrame:
    return daily_fact_from_long(daily_event_long(src))
