"""Builders of the ad-log reports. Both logs are stacked row for row with a platform tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitemart.functions.expressions import week_start
from kitemart.operators.components import connected_components
from kitemart.operators.lookahead import next_value
from kitemart.plans.warehouse.builders import stacked_ads
from kitemart.sources.tables import WarehouseSources

COUNTED_DEVICE_TYPES = ["Desktop", "Android", "IOS"]  # the exact values the click counts match


def ad_reach(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src)
    return ads.groupBy("ads_id").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("id").alias("clients"),
        F.count_distinct("device_id").alias("devices"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def ad_platform_split(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src, with_platform=True).filter(F.col("timestamp").isNotNull())
    out = ads.groupBy("ads_id", week_start(F.col("timestamp")).alias("week_start")).agg(
        F.count_if(F.col("platform") == "facebook").alias("fb_rows"),
        F.count_if(F.col("platform") == "instagram").alias("ig_rows"))
    return out.withColumn("both", (F.col("fb_rows") > 0) & (F.col("ig_rows") > 0))


def ad_frequency_per_client(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src).filter(F.col("id").isNotNull() & F.col("ads_id").isNotNull())
    return ads.groupBy("ads_id", F.col("id").alias("client_id")).agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct(F.to_date("timestamp")).alias("days"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def device_sharing(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src).filter(F.col("device_id").isNotNull() & F.col("id").isNotNull())
    pairs = ads.groupBy("device_id", "id").agg(F.count(F.lit(1)).alias("n"))
    per_device = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("clients"),
        F.sort_array(F.collect_list("id")).alias("client_ids"),
        F.sum("n").alias("rows"))
    return per_device.filter(F.col("clients") >= 2)


def hourly_ad_activity(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src).filter(F.col("timestamp").isNotNull())
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return ads.groupBy(hour.alias("hour_start"), "ads_id", "device_type").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct("timestamp").alias("distinct_times"),
        F.count_distinct("device_id").alias("devices"))


def weekly_exposures(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src).filter(F.col("timestamp").isNotNull() & F.col("ads_id").isNotNull())
    return ads.groupBy("ads_id", week_start(F.col("timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("exposures"))


def weekly_ads_rolling(src: WarehouseSources) -> DataFrame:
    weekly = weekly_exposures(src)
    day = F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date"))
    last_four = Window.partitionBy("ads_id").orderBy(day).rangeBetween(-21, 0)
    return weekly.withColumn("rolling_4w", F.sum("exposures").over(last_four))


def top_ads_per_week(src: WarehouseSources, k: int = 3) -> DataFrame:
    weekly = weekly_exposures(src)
    rank = Window.partitionBy("week_start").orderBy(F.desc("exposures"), F.asc("ads_id"))
    ranked = weekly.withColumn("rank", F.row_number().over(rank))
    return ranked.filter(F.col("rank") <= k).select("week_start", "rank", "ads_id", "exposures")


def device_type_audit(src: WarehouseSources) -> DataFrame:
    ads = stacked_ads(src, with_platform=True)
    out = ads.groupBy("platform", "device_type").agg(F.count(F.lit(1)).alias("rows"))
    counted = F.coalesce(F.col("device_type").isin(*COUNTED_DEVICE_TYPES), F.lit(False))
    return out.withColumn("counted", counted)


def client_households(src: WarehouseSources) -> DataFrame:
    users = src.users.filter(F.col("client_id").isNotNull())
    members = users.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.sort_array(F.collect_list("id")).alias("member_ids"))
    own = src.users.select(F.col("id").alias("own_id"))
    fb = (src.facebook.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("fb_id"))
          .agg(F.count(F.lit(1)).alias("fb_rows")))
    ig = (src.instagram.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("ig_id"))
          .agg(F.count(F.lit(1)).alias("ig_rows")))
    out = (members.join(own, members["client_id"] == own["own_id"], "left")
           .join(fb, F.col("client_id") == F.col("fb_id"), "left")
           .join(ig, F.col("client_id") == F.col("ig_id"), "left"))
    return out.select("client_id", "members", "member_ids",
                      F.col("own_id").isNotNull().alias("own_user"),
                      F.coalesce("fb_rows", F.lit(0)).alias("fb_rows"),
                      F.coalesce("ig_rows", F.lit(0)).alias("ig_rows"))


def ad_audience_overlap(src: WarehouseSources, ads_per_block: int = 256) -> DataFrame:
    """Pairs of ads that reached a common client, with the sizes of both audiences and their Jaccard overlap.

    Clients with the same set of ads are counted first, and each distinct set is paired once. Large sets are cut into
    blocks of ads and dealt out again before they are paired, so no task makes all pairs of a busy client.
    """
    seen = (stacked_ads(src).filter(F.col("id").isNotNull() & F.col("ads_id").isNotNull())
            .select("id", "ads_id").distinct())
    audiences = seen.groupBy("ads_id").agg(F.count(F.lit(1)).alias("clients"))
    sets = (seen.groupBy("id").agg(F.array_sort(F.collect_list("ads_id")).alias("ads"))
            .filter(F.size("ads") > 1).groupBy("ads").agg(F.count(F.lit(1)).alias("clients")))
    blocks = F.transform(F.sequence(F.lit(1), F.size("ads"), F.lit(ads_per_block)),
                         lambda first: F.slice("ads", first, ads_per_block))
    halves = sets.select("clients", blocks.alias("blocks")).select("clients", "blocks", F.posexplode("blocks").alias("i", "a"))
    halves = halves.select("clients", "a", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("b"))
    pairs = (halves.repartition("a", "b").select("clients", "b", F.explode("a").alias("ads_a"))
             .select("clients", "ads_a", F.explode("b").alias("ads_b")).filter("ads_a < ads_b")
             .groupBy("ads_a", "ads_b").agg(F.sum("clients").alias("shared_clients")))
    a, b = (audiences.select(F.col("ads_id").alias(f"ads_{x}"), F.col("clients").alias(f"clients_{x}")) for x in "ab")
    out = pairs.join(a, "ads_a").join(b, "ads_b")
    either = F.col("clients_a") + F.col("clients_b") - F.col("shared_clients")
    return out.select("ads_a", "ads_b", "clients_a", "clients_b", "shared_clients",
                      (F.col("shared_clients") / either).alias("overlap"))


# ---------------------------------------------------------------- attribution

def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct (user_id, event_type, timestamp, event_data)."""
    return events.select("user_id", "event_type", "timestamp", "event_data").distinct()


def last_touch_attribution(src: WarehouseSources, window_days: int = 7,
                           bucket_seconds: int = 3600) -> DataFrame:
    """Credit each conversion to the latest ad row of the user's client in the window.

    An as-of lookup without a range join: touches and conversions are bucketed by time
    per client. A conversion takes the latest touch before it in its own bucket, or
    else the latest touch of all earlier buckets, carried forward by a window over the
    small per-bucket summary. A client with many rows is spread over its buckets.
    """
    conv = distinct_events(src.events).filter(
        (F.col("event_type") == "conversion") & F.col("timestamp").isNotNull())
    users = src.users.select(F.col("id").alias("uid"), "client_id")
    conv = conv.join(users, conv["user_id"] == users["uid"], "inner").select(
        F.col("client_id").alias("client"), F.col("timestamp").alias("t"))
    touches = stacked_ads(src, with_platform=True).filter(
        F.col("id").isNotNull() & F.col("ads_id").isNotNull() & F.col("timestamp").isNotNull())
    # Per client and time, the touch that wins a tie: smallest ads_id, then facebook.
    best_at = (touches.groupBy(F.col("id").alias("client"), F.col("timestamp").alias("t"))
               .agg(F.min(F.struct("ads_id", "platform")).alias("ad")))

    def bucket(c):
        return F.floor(F.unix_micros(F.col(c).cast("timestamp")) / (bucket_seconds * 1_000_000))

    best_at = best_at.withColumn("b", bucket("t"))
    conv_b = conv.withColumn("b", bucket("t"))
    # Latest touch inside each (client, bucket), then carried over earlier buckets.
    per_bucket = best_at.groupBy("client", "b").agg(
        F.max(F.struct("t", "ad")).alias("last"))
    conv_buckets = conv_b.select("client", "b").distinct().withColumn(
        "last", F.lit(None).cast(per_bucket.schema["last"].dataType))
    timeline = (per_bucket.unionByName(conv_buckets)
                .groupBy("client", "b").agg(F.max("last").alias("last")))
    earlier = Window.partitionBy("client").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = timeline.select("client", "b", F.max("last").over(earlier).alias("prev"))
    # In-bucket lookup: touches sort before a conversion at the same time.
    rows = (best_at.select("client", "b", "t", F.lit(0).alias("kind"), "ad")
            .unionByName(conv_b.select("client", "b", "t", F.lit(1).alias("kind"),
                                       F.lit(None).cast(best_at.schema["ad"].dataType)
                                       .alias("ad"))))
    upto = Window.partitionBy("client", "b").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("in_bucket", F.last(
        F.when(F.col("kind") == 0, F.struct("t", "ad")), ignorenulls=True).over(upto))
    conv_rows = rows.filter(F.col("kind") == 1)
    conv_rows = conv_rows.join(carried, ["client", "b"], "left")
    chosen = F.coalesce(F.col("in_bucket"), F.col("prev"))
    in_window = chosen["t"] >= F.col("t") - F.expr(f"INTERVAL {window_days} DAYS")
    credited = conv_rows.select(F.when(in_window, chosen["ad"]).alias("win"))
    return credited.groupBy(F.col("win.ads_id").alias("ads_id"),
                            F.col("win.platform").alias("platform")).agg(
        F.count(F.lit(1)).alias("conversions"))


def ad_exposure_to_conversion_lag(src: WarehouseSources, accuracy: int = 10_000) -> DataFrame:
    """Per ad, how many of its exposures a conversion followed, and percentiles of the hours in between.

    An exposure's conversion is the next one by any user of its client, at the same time or however much later. A percentile
    is one of the ad's lags, with a rank off by at most 1 / ``accuracy`` of them.
    """
    users = src.users.select("id", "client_id").filter(F.col("client_id").isNotNull())
    conversions = (src.events.filter((F.col("event_type") == "conversion") & F.col("timestamp").isNotNull())
                   .select("user_id", "timestamp").distinct())
    conversions = (conversions.join(users, F.col("user_id") == F.col("id"))
                   .select(F.col("client_id").alias("client"), F.col("timestamp").alias("t")).distinct())
    exposures = stacked_ads(src).filter(
        F.col("id").isNotNull() & F.col("ads_id").isNotNull() & F.col("timestamp").isNotNull())
    # At equal times an exposure comes first, so that the conversion follows it.
    rows = (exposures.select(F.col("id").alias("client"), F.col("timestamp").alias("t"), F.lit(0).alias("kind"), "ads_id",
                             F.lit(None).cast("timestamp_ntz").alias("converted_at"))
            .unionByName(conversions.select("client", "t", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("ads_id"),
                                            F.col("t").alias("converted_at"))))
    followed = next_value(rows, ["client"], ["t", "kind"], "converted_at", "next").filter("kind = 0")
    micros = F.unix_micros(F.col("next").cast("timestamp")) - F.unix_micros(F.col("t").cast("timestamp"))
    lags = followed.select("ads_id", (micros / 3_600_000_000).alias("lag"))
    shares = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = lags.groupBy("ads_id").agg(F.count(F.lit(1)).alias("exposures"), F.count("lag").alias("converted"), shares.alias("p"))
    return out.select("ads_id", "exposures", "converted",
                      *[F.get("p", F.lit(i)).alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- identity graph

def identity_components(spark: SparkSession, src: WarehouseSources) -> DataFrame:
    """Connected components of the client-device graph of the ad logs.

    Each device links its clients to the smallest of them, so links grow with the log's rows
    and not with the square of a device's clients.
    """
    ads = stacked_ads(src)
    edges = (ads.filter(F.col("id").isNotNull() & F.col("device_id").isNotNull())
             .select(F.col("id").alias("client"), "device_id").distinct())
    edges = edges.checkpoint(eager=True)
    clients = (src.users.select(F.col("client_id").alias("client"))
               .unionByName(ads.select(F.col("id").alias("client")))
               .filter(F.col("client").isNotNull()).distinct())
    first = edges.groupBy("device_id").agg(F.min("client").alias("b"))
    found = connected_components(edges.join(first, "device_id").select(F.col("client").alias("a"), "b"))
    labels = (clients.join(found, F.col("client") == F.col("node"), "left")
              .select("client", F.coalesce("component", "client").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_clients"))
    dev_sizes = (edges.join(labels, "client").select("label", "device_id").distinct()
                 .groupBy("label").agg(F.count(F.lit(1)).alias("component_devices")))
    out = (labels.join(sizes, "label").join(dev_sizes, "label", "left"))
    return out.select(F.col("client").alias("client_id"), F.col("label").alias("component_id"),
                      "component_clients",
                      F.coalesce("component_devices", F.lit(0)).cast("long")
                      .alias("component_devices"))
