"""One time-ordered history for each user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitemart.operators.keys import assign_ids_in_order
from kitemart.plans.ads.builders import distinct_events
from kitemart.sources.tables import WarehouseSources

KINDS = ["registration", "facebook_ad", "instagram_ad", "event", "purchase"]


def user_timeline(src: WarehouseSources) -> DataFrame:
    """Every registration, ad, event and purchase of each user, numbered in the order of time.

    A client's ads belong to all of its users. Repeated deliveries of an event count once, repeated ads and purchases
    each time; entries without a time are left out. Ties follow the order of ``KINDS``, then detail and payload.

    Entries are sorted over all users at once and a user's numbers start at its first entry, so no task sorts all
    entries of a busy user.
    """
    none = F.lit(None).cast("string")

    def entries(rows: DataFrame, kind: str, time: str, detail: Column = none, payload: Column = none) -> DataFrame:
        return rows.filter(F.col(time).isNotNull()).select(
            F.col("of_user").alias("user_id"), F.col(time).cast("timestamp_ntz").alias("happened_at"),
            F.lit(KINDS.index(kind)).alias("kind"), detail.alias("detail"), payload.alias("payload"))

    users = src.users.select(F.col("id").alias("of_user"), F.col("client_id").alias("of_client"), "register_date")
    parts = [entries(users, "registration", "register_date")]
    for kind, ads in (("facebook_ad", src.facebook), ("instagram_ad", src.instagram)):
        parts.append(entries(ads.join(users, F.col("id") == F.col("of_client")), kind, "timestamp", F.col("ads_id")))
    own = F.col("user_id") == F.col("of_user")
    events = distinct_events(src.events).join(users, own)
    parts.append(entries(events, "event", "timestamp", F.col("event_type"), F.col("event_data")))
    parts.append(entries(src.transactions.join(users, own), "purchase", "transaction_date"))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    numbered = assign_ids_in_order(together, ["user_id", "happened_at", "kind", "detail", "payload"], "n")
    firsts = numbered.groupBy(F.col("user_id").alias("_user")).agg(F.min("n").alias("first"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return numbered.join(firsts, F.col("user_id") == F.col("_user")).select(
        "user_id", (F.col("n") - F.col("first") + 1).alias("seq"), "happened_at", F.get(names, "kind").alias("kind"),
        "detail", "payload")
