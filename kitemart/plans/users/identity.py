"""People behind the user rows: one person for all users with the same e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.plans.users.builders import normalized_email
from kitemart.sources.sinks import new_run_id, write_manifest, write_new
from kitemart.sources.tables import WarehouseSources

FIRST_KNOWN = ["client_id", "first_name", "last_name", "gender", "dob"]


def with_address(users: DataFrame) -> DataFrame:
    """``users`` with ``address``: the e-mail without outer white space in lower case, NULL if nothing is left."""
    return users.withColumn("address", F.nullif(normalized_email(F.col("email")), F.lit("")))


def user_map(users: DataFrame) -> DataFrame:
    """Every users id with the id that stands for its person: the smallest with the same address."""
    known = with_address(users).select("id", "address")
    people = known.filter(F.col("address").isNotNull()).groupBy("address").agg(F.min("id").alias("first_id"))
    return known.join(people, "address", "left").select("id", F.coalesce("first_id", "id").alias("user_id"))


def people(users: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per person: the number of its accounts, its address and earliest registration, and for each other
    column the value of its smallest id that has one."""
    rows = with_address(users).join(ids, "id")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.min("address").alias("email"), F.min("register_date").alias("register_date"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c) for c in FIRST_KNOWN])


def moved(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with the person's id in ``user_id``. Unknown and NULL ids stay.

    Only the ids that change are looked up, so most rows and the busiest users meet no partner.
    """
    changed = ids.filter("id <> user_id").select(F.col("id").alias("_old"), F.col("user_id").alias("_new"))
    joined = rows.join(changed, F.col("user_id") == F.col("_old"), "left")
    return joined.select(*[F.coalesce("_new", "user_id").alias(c) if c == "user_id" else c for c in rows.columns])


def merge_users(spark: SparkSession, src: WarehouseSources, target: str) -> DataFrame:
    """Merge users with the same address and move their events and purchases to the person's id.

    Writes ``user_map``, ``user_events``, ``user_transactions`` and ``people`` to a new folder under ``target``, and a
    manifest with their row counts last. Returns the people with the number of their events and purchases.
    """
    run = f"{target.rstrip('/')}/{new_run_id()}"
    write_new(user_map(src.users), f"{run}/user_map")
    ids = spark.read.parquet(f"{run}/user_map")
    write_new(moved(src.events, ids), f"{run}/user_events")
    write_new(moved(src.transactions, ids), f"{run}/user_transactions")
    persons = people(src.users, ids)
    for table, name in (("user_events", "events"), ("user_transactions", "transactions")):
        counts = (spark.read.parquet(f"{run}/{table}").groupBy(F.col("user_id").alias("_id"))
                  .agg(F.count(F.lit(1)).alias(name)))
        persons = (persons.join(counts, F.col("user_id") == F.col("_id"), "left").drop("_id")
                   .withColumn(name, F.coalesce(name, F.lit(0))))
    write_new(persons, f"{run}/people")
    tables = ["user_map", "user_events", "user_transactions", "people"]
    write_manifest(spark, run, [(t, spark.read.parquet(f"{run}/{t}").count()) for t in tables])
    return spark.read.parquet(f"{run}/people")


def cart_recovery_audience(src: WarehouseSources) -> DataFrame:
    """People whose latest ``add_to_cart`` is later than their latest conversion, or who never converted.

    They are named only by the SHA-256 digest of their address. Events are reduced to two times per user before they meet
    the addresses.
    """
    def latest(kind: str):
        return F.max(F.when(F.col("event_type") == kind, F.col("timestamp")))

    per_user = (src.events.filter(F.col("event_type").isin("add_to_cart", "conversion") & F.col("user_id").isNotNull())
                .groupBy("user_id").agg(latest("add_to_cart").alias("added"), latest("conversion").alias("converted")))
    addresses = with_address(src.users).select("id", "address").filter(F.col("address").isNotNull())
    per_person = (per_user.join(addresses, F.col("user_id") == F.col("id")).groupBy("address")
                  .agg(F.max("added").alias("last_added"), F.max("converted").alias("converted")))
    open_carts = per_person.filter("last_added > converted or (last_added is not null and converted is null)")
    return open_carts.select(F.sha2(F.col("address").cast("binary"), 256).alias("email_sha256"), "last_added")


def export_cart_recovery_audience(spark: SparkSession, src: WarehouseSources, target: str) -> DataFrame:
    """Write the audience to a new folder under ``target``, without addresses, names or ids, and read it back."""
    path = f"{target.rstrip('/')}/{new_run_id()}"
    write_new(cart_recovery_audience(src), path)
    return spark.read.parquet(path)
