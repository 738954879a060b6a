"""Forgetting people: every source written anew without the rows of those who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.plans.users.identity import with_address
from kitemart.sources.sinks import exists, new_run_id, publish, write_new
from kitemart.sources.tables import WarehouseSources


class RowsLeft(RuntimeError):
    """A written table still holds rows of an erased person and was not published."""


def erased_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The users named by ``requests`` (id) and all that share an address with one of them: (id, client_id)."""
    known = with_address(users).select("id", "client_id", "address")
    asking = known.join(requests.select("id").distinct(), "id", "left_semi")
    same = known.join(asking.select("address").filter("address is not null").distinct(), "address", "left_semi")
    return asking.unionByName(same).select("id", "client_id").distinct()


def erase_people(spark: SparkSession, src: WarehouseSources, requests: DataFrame, target: str) -> DataFrame:
    """Write all sources to ``target`` without the people who ask to be forgotten, and count what was removed.

    Ads go if their client belongs to erased users only. Other rows stay as they are. Each table is written aside,
    checked for rows that should be gone, and then published by a rename. After a stop, the same call goes on with the
    tables that are missing. The erased ids are kept only in Spark's checkpoint folder, never in the output.

    Returns (table_name, rows_before, rows_removed, rows_kept), one row per table.
    """
    erased = erased_users(src.users, requests).checkpoint()
    staying = src.users.join(erased.select("id"), "id", "left_anti").filter("client_id is not null")
    clients = erased.filter("client_id is not null").join(staying.select("client_id").distinct(), "client_id", "left_anti")
    ids = erased.select(F.col("id").alias("_gone"))
    clients = clients.select(F.col("client_id").alias("_gone")).distinct().checkpoint()
    tables = [("users", src.users, "id", ids), ("user_events", src.events, "user_id", ids),
              ("user_transactions", src.transactions, "user_id", ids),
              ("facebook_ads", src.facebook, "id", clients), ("instagram_ads", src.instagram, "id", clients)]
    report = []
    for name, rows, key, gone in tables:
        path = f"{target.rstrip('/')}/{name}.parquet"
        if not exists(spark, path):
            staged = f"{target.rstrip('/')}/_staging/{new_run_id()}/{name}"
            write_new(rows.join(gone, F.col(key) == F.col("_gone"), "left_anti"), staged)
            if not spark.read.parquet(staged).join(gone, F.col(key) == F.col("_gone"), "left_semi").isEmpty():
                raise RowsLeft(name)
            publish(spark, staged, path)
        before, kept = rows.count(), spark.read.parquet(path).count()
        report.append((name, before, before - kept, kept))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_kept long")
