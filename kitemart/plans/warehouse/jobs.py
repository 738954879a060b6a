"""Entry points of the warehouse jobs, reading sources from ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.operators.keys import foreign_key_check, has_unique_ids, primary_key_check
from kitemart.plans.warehouse import builders as B
from kitemart.session import fresh_location, prepare
from kitemart.sources.sinks import new_run_id, publish, write_manifest, write_new
from kitemart.sources.tables import WarehouseSources, warehouse_sources


def _src(spark: SparkSession, root: str) -> WarehouseSources:
    return warehouse_sources(prepare(spark), root)


def dim_user_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dim_user(_src(spark, root))


def dim_ads_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dim_ads(_src(spark, root))


def dim_ads_keyed_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dim_ads_keyed(_src(spark, root))


def dim_user_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dim_user_fanout(_src(spark, root))


def fact_user_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return B.fact_user_performance(_src(spark, root))


def user_last_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return B.user_last_activity(_src(spark, root))


def fact_ads_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return B.fact_ads_performance(_src(spark, root))


def fact_weekly_ads_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return B.fact_weekly_ads_performance(_src(spark, root))


def fact_daily_event_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return B.fact_daily_event_performance(_src(spark, root))


def daily_event_payloads_long_job(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_event_long(_src(spark, root))


# ---------------------------------------------------------------- materialisation

TABLE_KEYS = {
    "dim_user": [["id"]],
    "dim_ads": [],
    "fact_user_performance": [["user_id"]],
    "fact_ads_performance": [["ad_id"], ["ads_id"]],
    "fact_daily_event_performance": [["id"], ["event_date", "event_type"]],
    "fact_weekly_ads_performance": [["ad_id"], ["week_start_date", "ads_id", "device_type"]],
}


class KeyViolation(RuntimeError):
    """A table failed its primary- or foreign-key check and was not written."""


def _null_safe_unique(df: DataFrame, keys: list[str]) -> bool:
    """True when no two rows share the key (NULLs equal to NULLs)."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1).isEmpty()


def _check_keys(name: str, df: DataFrame) -> None:
    for keys in TABLE_KEYS[name]:
        if keys in (["id"], ["ad_id"]):
            if not has_unique_ids(df, keys[0]):
                raise KeyViolation(f"{name}: key {keys} has NULL or repeated values")
        elif keys == ["user_id"]:
            bad = primary_key_check(df, keys)
            if not bad.isEmpty():
                raise KeyViolation(f"{name}: key {keys} has NULL or repeated values")
        elif not _null_safe_unique(df, keys):
            raise KeyViolation(f"{name}: grouping key {keys} is repeated")


def build_warehouse(spark: SparkSession, src: WarehouseSources, target: str,
                    run_id: str | None = None) -> tuple[str, DataFrame]:
    """Materialise the six warehouse tables under ``<target>/<run id>/<table>``.

    Every table is computed once into ``<run>/_staging/<table>``, key-checked there, and
    only then published under its name by a rename; a failed check raises
    :class:`KeyViolation` and the table never appears under its name. The daily fact is built from the stored ``dim_user`` and user fact.
    A manifest with the row counts is written last, so a stopped run is recognisable
    and a rerun writes a complete new set with every table's rows exactly once.
    Returns the run folder and the manifest rows.
    """
    run_path = f"{target.rstrip('/')}/{run_id or new_run_id()}"
    counts: list[tuple[str, int]] = []

    def store(name: str, df: DataFrame) -> DataFrame:
        staging = f"{run_path}/_staging/{name}"
        write_new(df, staging)
        staged = spark.read.parquet(staging)
        _check_keys(name, staged)
        if name == "fact_user_performance":
            orphans = foreign_key_check(staged, "user_id", src.users, "id")
            if not orphans.isEmpty():
                raise KeyViolation("fact_user_performance.user_id not in users.id")
        path = f"{run_path}/{name}"
        publish(spark, staging, path)
        stored = spark.read.parquet(path)
        counts.append((name, stored.count()))
        return stored

    dim_user = store("dim_user", B.dim_user(src))
    store("dim_ads", B.dim_ads(src))
    user_fact = store("fact_user_performance", B.fact_user_performance(src))
    store("fact_ads_performance", B.fact_ads_performance(src))
    store("fact_weekly_ads_performance", B.fact_weekly_ads_performance(src))
    daily = B.daily_fact_from_long(B.daily_event_long_from_dim(dim_user, user_fact))
    store("fact_daily_event_performance", daily)
    return run_path, write_manifest(spark, run_path, counts)


def build_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    _, manifest = build_warehouse(spark, _src(spark, root), fresh_location(spark, "warehouse"))
    return manifest
