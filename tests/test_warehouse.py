"""Warehouse tables on the hand-worked example, and properties on the stored data."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kitemart.plans.warehouse import builders as B
from kitemart.plans.warehouse import jobs as J
from kitemart.sources.tables import warehouse_sources
from tests.compare import data_root
from tests.golden import golden_sources

TS = dt.datetime


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def test_dim_user_golden(spark):
    dim = B.dim_user(golden_sources(spark))
    assert dim.count() == 14
    ids = [r.id for r in dim.select("id").collect()]
    assert sorted(ids) == list(range(1, 15))
    per = {(r.user_id, r.event_type): (r.name, r.age, r.ads_source, r.n)
           for r in dim.groupBy("user_id", "name", "age", "ads_source", "event_type")
           .agg(F.count("*").alias("n")).collect()}
    assert per[(1, "login")] == ("Ana Lee", 23, "AB", 6)
    assert per[(1, "conversion")] == ("Ana Lee", 23, "AB", 6)
    assert per[(2, "login")] == (" Kim", 33, "A", 1)
    assert per[(3, None)] == ("Cy Ng", None, "", 1)


def test_user_fact_golden(spark):
    got = _rows(B.fact_user_performance(golden_sources(spark)))
    assert got == sorted([
        (1, TS(2024, 1, 7, 10), TS(2024, 1, 8, 9), 6, 12, 4, Decimal("7.33")),
        (2, TS(2023, 5, 1, 8), TS(2023, 6, 1), 2, 31, 2, Decimal("11.67")),
        (3, None, TS(2024, 3, 1), 1, 0, 0, Decimal("0.33")),
    ], key=str)


def test_ad_facts_golden(spark):
    src = golden_sources(spark)
    assert _rows(B.fact_ads_performance(src), ["ad_id"]) == [("A", 1, 0, 1, 2, 6), ("B", 0, 1, 0, 1, 2)]
    weekly = _rows(B.fact_weekly_ads_performance(src), ["ad_id"])
    d = dt.date
    assert weekly == sorted([(d(2024, 1, 1), "A", "Desktop", 4, 4), (d(2024, 1, 8), "A", "IOS", 1, 1),
                             (d(2024, 1, 8), "A", "iOS", 1, 1), (d(2024, 1, 8), "B", "Android", 2, 2)],
                            key=str)


def test_daily_fact_golden(spark):
    daily = _rows(B.fact_daily_event_performance(golden_sources(spark)), ["id"])
    assert daily == [(dt.date(2024, 1, 7), "login", 6, "[" + ", ".join(['{"k":1}'] * 6) + "]"),
                     (dt.date(2024, 1, 8), "conversion", 6, "[" + ", ".join(['{"k":2}'] * 6) + "]")]


def test_daily_arrays_are_spread_by_their_length(spark):
    # A few distinct payloads that repeat often: little to shuffle, much to write.
    rows = [(dt.date(2024, 1, d), "login", f'{{"k":{k}}}', 1000) for d in range(1, 21) for k in (2, 1)]
    long_form = spark.createDataFrame(rows, "event_date date, event_type string, event_data string, copies long")
    daily = B.daily_fact_from_long(long_form, task_bytes=32_000)
    want = "[" + ", ".join(['{"k":1}'] * 1000 + ['{"k":2}'] * 1000) + "]"
    assert [(r.total_events, r.event_data) for r in daily.collect()] == [(2000, want)] * 20
    assert daily.select(F.spark_partition_id()).distinct().count() > 5


def test_dim_user_ids_are_gap_free(spark):
    stats = J.dim_user_job(spark, data_root("odd")).agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*")).first()
    assert stats[0] == 1 and len(set(stats[1:])) == 1


def test_dim_user_moves_less_than_its_combinations(spark, monkeypatch):
    src = warehouse_sources(spark, data_root("odd"))
    stored, real = [], type(src.users).checkpoint
    monkeypatch.setattr(type(src.users), "checkpoint", lambda df, *a, **kw: stored.append(real(df, *a, **kw)) or stored[-1])
    want = B.dim_user_weighted(src)
    for arguments in ({}, {"rows_per_task": 50, "chunk_copies": 3}):
        stored.clear()
        dim = B.dim_user(src, **arguments)
        assert not any("event_data" in df.columns for df in stored)
        ids = dim.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count("*")).first()
        assert ids[0] == 1 and len(set(ids[1:])) == 1
        cols = [c for c in want.columns if c != "copies"]
        a = want.groupBy(*cols).agg(F.sum("copies").alias("n"))
        b = dim.groupBy(*cols).agg(F.count("*").alias("n"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_fanout_sums_to_dim_user(spark):
    root = data_root("odd")
    total = J.dim_user_fanout_job(spark, root).agg(F.sum("dim_rows")).first()[0]
    assert total == J.dim_user_job(spark, root).count()


def test_long_form_folds_into_daily_fact(spark):
    src = warehouse_sources(spark, data_root("odd"))
    long_form = B.daily_event_long(src)
    daily = B.fact_daily_event_performance(src)
    a = daily.select("event_date", "event_type", "total_events")
    b = long_form.groupBy("event_date", "event_type").agg(F.sum("copies").alias("total_events"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_warehouse_stores_each_table_once(spark, tmp_path):
    src = warehouse_sources(spark, data_root("sf0.001"))
    run_path, manifest = J.build_warehouse(spark, src, str(tmp_path))
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    assert set(counts) == set(J.TABLE_KEYS)
    assert counts["dim_user"] == B.dim_user(src).count()
    stored_daily = spark.read.parquet(f"{run_path}/fact_daily_event_performance").drop("id")
    direct = B.fact_daily_event_performance(src).drop("id")
    assert stored_daily.exceptAll(direct).count() == 0 and direct.exceptAll(stored_daily).count() == 0
    # A second run writes a complete new set beside the first and leaves it intact.
    run2, manifest2 = J.build_warehouse(spark, src, str(tmp_path))
    assert run2 != run_path
    assert sorted(map(tuple, manifest2.collect())) == sorted(map(tuple, manifest.collect()))
    assert spark.read.parquet(f"{run_path}/dim_user").count() == counts["dim_user"]


def test_repeated_key_stops_the_build_and_a_rerun_is_whole(spark, tmp_path):
    src = golden_sources(spark)
    twice = dataclasses.replace(src, users=src.users.unionByName(src.users))
    with pytest.raises(J.KeyViolation):
        J.build_warehouse(spark, twice, str(tmp_path), run_id="first")
    assert (tmp_path / "first" / "dim_user").exists()
    assert not (tmp_path / "first" / "fact_user_performance").exists()
    run_path, manifest = J.build_warehouse(spark, src, str(tmp_path), run_id="second")
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    assert counts["dim_user"] == 14 and counts["fact_user_performance"] == 3
    assert spark.read.parquet(f"{run_path}/fact_user_performance").count() == 3


def test_dim_user_same_rows_when_hot_users_are_salted(spark, monkeypatch):
    from kitemart.operators import skew
    src = warehouse_sources(spark, data_root("odd"))
    plain = B.dim_user_weighted(src)
    real = skew.hot_keys
    monkeypatch.setattr(skew, "hot_keys", lambda df, key, **kw: real(df, key, rows_per_task=200))
    salted = B.dim_user_weighted(src)
    a = plain.groupBy(*plain.columns).count()
    b = salted.groupBy(*salted.columns).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
