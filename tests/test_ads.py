"""Identity components against a brute-force union-find, and plan shapes."""

from pyspark.sql import functions as F

from kitemart.plans.ads import builders as ADS
from kitemart.plans.shapes import builders as SH
from kitemart.plans.warehouse import builders as WH
from kitemart.sources.tables import read_table, warehouse_sources
from tests.compare import data_root


def test_identity_components_match_union_find(spark):
    src = warehouse_sources(spark, data_root("odd"))
    got = {r.client_id: (r.component_id, r.component_clients, r.component_devices)
           for r in ADS.identity_components(spark, src).collect()}
    ads = WH.stacked_ads(src)
    edges = [(r.id, r.device_id) for r in ads.filter("id is not null and device_id is not null")
             .select("id", "device_id").distinct().collect()]
    clients = {r.c for r in src.users.select(F.col("client_id").alias("c"))
               .unionByName(ads.select(F.col("id").alias("c"))).filter("c is not null").distinct().collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, d in edges:
        parent[find(("c", c))] = find(("d", d))
    members, devices = {}, {}
    for c in clients:
        members.setdefault(find(("c", c)), []).append(c)
    for c, d in edges:
        devices.setdefault(find(("c", c)), set()).add(d)
    want = {c: (min(cs), len(cs), len(devices.get(root, ()))) for root, cs in members.items() for c in cs}
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_warehouse_plans_stay_in_the_jvm(spark):
    src = warehouse_sources(spark, data_root("sf0.001"))
    shapes = read_table(spark, data_root("sf0.001"), "shapes")
    for df in (WH.fact_user_performance(src), WH.fact_ads_performance(src),
               WH.fact_weekly_ads_performance(src), WH.dim_user_fanout(src), WH.dim_user(src),
               WH.fact_daily_event_performance(src), SH.shape_areas(shapes)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    events = read_table(spark, data_root("sf0.001"), "user_events")
    df = events.filter(F.col("event_type") == "login").select("user_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,login)]" in plan
    assert "ReadSchema: struct<user_id:bigint,event_type:string>" in plan


def test_user_fact_scans_each_source_once(spark):
    src = warehouse_sources(spark, data_root("sf0.001"))
    plan = _plan(WH.fact_user_performance(src))
    # The ad logs are read directly, so their paths show that file names are visible.
    assert plan.count("facebook_ads.parquet") == 1 and plan.count("instagram_ads.parquet") == 1
    for table in ("user_events", "user_transactions"):
        assert plan.count(f"{table}.parquet") <= 1, table
