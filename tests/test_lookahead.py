"""Looking ahead over time slices: lags to the next conversion, page steps and audience overlaps."""

import datetime as dt
import random

import pytest

from kitemart.operators.lookahead import next_value
from kitemart.plans.ads import builders as ADS
from kitemart.plans.users import builders as USERS
from kitemart.sources.tables import WarehouseSources, warehouse_sources
from tests.compare import data_root
from tests.golden import golden_sources

T0 = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
def test_next_value_over_slices(spark, slice_seconds):
    rng = random.Random(1)
    rows = [(rng.randint(0, 2), T0 + dt.timedelta(seconds=rng.randint(0, 300)), i, rng.choice([None, None, f"v{i}"]))
            for i in range(200)]
    table = spark.createDataFrame(rows, "k long, t timestamp_ntz, i long, v string")
    got = {r["i"]: r["found"] for r in next_value(table, ["k"], ["t", "i"], "v", "found", slice_seconds).collect()}
    for k, t, i, _ in rows:
        later = sorted((r[1], r[2], r[3]) for r in rows if r[0] == k and r[3] and (r[1], r[2]) > (t, i))
        assert got[i] == (later[0][2] if later else None)


def test_exposure_lags_against_plain_python(spark):
    src = warehouse_sources(spark, data_root("odd"))
    client = {r["id"]: r["client_id"] for r in src.users.collect()}
    times, lags = {}, {}
    for r in src.events.filter("event_type = 'conversion' and timestamp is not null").collect():
        times.setdefault(client.get(r["user_id"]), set()).add(r["timestamp"])
    for r in [*src.facebook.collect(), *src.instagram.collect()]:
        if r["id"] is not None and r["ads_id"] is not None and r["timestamp"] is not None:
            later = [t for t in times.get(r["id"], ()) if t >= r["timestamp"]]
            lags.setdefault(r["ads_id"], []).append((min(later) - r["timestamp"]).total_seconds() / 3600 if later else None)
    got = {r["ads_id"]: r for r in ADS.ad_exposure_to_conversion_lag(src).collect()}
    assert got.keys() == lags.keys()
    assert sum(r["converted"] for r in got.values()) > 100
    for ad, all_lags in lags.items():
        known, row = sorted(x for x in all_lags if x is not None), got[ad]
        assert (row["exposures"], row["converted"]) == (len(all_lags), len(known))
        for share, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i for i, x in enumerate(known, 1) if abs(x - (value or 0)) < 1e-9]
            assert (value is None) == (not known)
            assert not known or min(abs(i - len(known) * share) for i in ranks) <= 1 + len(known) / 100


def test_overlap_of_large_sets_in_blocks(spark):
    src = warehouse_sources(spark, data_root("odd"))
    whole, cut = (sorted(map(tuple, ADS.ad_audience_overlap(src, n).collect())) for n in (256, 2))
    assert whole == cut and len(whole) > 100


def test_page_flow_by_hand(spark):
    def view(minute: int, page: str, user: int = 1) -> tuple:
        at = T0 + dt.timedelta(minutes=minute)
        return user, "page_view", at, f'{{"page": "{page}"}}', at

    # Made-up views: a reload, a repeated delivery, a gap bridged by a click, a new session and payloads without a page.
    rows = [view(0, "/a"), view(1, "/a"), view(1, "/a"), view(2, "/b"), view(50, "/c"), view(90, "/a"), view(3, "/a", 2),
            (1, "click", T0 + dt.timedelta(minutes=26), "{}", T0), (1, "page_view", T0, '["/x"]', T0),
            (1, "page_view", T0, '{"page": 3}', T0), (1, "page_view", T0, '{"page"', T0)]
    golden = golden_sources(spark)
    events = spark.createDataFrame(rows, golden.events.schema)
    flow = USERS.page_flow(WarehouseSources(golden.users, events, golden.transactions, golden.facebook, golden.instagram))
    assert {tuple(r) for r in flow.collect()} == {("/a", "/a", 1, 1), ("/a", "/b", 1, 1), ("/b", "/c", 1, 1), ("/c", None, 1, 1),
                                                  ("/a", None, 2, 2)}
