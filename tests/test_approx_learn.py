"""Error bounds of the approximate reports and quality of the learned scores."""

import numpy as np
import pandas as pd

from kitemart.plans.ads import builders as ADS
from kitemart.plans.approx import builders as A
from kitemart.sources.tables import read_table, warehouse_sources
from tests.compare import data_root


def test_reach_within_bounds(spark):
    src = warehouse_sources(spark, data_root("sf0.01"))
    exact = {r.ads_id: (r.devices, r.clients) for r in ADS.ad_reach(src).collect()}
    approx = {r.ads_id: (r.devices_approx, r.clients_approx) for r in A.ad_reach_approx(src).collect()}
    assert set(exact) == set(approx)
    errs = []
    for k, (d, c) in exact.items():
        for e, a in ((d, approx[k][0]), (c, approx[k][1])):
            if e == 0:
                assert a == 0
            else:
                errs.append(abs(a - e) / e)
    assert max(errs) <= 0.15 and np.mean(np.array(errs) <= 0.05) >= 0.95


def test_gap_quantiles_are_close_in_rank(spark):
    events = read_table(spark, data_root("odd"), "user_events")
    got = {r.event_type: r for r in A.event_gap_quantiles_approx(events).collect()}
    pdf = events.filter("user_id is not null and timestamp is not null").toPandas()
    pdf = pdf.sort_values(["user_id", "timestamp"], kind="stable")
    pdf["gap"] = pdf.groupby("user_id")["timestamp"].diff().dt.total_seconds()
    gaps = pdf.dropna(subset=["gap"])
    for t, grp in gaps.groupby(gaps["event_type"].fillna("<null type>")):
        key = None if t == "<null type>" else t
        values = np.sort(grp["gap"].to_numpy())
        row = got[key]
        assert row.gaps == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_stratified_sample(spark):
    events = read_table(spark, data_root("sf0.1"), "user_events")
    sample = A.event_sample_stratified(events, seed=3)
    sizes = {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    kept = {r.event_type: r["count"] for r in sample.groupBy("event_type").count().collect()}
    for k, n in sizes.items():
        assert kept.get(k, 0) >= 1
        if n >= 10_000:
            assert abs(kept[k] - 0.01 * n) <= 4 * (0.01 * n) ** 0.5
    assert sample.exceptAll(events).count() == 0


def test_top_users(spark):
    events = read_table(spark, data_root("odd"), "user_events")
    n = events.count()
    counts = {r.user_id: r["count"] for r in events.groupBy("user_id").count().collect() if r.user_id is not None}
    got = {r.user_id: r.events_approx for r in A.top_users(events).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.009 * n and abs(got[u] - counts[u]) <= 0.001 * n for u in got)


def _auc(y, s):
    r = pd.Series(np.asarray(s)).rank().to_numpy()
    y = np.asarray(y)
    n1, n0 = y.sum(), len(y) - y.sum()
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
