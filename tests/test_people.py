"""Merged users and their moved rows."""

import dataclasses
import datetime as dt

import pytest

from kitemart.plans.users import erasure
from kitemart.plans.users.identity import export_cart_recovery_audience, merge_users
from kitemart.sources.sinks import publish
from kitemart.sources.tables import USERS
from tests.golden import golden_sources


def test_merge_moves_rows_and_keeps_first_known_values(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    # Made-up people: 1 and 3 share an address, 2 and 9 have none.
    rows = [(3, 5, "Ann", "Lee", " A@x.test ", None, None, day), (1, None, None, "Li", "a@X.test", "F", None, None),
            (2, 7, "Bo", None, None, None, day, None), (9, None, "Cy", None, "  ", None, None, None)]
    golden = golden_sources(spark)
    src = dataclasses.replace(golden, users=spark.createDataFrame(rows, USERS))
    got = {r["user_id"]: tuple(r)[1:] for r in merge_users(spark, src, str(tmp_path)).collect()}
    assert got == {1: (2, "a@x.test", day, 5, "Ann", "Li", "F", None, 2, 4), 2: (1, None, None, 7, "Bo", None, None, day, 1, 1),
                   9: (1, None, None, None, "Cy", None, None, None, 0, 0)}
    run = next(tmp_path.iterdir())
    assert {tuple(r) for r in spark.read.parquet(f"{run}/user_map").collect()} == {(1, 1), (2, 2), (3, 1), (9, 9)}
    for table, source in (("user_events", src.events), ("user_transactions", src.transactions)):
        written = spark.read.parquet(f"{run}/{table}")
        assert written.columns == source.columns and written.count() == source.count()
        assert written.filter("user_id = 3").count() == 0


def test_cart_export_holds_no_clear_address(spark, tmp_path):
    golden = golden_sources(spark)
    t = dt.datetime(2024, 5, 1)
    rows = [(1, "add_to_cart", t, None, t), (2, "add_to_cart", t, None, t), (2, "conversion", t, None, t)]
    src = dataclasses.replace(golden, events=spark.createDataFrame(rows, golden.events.schema))
    out = export_cart_recovery_audience(spark, src, str(tmp_path))
    assert out.columns == ["email_sha256", "last_added"]
    assert [r["last_added"] for r in out.collect()] == [t]
    assert not any(b"example.com" in f.read_bytes() for f in tmp_path.rglob("*.parquet"))


def test_erasure_follows_addresses_and_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    # Made-up people: 1 asks, 3 has the same address; client 5 is theirs alone, client 7 is shared with 2.
    rows = [(1, 5, None, None, "a@x.test", None, None, None), (3, 7, None, None, " A@X.test", None, None, None),
            (2, 7, None, None, None, None, None, None)]
    t = dt.datetime(2024, 5, 1)
    golden = golden_sources(spark)
    ads = spark.createDataFrame([(c, "A", None, None, t) for c in (5, 7, 9, None)], golden.facebook.schema)
    src = dataclasses.replace(golden, users=spark.createDataFrame(rows, USERS), facebook=ads)
    requests, target = src.users.where("id = 1"), str(tmp_path / "out")
    with monkeypatch.context() as patch:
        calls = []
        patch.setattr(erasure, "publish", lambda *args: publish(*args) if not calls.append(1) and len(calls) < 3 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_people(spark, src, requests, target)
    got = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_people(spark, src, requests, target).collect()}
    assert got == {"users": (3, 2, 1), "user_events": (3, 2, 1), "user_transactions": (5, 4, 1), "facebook_ads": (4, 1, 3),
                   "instagram_ads": (2, 0, 2)}
    assert {r["id"] for r in spark.read.parquet(f"{target}/facebook_ads.parquet").collect()} == {7, 9, None}
