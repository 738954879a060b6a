"""Quarantine, dedup, payload schema, revenue and the incremental daily table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kitemart.functions.expressions import json_is_valid
from kitemart.plans.quality import builders as B
from kitemart.plans.quality import jobs as J
from kitemart.plans.quality.incremental import DailyEventCounts
from kitemart.sources.tables import USER_EVENTS, USERS, read_table
from tests.compare import data_root

T0 = dt.datetime(2024, 3, 1, 12)


def _events(spark, rows):
    return spark.createDataFrame(rows, USER_EVENTS)


def test_strict_json(spark):
    # Deliberately malformed JSON texts, made up for the test.
    texts = ['{"a":1}', '{"a":1}x', '{"a":1,}', "NaN", "null", "[1, 2]", '{"a":', "", "true false",
             ' {"a": "\\u00e9"} ']
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.ok for r in df.select("t", json_is_valid(F.col("t")).alias("ok")).collect()}
    assert got == {'{"a":1}': True, '{"a":1}x': False, '{"a":1,}': False, "NaN": False,
                   "null": True, "[1, 2]": True, '{"a":': False, "": False, "true false": False,
                   ' {"a": "\\u00e9"} ': True, None: None}


def test_quarantine_reasons_and_split(spark, tmp_path):
    # Made-up events, one per quarantine reason, including a truncated payload.
    users = spark.createDataFrame([(1, None, None, None, None, None, None, None)], USERS)
    rows = [(None, "login", T0, None, T0), (5, "login", T0, None, T0), (1, None, T0, None, T0),
            (1, "login", None, None, T0), (1, "login", T0, '{"a":', T0), (1, "NULL", T0, "null", T0),
            (1, "Login", T0, '{"a":1}', T0), (1, "Login", T0, '{"a":1}', T0)]
    events = _events(spark, rows)
    reasons = [r.reason for r in B.event_reasons(events, users).collect()]
    assert sorted(map(str, reasons)) == sorted(map(str, ["null_user", "unknown_user", "null_type",
                                                         "null_time", "bad_payload", None, None, None]))
    clean, bad = J.quarantine_events(spark, events, users, str(tmp_path))
    assert spark.read.parquet(clean).count() == 3 and spark.read.parquet(bad).count() == 5


def test_dedup_keeps_first_arrival(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [(1, "click", T0, None, later), (1, "click", T0, None, T0), (1, "click", T0, "{}", T0),
            (None, None, None, None, T0), (None, None, None, None, later)]
    got = sorted(((r.event_data, r.received_at, r.copies) for r in
                  B.event_dedup(_events(spark, rows)).collect() if r.user_id is not None), key=str)
    assert got == sorted([(None, T0, 2), ("{}", T0, 1)], key=str)
    assert B.event_dedup(_events(spark, rows)).count() == 3


def test_payload_keys_and_revenue(spark):
    rows = [(1, "conversion", T0, '{"amount": 10.005, "currency": "EUR", "tags": [1]}', T0),
            (1, "conversion", T0, '{"amount": 10.005, "currency": "EUR", "tags": [1]}', T0),
            (2, "conversion", T0, '{"amount": "2.50", "currency": "EUR"}', T0),
            (3, "conversion", T0, '{"amount": "2.5e1", "currency": "EUR"}', T0),
            (4, "conversion", T0, '{"amount": 1, "currency": 5}', T0),
            (5, "conversion", T0, '[1, 2]', T0)]
    ev = _events(spark, rows)
    keys = {(r.json_key, r.kind): r.rows for r in B.event_payload_keys(ev).collect()}
    assert keys[("amount", "number")] == 3 and keys[("amount", "string")] == 2
    assert keys[("tags", "array")] == 2 and keys[("currency", "number")] == 1
    rev = {r.currency: (r.conversions, r.revenue, r.unpriced) for r in B.daily_conversion_revenue(ev).collect()}
    assert rev["EUR"] == (3, Decimal("12.51"), 1)
    assert rev[None] == (2, Decimal("1.00"), 1)


def test_incremental_table_survives_a_stopped_run(spark, tmp_path):
    events = read_table(spark, data_root("odd"), "user_events")
    table = DailyEventCounts(spark, str(tmp_path / "daily"))
    table.run(events, "2024-06-01 00:00:00")
    # A run that stops after writing its counts but before its commit record.
    log = table.log
    spark.createDataFrame([(dt.date(2024, 7, 1), "click", 1000, 1000)],
                          "event_date date, event_type string, events long, users long").write.parquet(
        log.path(log.new_part(2), "counts"))
    stopped = DailyEventCounts(spark, str(tmp_path / "daily"))
    stopped.run(events, "2024-09-01 00:00:00")
    table.run(events)
    want = events.groupBy(F.to_date("timestamp").alias("event_date"), "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    got = table.table()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(table.commits()) == 3
