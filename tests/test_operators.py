"""Surrogate keys, key checks, skew-safe joins, ranking and sessionization."""

import datetime as dt
import random


from kitemart.operators.keys import (assign_ids, assign_ids_in_order, foreign_key_check, has_unique_ids,
                                     primary_key_check)
from kitemart.operators.rank import global_row_number
from kitemart.operators.sessions import previous_time, session_numbers
from kitemart.operators.skew import salted_join


def test_assign_ids_covers_repeats_and_chunks(spark):
    rows = [(i % 7, "x" if i % 3 else None) for i in range(500)] + [(99, "hot")] * 300
    df = spark.createDataFrame(rows, "k int, v string")
    out = assign_ids(df, "id", chunk_rows=50)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(1, 801))
    assert sorted(map(tuple, out.drop("id").collect()), key=str) == sorted(rows, key=str)


def test_assign_ids_with_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), ("c", 0)], "v string, n long")
    out = assign_ids(df, "id", copies="n", start=10, chunk_rows=2)
    assert sorted(r.id for r in out.collect()) == list(range(10, 16))
    assert sorted(r.v for r in out.collect()) == ["a"] * 5 + ["b"]


def test_assign_ids_in_order_is_row_number(spark):
    rows = [(d, t) for d in [None, 1, 2, 3] for t in [None, "a", "b"]]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "d int, t string")
    out = {(r.d, r.t): r.id for r in assign_ids_in_order(df, ["d", "t"]).collect()}
    ordered = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or "")))
    assert [out[r] for r in ordered] == list(range(1, 13))


def test_global_row_number(spark):
    rows = [(random.Random(i).randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = global_row_number(df.orderBy("a", "b"), ["a", "b"], "r")
    got = {(r.a, r.b): r.r for r in out.collect()}
    assert [got[x] for x in sorted(rows)] == list(range(1, 401))


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")],
                               "id int, v string")
    bad = {(r.id, r.rows) for r in primary_key_check(df, ["id"]).collect()}
    assert bad == {(1, 2), (None, 2)}
    parent = spark.createDataFrame([(1,), (3,)], "pid int")
    orphans = {(r.value, r.rows) for r in foreign_key_check(df, "id", parent, "pid").collect()}
    assert orphans == {(2, 1)}


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(7 if i % 3 else i, i) for i in range(600)] + [(None, -1)],
                                "k long, v long")
    keyed = spark.createDataFrame([(k, k * 10) for k in range(0, 600, 5)] + [(7, 70)], "kk long, w long")
    for how in ("inner", "left"):
        plain = big.join(keyed, big["k"] == keyed["kk"], how)
        salted = salted_join(big, keyed, "k", "kk", how, rows_per_task=50)
        assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def _brute_sessions(times, gap):
    out, no, prev = {}, 0, None
    for t in sorted(times):
        if prev is None or (t - prev).total_seconds() > gap:
            no += 1
        out[t] = no
        prev = t
    return out


def test_session_numbers_across_blocks(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for user in (1, 2, 3):
        t = base
        for _ in range(150):
            t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 4000, 90000]))
            rows.append((user, t))
    df = spark.createDataFrame(rows + [(None, base), (4, None)], "u long, ts timestamp_ntz")
    got = {(r.u, r.ts): r.session_no for r in session_numbers(df, "u", "ts", 1800, 3600).collect()}
    for user in (1, 2, 3):
        want = _brute_sessions([t for u, t in rows if u == user], 1800)
        assert {t: got[(user, t)] for t in want} == want
    prev = previous_time(df, "u", "ts", 3600).collect()
    assert len(prev) == len(rows)
    for user in (1, 2, 3):
        ts = sorted(t for u, t in rows if u == user)
        gaps = sorted((r._us - r._prev) for r in prev if r.u == user and r._prev is not None)
        assert gaps == sorted(int((b - a).total_seconds() * 1e6) for a, b in zip(ts, ts[1:]))


def test_assign_ids_in_order_nulls_last(spark):
    df = spark.createDataFrame([(None, "a"), (2, None), (1, "b"), (2, "a")], "d int, t string")
    got = {(r.d, r.t): r.id for r in assign_ids_in_order(df, ["d", "t"], nulls_last=True).collect()}
    assert got == {(1, "b"): 1, (2, "a"): 2, (2, None): 3, (None, "a"): 4}


def test_catalog_sinks(spark, tmp_path):
    from kitemart.sources.sinks import create_table, create_table_as_select, insert_select
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    create_table(spark, "sink_t", schema, str(tmp_path / "sink_t"))
    create_table(spark, "sink_t", schema, str(tmp_path / "sink_t"))
    insert_select(spark.createDataFrame([("x", 1)], "v string, k int"), "sink_t", spark)
    assert [tuple(r) for r in spark.table("sink_t").collect()] == [(1, "x")]
    create_table_as_select(spark.table("sink_t"), "sink_copy", str(tmp_path / "sink_copy"))
    assert spark.table("sink_copy").count() == 1


def test_generated_ids_are_checked_without_moving_them(spark):
    ids = spark.range(1, 100_001, 1, 4)
    assert has_unique_ids(ids, "id")
    assert not has_unique_ids(ids.union(spark.range(70_000, 70_001)), "id")
    assert not has_unique_ids(ids.union(spark.sql("SELECT CAST(NULL AS BIGINT)")), "id")
