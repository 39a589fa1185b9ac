"""Table operators checked against plain versions: history, upsert, skew-safe lag and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from recaudo.operators.history import newer_than_target, scd2_apply, scd2_backfill, upsert
from recaudo.operators.rows import top_per_key
from recaudo.operators.skew import count_events_up_to, lag_within_key_by_day


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_scd2_incremental_equals_backfill(spark):
    rows = [("a", t(1), 1), ("a", t(2), 2), ("a", t(2), 2), ("b", t(2), 5), ("a", t(4), 3), ("b", t(3), 6),
            ("c", None, 9)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int").dropDuplicates()
    full = scd2_backfill(df, "k", "ts")
    hist = None
    for day in [1, 2, 3, 4]:
        batch = df.where(F.to_date("ts") == F.lit(dt.date(2024, 1, day)))
        hist = scd2_apply(hist, batch, "k", "ts")
    cols = ["k", "ts", "v", "valid_from", "valid_to"]
    assert sorted(full.select(cols).collect()) == sorted(hist.select(cols).collect())
    open_rows = full.where("valid_to IS NULL").select("k", "v").collect()
    assert sorted(tuple(r) for r in open_rows) == [("a", 3), ("b", 6)]


def test_scd2_ignores_older_delivery(spark):
    first = spark.createDataFrame([("a", t(5), 1)], "k string, ts timestamp, v int")
    old = spark.createDataFrame([("a", t(3), 0)], "k string, ts timestamp, v int")
    hist = scd2_apply(scd2_apply(None, first, "k", "ts"), old, "k", "ts")
    assert [(r.v, r.valid_to) for r in hist.collect()] == [(1, None)]


def test_upsert_and_high_water(spark):
    target = spark.createDataFrame([(1, "x", t(1)), (2, "y", t(2))], "id int, v string, at timestamp")
    batch = spark.createDataFrame([(2, "Y", t(3)), (3, "z", t(3)), (4, "old", t(1))], "id int, v string, at timestamp")
    fresh = newer_than_target(batch, target, "at")
    assert sorted(r.id for r in fresh.collect()) == [2, 3]
    out = upsert(target, fresh, ["id"])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "x"), (2, "Y"), (3, "z")]
    assert newer_than_target(batch, None, "at").count() == 3


def test_top_per_key_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 3), ("a", 2)], "k string, v int")
    got = top_per_key(df, ["k"], [F.col("v").desc()]).collect()
    assert sorted((r.k or "", r.v) for r in got) == [("", 3), ("a", 2)]


def test_lag_by_day_equals_plain_lag(spark):
    # Made-up intents: one heavy key over several days, ties on time, NULL values and NULL keys.
    rows = []
    for i in range(200):
        rows.append(("hot", t(1 + i % 5, i % 24), f"i{i % 7}" if i % 11 else None))
    rows += [("cold", t(2), "a"), ("cold", t(2), "a"), ("cold", t(3), None), (None, t(1), "b"), (None, t(4), "c")]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    w = Window.partitionBy("k").orderBy(F.col("ts").asc_nulls_first(), F.col("v").asc_nulls_first())
    plain = df.withColumn("prev", F.lag("v").over(w)).groupBy("k", "ts", "v", "prev").count()
    fast = lag_within_key_by_day(df, "k", "ts", "v", "v", "prev").groupBy("k", "ts", "v", "prev").count()
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, fast.collect()), key=str)


def test_count_events_up_to_brute_force(spark):
    ev = spark.createDataFrame([("a", t(1)), ("a", t(2)), ("a", t(2)), ("a", t(5)), ("b", t(3))], "k string, at timestamp")
    pts = spark.createDataFrame([("a", t(2)), ("a", t(2)), ("a", t(4)), ("b", t(1)), ("c", t(9))], "k string, at timestamp")
    got = {(r.k, r.at): (r.points, r.events_up_to) for r in count_events_up_to(pts, ev, "k", "at").collect()}
    e, p = ev.collect(), pts.collect()
    for (k, at), (n, total) in got.items():
        assert n == sum(1 for r in p if r.k == k and r.at == at)
        assert total == n * sum(1 for r in e if r.k == k and r.at <= at)
    assert len(got) == 4
