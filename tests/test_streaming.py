"""Streams against their batch versions on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from recaudo.plans import calls
from recaudo.streaming import calls as calls_stream
from tests.conftest import rows_of
from tests.test_calls import CAMPAIGN, DETAIL, campaign_row, detail_row

DAY1, DAY2 = "reporte_llamadas_2024-01-02.csv", "reporte_llamadas_2024-01-03.csv"


def test_calls_stream_rewrites_touched_days_only(spark):
    # Made-up deliveries: call 1 comes back with an earlier start on another day, call 2 with a
    # later start, call 3 is new, call 4 has no readable start, and the second delivery lands twice.
    first = [
        detail_row("1", "2024-01-02 10:00:00", "2024-01-02 10:05:00", "0:03:00", "0:01:00", "ANSWERED", file=DAY1),
        detail_row("2", "2024-01-02 11:00:00", "2024-01-02 11:02:00", "0:00:00", "0:02:00", "Abandoned", file=DAY1),
        detail_row("9", "2024-01-02 09:00:00", "2024-01-02 09:01:00", "0:00:30", "0:00:10", "ANSWERED", file=DAY1),
    ]
    second = [
        detail_row("1", "2024-01-01 23:50:00", "2024-01-02 00:05:00", "0:10:00", "0:01:00", "ANSWERED", file=DAY2),
        detail_row("2", "2024-01-03 08:00:00", "2024-01-03 08:02:00", "0:01:00", "0:00:20", "ANSWERED", file=DAY2),
        detail_row("3", "2024-01-03 09:00:00", "2024-01-03 09:01:00", "0:00:40", "0:00:05", "ANSWERED", file=DAY2),
        detail_row("4", "-", "-", "0:00:00", "-", None, file=DAY2),
    ]
    later = [detail_row("5", "2024-01-05 09:00:00", "2024-01-05 09:01:00", "0:00:40", "0:00:05", "ANSWERED",
                        file=DAY2)]
    mod = dt.datetime(2024, 1, 4, 5)
    campaigns = spark.createDataFrame(
        [campaign_row(u, "campana_2024-01-02.csv", mod) for u in "129"]
        + [campaign_row(u, "campana_2024-01-03.csv", mod) for u in "12345"], CAMPAIGN)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, mart, ck = f"{work}/landing", f"{work}/mart", f"{work}/ck"
    day1_files = None
    for n, delivery in enumerate([first, second, second, later]):
        if n == 3:
            day1_files = sorted(os.listdir(f"{mart}/table/filed_day=2024-01-02"))
        spark.createDataFrame(delivery, DETAIL).coalesce(1).write.parquet(f"{landing}/part={n}")
        calls_stream.run_calls_stream(spark, landing, spark.createDataFrame(first, DETAIL).schema, campaigns,
                                      mart, ck)
    got = calls_stream.mart_table(spark, mart).drop("fecha_carga")
    detail = spark.createDataFrame(first + second + later, DETAIL)
    want = calls.timeline(calls.bronze(calls.ingest(detail, campaigns))).drop("fecha_carga")
    assert rows_of(got) == rows_of(want)
    assert got.count() == got.select("unique_id").distinct().count()
    # an id stays filed under the day of its first stored row, even when a row from another day wins
    filed = dict(spark.read.parquet(f"{mart}/table").select("unique_id", "filed_day").collect())
    assert filed == {"1": dt.date(2024, 1, 2), "2": dt.date(2024, 1, 2), "3": dt.date(2024, 1, 3),
                     "4": None, "5": dt.date(2024, 1, 5), "9": dt.date(2024, 1, 2)}
    # the last delivery touched only its own day: the first day's files were left as they were
    assert sorted(os.listdir(f"{mart}/table/filed_day=2024-01-02")) == day1_files
