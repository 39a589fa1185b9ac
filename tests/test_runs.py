"""Stored daily runs, one delivery at a time, equal the batch jobs over the same deliveries."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.operators.history import scd2_backfill
from recaudo.plans import bank, coop, runs
from recaudo.sources.tables import load

DAYS = 4


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_bank_runs_equal_batch(spark, sf):
    col_raw, agr_raw = load(spark, sf, "bank_collection_feed"), load(spark, sf, "bank_agreement_feed")
    day = C.date_text(F.col("TIME_STAMP"))
    days = runs.delivery_days(col_raw, day)[:DAYS]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in days:
        out = runs.bank_delivery_run(spark, store, col_raw.where(day == F.lit(d)), agr_raw.where(day == F.lit(d)))
    port = bank.portfolio(bank.clean_feed(col_raw.where(day.isin(days)), False),
                          bank.clean_feed(agr_raw.where(day.isin(days)), True)
                          .withColumn("ESTADO_CONVENIO", F.col("ESTADO_CONVENIO").cast("double")), spark)
    history = scd2_backfill(bank.snapshot_rows(port), "CEDULA", "TIME_STAMP").select(
        *bank.PORTFOLIO_COLUMNS, "valid_from", "valid_to")
    assert _rows(out["history"]) == _rows(history)
    assert _rows(out["current"]) == _rows(bank.current_table(history, port))
    assert _rows(out["ledger"].select(*bank.LEDGER_COLUMNS)) == _rows(bank.ledger_rows(port))
    assert _rows(out["fee_detail"]) == _rows(bank.fee_detail(history).select(*out["fee_detail"].columns))
    # Replaying the last delivery changes neither history nor current table.
    again = runs.bank_delivery_run(spark, store, col_raw.where(day == F.lit(days[-1])),
                                   agr_raw.where(day == F.lit(days[-1])))
    assert _rows(again["history"]) == _rows(history)
    assert again["ledger"].count() == out["ledger"].count()
    # A re-sent older delivery changes no table.
    resent = runs.bank_delivery_run(spark, store, col_raw.where(day == F.lit(days[0])),
                                    agr_raw.where(day == F.lit(days[0])))
    assert {name: _rows(t) for name, t in resent.items()} == {name: _rows(t) for name, t in again.items()}


def test_coop_runs_equal_batch(spark, sf):
    master, daily = load(spark, sf, "coop_master"), load(spark, sf, "coop_daily_feed")
    day = F.to_date(C.instant(F.col("TIME_STAMP")))
    days = runs.delivery_days(daily)[:DAYS]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in days:
        out = runs.coop_delivery_run(spark, store, master, daily.where(day == F.lit(d)), "2024-04-01 08:00:00")
    base = coop.base(master, daily.where(day.isin(days)))
    history = coop.snapshot(base)
    assert _rows(out["history"]) == _rows(history)
    assert _rows(out["current"]) == _rows(coop.current(history, base))
    assert _rows(out["ledger"].select(*out["ledger"].columns)) == _rows(
        coop.ledger(base).select(*out["ledger"].columns))
    assert _rows(out["keys"]) == _rows(coop.keys(daily.where(day.isin(days))))
    assert out["customers"].select("tarjeta_dig_str").distinct().count() == out["customers"].count()
    assert os.path.isdir(os.path.join(store, "ledger"))
    resent = runs.coop_delivery_run(spark, store, master, daily.where(day == F.lit(days[0])), "2024-04-02 08:00:00")
    assert {name: _rows(t) for name, t in resent.items()} == {name: _rows(t) for name, t in out.items()}


def test_first_ledger_load_may_hold_no_dated_row(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    undated = spark.createDataFrame([(None, "1")], "TIME_STAMP date, CEDULA string")
    assert runs.append_ledger(spark, store, undated, "TIME_STAMP", "CEDULA").count() == 0
    dated = undated.withColumn("TIME_STAMP", F.lit("2024-01-02").cast("date"))
    assert runs.append_ledger(spark, store, dated, "TIME_STAMP", "CEDULA").count() == 1
