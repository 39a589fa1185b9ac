"""Calls jobs: ingest pairing, typing and timeline rules, incremental mart against the one-pass replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from recaudo.plans import calls
from recaudo.sources.tables import load

DETAIL = ("no_agent string, agent string, start_time string, end_time string, duration string, "
          "duration_wait string, queue string, type string, phone string, transfer string, status string, "
          "did string, uniqueid string, source_file string")
CAMPAIGN = ("phone string, status_call string, agente string, date_time string, duration_seg string, "
            "uniqueid string, cedula_ruc string, first_name string, last_name string, seleccione_la_cartera string, "
            "tipo_de_atencion string, estado string, motivo string, source_file string, file_modified timestamp")


def detail_row(uid, start, end, talk, wait, status, agent="4001", did="593", file="reporte_llamadas_2024-01-02.csv"):
    return (agent, "Ana", start, end, talk, wait, "q", "inbound", "0999", "NO", status, did, uid, file)


def campaign_row(uid, file, modified, motivo="m"):
    return ("0999", "ok", "Ana", "2024-01-02 10:00:00", "12", uid, "0102030405", "A", "B", "Vencida", "entrante",
            "e", motivo, file, modified)


def test_timeline_rules(spark):
    # Made-up calls: answered, abandoned, unknown status, a bad wait and two legs of one call.
    detail = spark.createDataFrame([
        detail_row("1", "2024-01-02 10:00:00", "2024-01-02 10:05:00", "0:03:00", "0:01:00", "ANSWERED"),
        detail_row("2", "2024-01-02 11:00:00", "2024-01-02 11:02:00", "0:00:00", "0:02:00", "Abandoned"),
        detail_row("3", "2024-01-02 12:00:00", "-", "0:01:00", "-", None, agent=" 0 "),
        detail_row("4", "2024-01-02 13:00:00", "2024-01-02 13:10:00", "25:00:00", "0:99:00", "BUSY", did="x1"),
        detail_row("4", "2024-01-02 12:30:00", "2024-01-02 12:40:00", "0:00:10", "0:00:05", "ANSWERED"),
    ], DETAIL)
    mod = dt.datetime(2024, 1, 3, 5)
    campaigns = spark.createDataFrame([campaign_row(u, "campana_2024-01-02.csv", mod) for u in "1234"], CAMPAIGN)
    raw = calls.ingest(detail, campaigns, "2024-01-03 08:00:00")
    assert raw.count() == 5
    out = {r.unique_id: r for r in calls.timeline(calls.bronze(raw)).collect()}
    a = out["1"]
    assert (a.hora_entrada_llamada, a.hora_llamada_atendida_operador, a.hora_llamada_desligada) == (
        dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 10, 1), dt.datetime(2024, 1, 2, 10, 4))
    assert (a.tiempo_de_llamada, a.tiempo_de_espera, a.hora_llamada_abandonada) == (180, 60, None)
    b = out["2"]
    # An abandoned call starts its wait before the hang-up time.
    assert b.hora_entrada_llamada == dt.datetime(2024, 1, 2, 11, 0)
    assert (b.hora_llamada_abandonada, b.hora_llamada_atendida_operador, b.tiempo_de_llamada) == (
        dt.datetime(2024, 1, 2, 11, 2), None, None)
    c = out["3"]
    assert (c.identificador_operador, c.tiempo_de_espera, c.hora_llamada_atendida_operador) == (
        calls.UNASSIGNED_OPERATOR, 0, None)
    d = out["4"]
    assert d.hora_entrada_llamada == dt.datetime(2024, 1, 2, 12, 30)
    assert d.direct_inward_dialing == 593 and d.fecha_carga == "2024-01-03 08:00:00+00"


def test_file_pick_prefers_newest_download(spark):
    early, late = dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 3, 9)
    campaigns = spark.createDataFrame([
        campaign_row("1", "campana_2024-01-02.csv", early, "first"),
        campaign_row("1", "campana_2024-01-02 (1).csv", late, "second"),
        campaign_row("1", "Campana ALT 2024-01-02.csv", early, "alt"),
    ], CAMPAIGN)
    picked = {(r.variant, r.source_file) for r in calls.pick_campaign_files(campaigns).collect()}
    assert picked == {("base", "campana_2024-01-02 (1).csv"), ("alt", "Campana ALT 2024-01-02.csv")}
    detail = spark.createDataFrame([detail_row("1", "2024-01-02 10:00:00", "2024-01-02 10:01:00", "0:00:30",
                                               "0:00:30", "ANSWERED")], DETAIL)
    reasons = sorted(r.reason for r in calls.ingest(detail, campaigns).collect())
    assert reasons == ["alt", "second"]


def test_daily_mart_runs_equal_replay(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    detail, campaigns = load(spark, root, "call_detail"), load(spark, root, "call_campaigns")
    days = sorted({r.d for r in detail.select(calls.report_day(F.col("source_file")).alias("d")).distinct().collect()
                   if r.d is not None})[:4]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mart = None
    for d in days:
        mart = calls.mart_run(spark, detail, campaigns, d.isoformat(), store)
    in_days = calls.report_day(F.col("source_file")).isin(days)
    replay = calls.mart_replay(detail.where(in_days), campaigns.where(in_days))
    assert sorted(map(tuple, mart.collect()), key=str) == sorted(map(tuple, replay.collect()), key=str)
    assert calls.quality_checks(mart, mart).count() == 0
