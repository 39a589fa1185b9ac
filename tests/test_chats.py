"""Chat reports on small made-up events and payments."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.plans import coop


def _events(spark, rows):
    return spark.createDataFrame(rows, "id string, id_cliente string, id_intent string, at string").select(
        "id", "id_cliente", "id_intent", F.to_timestamp("at").alias("created_at"))


def test_promises_kept_per_day_and_overall(spark):
    catalog = spark.createDataFrame([(1, coop.PROMISE_INTENT), (2, "hello")], "id int, intent string")
    events = _events(spark, [
        ("a", " 10 ", "2", "2024-01-01 09:00:00"), ("b", "10", "1", "2024-01-01 10:00:00"),
        ("b", "10", "1", "2024-01-01 10:00:00"), ("c", "10", "1", "2024-02-01 10:00:00"),
        ("d", "11", "1", "2024-01-01 10:00:00"), ("e", "12", "1", "2024-01-01 10:00:00"),
        ("f", "12", "2", "2024-01-01 11:00:00"), ("g", None, "1", "2024-01-01 11:00:00")])
    payments = spark.createDataFrame([("10", dt.date(2024, 1, 16)), ("11", dt.date(2024, 1, 17))],
                                     "id_cliente string, fecha_pago date")
    found = {tuple(r) for r in coop.promise_kept(events, catalog, payments).collect()}
    assert found == {(dt.date(2024, 1, 1), 2, 1, 50.0), (dt.date(2024, 2, 1), 1, 0, 0.0), (None, 2, 1, 50.0)}
    nobody = coop.promise_kept(events.limit(0), catalog, payments).collect()
    assert [tuple(r) for r in nobody] == [(None, 0, 0, 0.0)]


def test_heatmap_counts_each_event_once(spark):
    events = _events(spark, [
        ("a", "1", "1", "2024-01-07 05:59:59"), ("a", "1", "1", "2024-01-07 05:59:59"),
        ("b", None, None, "2024-01-13 18:00:00"), ("c", "1", "1", "2022-12-31 10:00:00"), ("d", "1", "1", None)])
    found = coop.intent_heatmap(events).collect()
    assert len(found) == 28
    assert {tuple(r) for r in found if r["eventos"]} == {
        (1, "Domingo", "Madrugada", 1), (7, "Sábado", "Noche", 1)}


def test_daily_clients_are_sketched_per_day_and_never_per_event(spark, capsys):
    events = _events(spark, [
        ("a", " 10 ", "1", "2024-01-01 09:00:00"), ("a", "10", "2", "2024-01-01 10:00:00"),
        ("b", "11", "1", "2024-01-01 10:00:00"), ("b", "12", "1", "2024-01-01 10:00:00"),
        ("c", "12", "1", "2024-01-01 10:00:00"), ("d", None, "1", "2024-01-01 10:00:00"),
        (None, "13", "1", "2024-01-01 10:00:00"), ("e", None, "1", "2024-01-02 10:00:00"), ("f", "10", "1", None)])
    found = coop.active_clients_approx(events)
    assert {tuple(r) for r in found.collect()} == {(dt.date(2024, 1, 1), 4, 4, "12"), (dt.date(2024, 1, 2), 0, 1, None)}
    found.explain()
    keys = re.findall(r"keys?=\[([^\]]*)\], functions=\[[^\n]*approx_count_distinct", capsys.readouterr().out)
    assert keys and all(re.fullmatch(r"fecha#\d+", key) for key in keys)


def test_labels_lose_outer_white_space(spark):
    rows = spark.createDataFrame([("\t a \n b\t",), ("\t",), (None,)], "label string")
    assert [r[0] for r in rows.select(C.tidy_label("label", "upper")).collect()] == ["A B", None, None]
