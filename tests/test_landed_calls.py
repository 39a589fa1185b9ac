"""The calls run from landed export files, against files read one by one with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recaudo.plans import calls, landed_calls
from recaudo.sources.tables import load

LANDED = "path string, modified_at timestamp, line_no long, line string"
DETAIL = [name for name in landed_calls.DETAIL_HEADERS]
CAMPAIGN = [name for name in landed_calls.CAMPAIGN_HEADERS]


def plain_exports(lines: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Rows of the newest detail and campaign files of every complete day, as (values..., file name)."""
    fetches, newest, found = {}, {}, {}
    for path, at, number, line in lines:
        if line.strip():
            fetches.setdefault((path, at), {})[number] = line
    for path, at in fetches:
        name = path.rsplit("/", 1)[-1].lower()
        day = next((name[i:i + 10] for i in range(len(name)) if name[i:i + 10].count("-") == 2
                    and name[i:i + 10].replace("-", "").isdigit()), None)
        alternate = any(marker in name for marker in (" alt", "_alt", "-alt", "alt."))
        kind = "detail" if "reporte_llamadas" in name else ("alt" if alternate else "base") if "campana" in name else None
        if day and kind:
            newest[day, kind] = max(newest.get((day, kind), (at, path)), (at, path))
    for (day, kind), (at, path) in newest.items():
        own = fetches[path, at]
        rows = list(csv.reader(own[number] for number in sorted(own)))[kind != "detail":]
        headers = [calls.normalize_header(name) for name in rows[0]]
        wanted = landed_calls.DETAIL_HEADERS if kind == "detail" else landed_calls.CAMPAIGN_HEADERS
        places = {name: next((headers.index(h) for h in names if h in headers), None) for name, names in wanted.items()}
        found[day, kind] = places["uniqueid"] is not None and [
            tuple((row[at] or None) if at is not None and at < len(row) else None for at in places.values()) + (f"export_{kind} {day}",)
            for row in rows[1:] if len(row) <= len(headers)]
    failed = {day for (day, _), rows in found.items() if rows is False}
    good = {key: rows for key, rows in found.items() if key[0] not in failed}
    return ([row for (_, kind), rows in good.items() if kind == "detail" for row in rows],
            [row for (_, kind), rows in good.items() if kind != "detail" for row in rows])


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_equals_files_read_one_by_one(spark, data_root, folder):
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip("no such tables")
    files = load(spark, os.path.join(data_root, folder), "landing_files").select("path", "modified_at", "line_no", "line")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mart, n_rows = landed_calls.load_landed_calls(files, store)
    detail, campaigns = plain_exports([tuple(row) for row in files.collect()])
    expected = calls.mart_replay(
        spark.createDataFrame(detail, ", ".join(f"{name} string" for name in [*DETAIL, "source_file"])),
        spark.createDataFrame([(*row, dt.datetime(2024, 1, 1)) for row in campaigns],
                              ", ".join(f"{name} string" for name in [*CAMPAIGN, "source_file"]) + ", file_modified timestamp"))
    assert mart.count() > 500 and same_rows(mart, expected)

    backup = spark.read.parquet(f"{store}/backup")
    text = [F.col(name).cast("string").alias(name) for name in backup.columns]
    written = spark.read.options(**landed_calls.CSV_FORMAT).csv(f"{store}/csv")
    assert same_rows(written.select(*text), backup.select(*text))
    latest = backup.where(F.col("run_day") == backup.agg(F.max("run_day")).first()[0])
    assert n_rows == latest.count() and same_rows(spark.read.parquet(f"{store}/raw_calls"), latest.drop("run_day"))


def made_up_day(day: str, headers: str, detail: list[str], form: str = "Phone,Unique ID,Estado") -> list[tuple]:
    """Made-up exports of one day: a call detail and a base campaign file with a title."""
    at = dt.datetime.fromisoformat(f"{day}T07:00:00")
    return ([(f"in/reporte_llamadas_{day}.csv", at, i, line) for i, line in enumerate([headers, *detail])]
            + [(f"in/Campana_{day}.csv", at, i, line) for i, line in enumerate(
                ["Forms", "", form, *[f'"09,9",{i},"said ""yes"""' for i in range(4)]])])


def test_each_file_is_read_by_its_own_header(spark):
    days = [
        made_up_day("2024-01-01", "Uniqueid,No. Agent,Status,Queue", ["1,7,BUSY,a", "2,7,BUSY,a,surplus", "3,8"]),
        made_up_day("2024-01-02", "Queue,,ID Unico,ID", ["b,x,1,0", "b,x,2"]),
        made_up_day("2024-01-03", "Queue,Status", ["c,BUSY"]),
        made_up_day("2024-01-04", "ID", ["3"], form="Phone,Estado"),
        made_up_day("2024-01-05", "ID", ["3"])[:2],
    ]
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, _ = landed_calls.load_landed_calls(spark.createDataFrame(days[0], LANDED), store)
    assert {(r["unique_id"], r["call_status"], r["identificador_operador"], r["state"]) for r in first.collect()} == {
        ("1", "BUSY", "7", 'said "yes"'), ("3", None, "8", 'said "yes"')}
    files = spark.createDataFrame(sum(days, []), LANDED)
    mart, n_rows = landed_calls.load_landed_calls(files, store)
    assert {(r["unique_id"], r["fecha_carga"][:10]) for r in mart.collect()} == {
        ("1", "2024-01-02"), ("2", "2024-01-02"), ("3", "2024-01-01")}
    assert n_rows == 2
    again, n_rows = landed_calls.load_landed_calls(files, store)
    assert n_rows == 2 and again.inputFiles() == mart.inputFiles()
