"""Loading landed files into raw tables, and changes between master files, on made-up files."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from recaudo.plans import coop_audits, load_log
from recaudo.sources.actions import load_table


def _files(spark, fetches):
    """``fetches``: path, day of fetch and lines of made-up files."""
    rows = [(path, f"2024-02-{day:02} 00:00:00", no, line) for path, day, lines in fetches for no, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, at string, line_no long, line string").select(
        "path", F.to_timestamp("at").alias("modified_at"), "line_no", "line")


def test_load_actions_differ(spark):
    root, table = tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"loads_{uuid.uuid4().hex}"
    one, other = spark.sql("SELECT 1 AS a, 'x' AS b"), spark.sql("SELECT '2' AS a")
    with pytest.raises(ValueError, match="doesn't exist"):
        load_table(one, table, "TRUNCATE", root)
    with pytest.raises(ValueError, match="unknown load action"):
        load_table(one, table, "truncate", root)
    assert load_table(one, table, "INSERT_INTO", root).collect() == [(1, "x")]
    assert set(load_table(other, table, "INSERT_INTO", root).collect()) == {(1, "x"), (2, None)}
    assert load_table(other, table, "TRUNCATE", root).collect() == [(2, None)]
    with pytest.raises(ValueError, match="no column c"):
        load_table(one.withColumnRenamed("b", "c"), table, "TRUNCATE", root)
    dropped = load_table(other, table, "DROP", root)
    assert dropped.collect() == [("2",)] and dropped.dtypes == [("a", "string")]


LANDED = [
    ("calls/reporte_llamadas_2024-01-01.csv", 1, ["Uniqueid,Agent", "1,a"]),
    ("calls/reporte_llamadas_2024-01-01.csv", 2, ["Uniqueid,Agent", "1,a", "", "2", "3,c,surplus"]),
    ("calls/x/REPORTE_llamadas_2024-01-03.csv", 4, ["Agent", "d"]),
    ("calls/campana alt 2024-01-03.csv", 4, ["title", "ID,Motivo", "1,m"]),
    ("coop/maestro_20240201.csv", 1, ["cedula,tarjeta_dig", "1,1", "2,2"]),
    ("coop/maestro_20240202.csv", 2, ["tarjeta_dig,cedula", "3,3"]),
    ("coop/maestro.csv", 9, ["cedula", "9"]), ("notes_2024-01-01.txt", 1, ["x"]),
]
LOGGED = {  # feed, day, fetches, action, loaded, rejected, rows of the table
    ("detalle", 1, 2, "INSERT_INTO", 2, 1, 2), ("detalle", 2, 0, None, 0, 0, 2), ("detalle", 3, 1, "INSERT_INTO", 1, 0, 3),
    ("campana_base", 1, 0, None, 0, 0, 0), ("campana_base", 2, 0, None, 0, 0, 0), ("campana_base", 3, 0, None, 0, 0, 0),
    ("campana_alt", 1, 0, None, 0, 0, 0), ("campana_alt", 2, 0, None, 0, 0, 0), ("campana_alt", 3, 1, "INSERT_INTO", 1, 0, 1),
    ("maestro", 1, 1, "DROP", 2, 0, 2), ("maestro", 2, 1, "DROP", 1, 0, 1),
}


def _logged(log):
    return {(r["feed"], r["dia"].day, r["descargas"], r["accion"], r["filas_cargadas"], r["filas_rechazadas"], r["total_tabla"])
            for r in log.collect()}


def test_every_day_is_logged(spark):
    store, tables = tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"raw_{uuid.uuid4().hex}"
    assert _logged(load_log.load_feeds(_files(spark, LANDED), store, tables)) == LOGGED
    assert {(r["uniqueid"], r["agent"]) for r in spark.table(f"{tables}_detalle").collect()} == {("1", "a"), ("2", None), (None, "d")}
    assert [r["cedula"] for r in spark.table(f"{tables}_maestro").collect()] == ["3"]
    assert [r["line"] for r in spark.read.parquet(f"{store}/rejected").collect()] == ["3,c,surplus"]
    later = _files(spark, [("reporte_llamadas_2024-01-04.csv", 5, ["Agent", "e"])])
    again = load_log.load_feeds(later, tempfile.mkdtemp(prefix="run-", dir="/tmp"), tables)
    assert ("detalle", 4, 1, "INSERT_INTO", 1, 0, 4) in _logged(again)
    with pytest.raises(ValueError, match="doesn't exist"):
        load_log.load_feeds(later, tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{tables}_new", {"detalle": "TRUNCATE"})


def test_a_folder_of_files_is_loaded(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number, (path, day, lines) in enumerate(LANDED):
        # A folder keeps one file of a name, so each fetch gets a folder of its own.
        name = os.path.join(root, str(number), path)
        os.makedirs(os.path.dirname(name))
        with open(name, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(name, (1_700_000_000 + day,) * 2)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert _logged(load_log.load_folder(spark, root, store, f"raw_{uuid.uuid4().hex}")) == LOGGED


def test_changes_between_master_files(spark):
    header = "cedula,tarjeta_dig,celular,nombre,edad"
    files = _files(spark, [
        ("maestro_b.csv", 1, [header, "1,1,300,Ana,30", "2,2,301,Eva,40", "4,4,1,Leo,1", "x,9,1,Bad,1"]),
        ("maestro_a.csv", 2, [header, "1,1, 300 ,Ana,30.0", "1,1,300,ANA,", "3,3,302,Luz,50", "4,4,1,Leo,1"]),
        ("maestro_c.csv", 3, [header, "2,2,301,Eva,41", "1,1,300,ANA,x", "4,4,1,Leo,1"])])
    found = {(r["path"][8], r["cedula"], r["tipo"], r["columna"], r["valor_anterior"], r["valor_nuevo"])
             for r in coop_audits.master_changes(files).collect()}
    assert found == {
        ("a", 1, "CAMBIO", "nombre", "Ana", "ANA"), ("a", 1, "CAMBIO", "edad", "30", None), ("a", 2, "BAJA", None, None, None),
        ("a", 3, "ALTA", None, None, None), ("c", 2, "ALTA", None, None, None), ("c", 3, "BAJA", None, None, None)}
