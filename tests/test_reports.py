"""Portfolio, message and commission reports and the master file load, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recaudo.plans import bank, coop, master_file


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_bridge_explains_each_change_of_the_total(spark):
    history = spark.createDataFrame([
        ("a", day(1), 10), ("b", day(1), 5), ("a", day(2), 7), ("c", day(2), 4), ("a", day(3), 9), ("b", day(3), 5),
    ], "CEDULA string, TIME_STAMP date, debt int").select("*", F.col("debt").cast("decimal(18,2)").alias("VALOR_TOTAL_DEUDA"))
    found = {tuple(r) for r in bank.portfolio_bridge(history).collect()}
    assert found == {(day(1), 0, 15, 0, 0, 0, 15, 0, 2, 0, 2), (day(2), 15, 4, 5, 0, 3, 11, 2, 1, 1, 2),
                     (day(3), 11, 5, 4, 2, 0, 14, 2, 1, 1, 2)}


def test_funnel_counts_debtors_and_payments_once(spark):
    messages = spark.createDataFrame([
        (202401, "t", "SENT", "123456789", "2024-01-01"), (202401, "t", "SENT", "123456789", "2024-01-01"),
        (202401, "t", "read", "0123456789", "2024-01-03"), (202401, "t", "failed", "2", "2024-01-01"),
        (None, "t", "delivered", "3", "2024-01-01"), (None, "u", None, "3", "2024-01-01"),
    ], "CAMPANIA long, TEMPLATE string, ULTIMO_ESTADO_MSJ string, CEDULA string, at string").select(
        "*", F.to_timestamp("at").alias("CREATED_AT"))
    intents = spark.createDataFrame([("123456789", "2024-01-16 23:00:00"), ("3", "2024-01-17 00:00:00")],
                                    "CEDULA string, at string").select("CEDULA", F.to_timestamp("at").alias("CREATED_AT"))
    detail = spark.createDataFrame([
        ("0123456789", day(10), "PAGO_INFERIDO", Decimal(5)), ("0123456789", day(18), "PAGO_INFERIDO", Decimal(2)),
        ("0123456789", day(19), "PAGO_INFERIDO", Decimal(1)), ("3", day(2), "SIN_CAMBIO", Decimal(0)),
    ], "CEDULA string, TIME_STAMP date, TIPO_CAMBIO string, MONTO_PAGO decimal(18,2)")
    found = {tuple(r) for r in bank.template_funnel(messages, intents, detail).collect()}
    assert found == {(202401, "t", 3, 2, 1, 1, 1, 1, 1, 7), (None, "t", 1, 1, 0, 0, 1, 0, 0, 0), (None, "u", 1, 0, 0, 0, 0, 0, 0, 0)}


def test_commission_is_credited_to_a_chat_before_a_message(spark):
    versions = [(f"{i}-1", str(i), day(at), due, principal) for i in (1, 2, 3) for at, due, principal in ((5, 100, 1000), (20, 60, 900))]
    history = spark.createDataFrame(versions, "UNIQUE_ID string, CEDULA string, FECHA_PROCESO date, due int, principal int").select(
        "UNIQUE_ID", "CEDULA", "FECHA_PROCESO", F.col("FECHA_PROCESO").cast("timestamp").alias("TIME_STAMP"),
        F.col("FECHA_PROCESO").cast("timestamp").alias("valid_from"), F.lit(1).alias("CAMPANA"),
        F.lit("Activo").alias("ESTADO_PRD"), F.lit("Ana Paz").alias("NOMBRE_COMPLETO"), F.lit(10).cast("long").alias("DIAS_MORA"),
        F.lit(0).cast("decimal(18,2)").alias("VL_MIN_PAGO"), F.col("due").cast("decimal(18,2)").alias("PAGO_MINIMO"),
        F.lit(0).cast("decimal(18,2)").alias("VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1"),
        F.col("principal").cast("decimal(18,2)").alias("SALDO_CAPITAL"))
    intents = spark.createDataFrame([("1-1", "2024-01-10 10:00:00"), ("1-1", "2024-01-10 10:05:00"), ("3-1", "2024-01-04 10:00:00")],
                                    "id_cliente string, at string").select("id_cliente", F.to_timestamp("at").alias("created_at"))
    messages = spark.createDataFrame([("1", "1", "2024-01-15 09:00:00"), ("2", "1", "2024-01-18 09:00:00")],
                                     "cedula string, tarjeta_dig string, at string").select(
        "cedula", "tarjeta_dig", F.to_timestamp("at").alias("timestamp"), F.lit("read").alias("status"),
        F.lit("reminder").alias("templatename"), F.lit("utility").alias("category"), F.lit("Hello").alias("message"))
    found = {tuple(r) for r in coop.commission_statement(history, intents, messages).collect()}
    paid = (day(20), "Ana Paz", "ACTIVO", 1, Decimal("40.00"), Decimal("1.20"), Decimal("0.03"), 10)
    assert found == {
        ("1-1", *paid, day(10), "INTERACCION_Y_PAGO", 2, 5, None, None, None, None),
        ("2-1", *paid, day(18), "MENSAJE_SIN_INTERACCION_Y_PAGO", 1, None, "reminder", "utility", "read", "Hello")}


def test_master_file_load(spark, tmp_path):
    new, old = "2024-01-02 00:00:00", "2024-01-01 00:00:00"
    files = spark.createDataFrame([
        ("coop/a/maestro_1.csv", old, 1, "cedula"), ("coop/a/maestro_1.csv", old, 2, "9"),
        ("coop/maestro/other.csv", "2024-01-09 00:00:00", 1, "cedula"),
        ("coop/b/maestro_2.csv", new, 1, " "), ("coop/b/maestro_2.csv", new, 2, "Nombre, CEDULA ,edad,extra,tarjeta_dig"),
        ("coop/b/maestro_2.csv", new, 4, '"Paz, ""Ana""", 12 ,3.5,x,7'), ("coop/b/maestro_2.csv", new, 4, '"Paz, ""Ana""", 12 ,3.5,x,7'),
        ("coop/b/maestro_2.csv", new, 5, "Eva,1x,NaN"), ("coop/b/maestro_2.csv", new, 6, "a,1,2,3,4,"),
    ], "path string, at string, line_no long, line string").select("path", F.to_timestamp("at").alias("modified_at"), "line_no", "line")
    store = str(tmp_path)
    assert master_file.load_master_file(files, store) == 2
    rows = {tuple(r) for r in spark.read.parquet(f"{store}/master").collect()}
    assert rows == {(12, 7, None, 'Paz, "Ana"', None, 3.5, None), (None, None, None, "Eva", None, None, None)}
    assert [r["line_no"] for r in spark.read.parquet(f"{store}/quarantine").collect()] == [6]
    assert spark.read.parquet(f"{store}/backup/day=2024-01-02").count() == 4
    assert master_file.load_master_file(files, store) == 2
    assert master_file.load_master_file(files, store, action="INSERT_INTO") == 4
    with pytest.raises(ValueError, match="no landed file"):
        master_file.load_master_file(files, store, contains="MAESTRO")
