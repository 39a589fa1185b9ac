"""Column rules on small hand-made values, including blanks, junk and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.plans import calls


def one_col(spark, values, rule, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_money_macro(spark):
    raw = ["1234.5", "1234,5", "1,234", "-5", "1.234,50", "1,234.50", "$100", "null", "", "  ", None, " 12.345 "]
    want = ["1234.50", "1234.50", "1.23", "-5.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "12.35"]
    assert one_col(spark, raw, C.money) == [Decimal(w) for w in want]


def test_money_locale(spark):
    raw = ["1.234,50", "1,234.50", "1234,5", "$100", "€ 7", "null", "", None, "abc"]
    want = ["1234.50", "1234.50", "1234.50", "100.00", "7.00", "0.00", "0.00", "0.00", "0.00"]
    assert one_col(spark, raw, C.money_locale) == [Decimal(w) for w in want]


def test_date_layouts(spark):
    raw = ["2024-03-05", "05/03/2024", "5/3/2024", "03-05-2024", "2024-03-05 10:00:00", "31/02/2024", "N/A", "", None]
    d = dt.date(2024, 3, 5)
    assert one_col(spark, raw, C.date_text) == [d, d, d, d, d, None, None, None, None]


def test_instants(spark):
    raw = ["2024-01-05 10:00:00", "2024-01-05T10:00:00-05:00", "2024-01-05T10:00:00Z", " 2024-01-05 10:00:00.5 ",
           "10:00:00", "-", "", None]
    got = one_col(spark, raw, C.instant)
    assert got[0] == dt.datetime(2024, 1, 5, 10)
    assert got[1] == dt.datetime(2024, 1, 5, 15)
    assert got[2] == dt.datetime(2024, 1, 5, 10)
    assert got[3] == dt.datetime(2024, 1, 5, 10, 0, 0, 500000)
    assert got[4:] == [None] * 4


def test_instants_in_other_zone(spark):
    got = one_col(spark, ["2024-01-05 10:00:00", "2024-01-05T10:00:00Z"], lambda c: C.instant(c, "America/Bogota"))
    assert got == [dt.datetime(2024, 1, 5, 15), dt.datetime(2024, 1, 5, 10)]


def test_durations(spark):
    raw = ["0:01:05", "25:00:00", "-", " 0:01:05", "0:61:00", None]
    assert one_col(spark, raw, C.wait_seconds) == [65, None, None, None, None, None]
    assert one_col(spark, raw, C.talk_seconds) == [65, 90000, 0, 0, 3660, 0]


def test_days_overdue(spark):
    assert one_col(spark, ["12.5", "-3", "x", None, "7", " 2 "], C.days_overdue) == [13, 0, 0, 0, 7, 2]


def test_national_id_pad(spark):
    assert one_col(spark, ["123456789", "12345678", "0123456789", " 23456789"], C.pad_national_id) == [
        "0123456789", "12345678", "0123456789", "0 23456789"]


def test_name_parts(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("Ana María", "Pérez Gómez"), (" Luis", "De la Cruz"), ("Eva", "Paz"), (None, "Ruiz")],
                               "n string, a string")
    got = df.select(C.full_name("n", "a"), C.first_word("n"), C.first_surname("a")).collect()
    assert [tuple(r) for r in got] == [
        ("Ana María Pérez Gómez", "Ana", "Pérez"), ("Luis De la Cruz", "", None), ("Eva Paz", "Eva", None),
        (None, None, "Ruiz")]


def test_labels(spark):
    raw = ["  castigado ", "CASTIGADO", "Castigado  Total", "", None]
    assert one_col(spark, raw, lambda c: C.tidy_label(c, "upper")) == [
        "CASTIGADO", "CASTIGADO", "CASTIGADO TOTAL", None, None]


def test_key_column_fallbacks():
    assert calls.key_column(["a", "UniqueID"]) == "UniqueID"
    assert calls.key_column(["id", "ID Unico"]) == "ID Unico"
    assert calls.key_column(["x", "id"]) == "id"
    assert calls.key_column(["x"]) is None


def test_variant(spark):
    names = ["Campana ALT 2024-01-05.csv", "campana_alt.csv", "x-Alt-1.csv", "alternativa 2024.csv", "base.csv"]
    assert one_col(spark, names, calls.variant) == ["alt", "alt", "alt", "base", "base"]


@pytest.mark.parametrize("days,payment,fee", [
    (10, "500", "0.37"), (20, "300", "4.83"), (45, "1500", "5.18"), (45, "1500.01", "17.83"), (0, "500", "0.37"),
    (10000, "1000", "90.70"), (None, "50", "0.37")])
def test_fee_schedule(spark, days, payment, fee):
    from recaudo.plans import bank
    df = spark.createDataFrame([(days, Decimal(payment))], "d int, p decimal(18,2)")
    got = df.select(bank.fee_columns(F.col("p"), F.col("d"))["Honorario"]).first()[0]
    assert round(got, 2) == Decimal(fee)
