"""Calendar attributes of a date, as the reporting layer labels them.

Week numbers follow the reporting conventions: ``semana_anio`` counts Sunday-based
weeks (0-53, first Sunday opens week 1), ``anio_semana_str`` uses Monday-based weeks,
``semana_iso`` is the ISO week and ``dia_semana_iso`` is 0 for Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions.cleaning import DAY_PARTS

# Spanish month names, January to December.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre"]
# Spanish day names, Sunday to Saturday.
DAY_NAMES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2030-12-31"


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of date column ``d``, in reporting order."""
    year = F.year(d)
    dow = F.dayofweek(d)  # Sunday = 1
    sunday_week = F.floor((F.dayofyear(d) + 7 - dow) / 7).cast("int")
    monday_week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return {
        "anio": year,
        "trimestre": F.quarter(d),
        "mes": F.month(d),
        "nombre_mes": _pick(MONTH_NAMES, F.month(d)),
        "semana_anio": sunday_week,
        "dia": F.dayofmonth(d),
        "dia_semana": dow,
        "nombre_dia": _pick(DAY_NAMES, dow),
        "dia_anio": F.dayofyear(d),
        "dia_semana_iso": dow - 1,
        "semana_iso": F.weekofyear(d),
        "anio_semana": year * 100 + sunday_week,
        "anio_mes": year * 100 + F.month(d),
        "es_fin_de_semana": dow.isin(1, 7),
        "anio_mes_str": F.date_format(d, "yyyy-MM"),
        "anio_semana_str": F.concat(F.date_format(d, "yyyy"), F.lit("-W"), F.lpad(monday_week.cast("string"), 2, "0")),
    }


def calendar_daily(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("fecha_calendario"))
    d = F.col("fecha_calendario")
    cols = calendar_columns(d)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("long").alias("d_tiempo"), d,
        *[c.alias(n) for n, c in list(cols.items())[:13]],
        F.trunc(d, "month").alias("primer_dia_mes"),
        F.date_sub(d, F.dayofweek(d) - 1).alias("primer_dia_semana"),
        F.trunc(d, "quarter").alias("primer_dia_trimestre"),
        F.trunc(d, "year").alias("primer_dia_anio"),
        cols["es_fin_de_semana"].alias("es_fin_de_semana"),
        (((F.month(d) == 12) & (F.dayofmonth(d) == 25)) | ((F.month(d) == 1) & (F.dayofmonth(d) == 1))).alias("es_festivo"),
        cols["anio_mes_str"].alias("anio_mes_str"),
        cols["anio_semana_str"].alias("anio_semana_str"),
    )


def hour_block(hour: Column) -> Column:
    out = None
    for lo, hi, name in DAY_PARTS:
        out = F.when(hour.between(lo, hi), name) if out is None else out.when(hour.between(lo, hi), name)
    return out


def calendar_hourly(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every day times the 24 hours of the day, with the hour block."""
    daily = calendar_daily(spark, start, end).drop(
        "primer_dia_mes", "primer_dia_semana", "primer_dia_trimestre", "primer_dia_anio")
    hours = spark.range(24).select(F.col("id").cast("int").alias("hora_dia"))
    return daily.crossJoin(hours).withColumn("bloque_horario", hour_block(F.col("hora_dia")))
