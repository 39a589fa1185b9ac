"""Bank KPIs of weeks, months and all time, with every debtor counted once in each.

Daily debtor counts don't add up to those of a week. So each day keeps, beside its sums, the set of its debtors as
bitmaps over numbered debtors; the sets of any days can be merged and counted exactly without the detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.plans import bank
from recaudo.session import stored, work_dir
from recaudo.sources.tables import load

#: Counted column of the KPIs and the flag of a debtor's day that counts there (None: every day).
COUNTS = {"NUMERO_CLIENTES": None, "CLIENTES_INTERACTUARON": "later", "GESTION_COBRO": "managed", "INFERENCIAS_PAGO": "paid"}
SUMS = {"VALOR_USD_INFERENCIAS": "decimal(28,2)", "VALOR_USD_HONORARIOS": "decimal(28,6)", "VALOR_USD_GESTION": "decimal(28,2)"}
RATES = {"PORC_CLIENTES_INTERACT": "CLIENTES_INTERACTUARON", "PORC_GESTION_COBRO": "GESTION_COBRO",
         "PORC_INFERENCIAS_PAGO": "INFERENCIAS_PAGO"}
#: Debtors are numbered within groups, so that no task sees them all.
NUMBER_GROUPS = 16


def number_debtors(days: DataFrame) -> DataFrame:
    """Each CEDULA of ``days`` with a number from 1 within its ``number_group``."""
    ids = days.select("CEDULA").distinct().withColumn("number_group", F.pmod(F.xxhash64("CEDULA"), F.lit(NUMBER_GROUPS)).cast("int"))
    return ids.withColumn("number", F.row_number().over(Window.partitionBy("number_group").orderBy("CEDULA")))


def store_daily_summary(debtor_days: DataFrame, store: str) -> None:
    """Write ``store``/debtors, the bitmaps of each day's debtors, and ``store``/amounts, the day's sums.

    ``debtor_days`` has one row per debtor and FECHA_PROCESO, as ``bank.debtor_days`` gives them.
    """
    numbers = number_debtors(debtor_days).withColumnRenamed("CEDULA", "who")
    numbered = debtor_days.join(numbers, F.col("CEDULA").eqNullSafe(F.col("who")))
    place = F.bitmap_bit_position("number")
    (numbered.groupBy("FECHA_PROCESO", "number_group", F.bitmap_bucket_number("number").alias("bucket"))
     .agg(*[F.bitmap_construct_agg(place if flag is None else F.when(F.col(flag) == 1, place)).alias(name)
            for name, flag in COUNTS.items()])
     .write.parquet(f"{store}/debtors"))
    debtor_days.groupBy("FECHA_PROCESO").agg(*[
        F.coalesce(F.sum(amount), F.lit(0)).cast(kind).alias(name)
        for (name, kind), amount in zip(SUMS.items(), ["pay", "fee", "pay_managed"])]).write.parquet(f"{store}/amounts")


def periods_of(day: Column) -> Column:
    """The week (from Sunday), the month and the whole history that a day belongs to."""
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    month = F.trunc(day, "month")
    never = F.lit(None).cast("date")

    def period(kind: str, first: Column, last: Column) -> Column:
        return F.struct(F.lit(kind).alias("tipo_periodo"), first.alias("first"), last.alias("last"))

    return F.array(period("SEMANA", sunday, F.date_add(sunday, 6)), period("MES", month, F.last_day(day)),
                   period("TOTAL", never, never))


def period_kpis(spark: SparkSession, store: str) -> DataFrame:
    """KPIs per week, month and in all from the summary below ``store``."""
    def by_period(days: DataFrame) -> DataFrame:
        return days.select("*", F.inline(periods_of(F.col("FECHA_PROCESO"))))

    period = ["tipo_periodo", "first", "last"]
    merged = by_period(spark.read.parquet(f"{store}/debtors")).groupBy(*period, "number_group", "bucket").agg(
        *[F.bitmap_or_agg(name).alias(name) for name in COUNTS])
    counts = merged.groupBy(*period).agg(*[F.sum(F.bitmap_count(name)).alias(name) for name in COUNTS])
    sums = by_period(spark.read.parquet(f"{store}/amounts")).groupBy(*period).agg(
        F.min("FECHA_PROCESO").alias("from"), F.max("FECHA_PROCESO").alias("to"), F.count("*").alias("dias"),
        *[F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()]).withColumnsRenamed(
        {name: f"_{name}" for name in period})
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in period]
    return counts.join(sums, same).select(
        "tipo_periodo", F.coalesce("first", "from").alias("inicio"), F.coalesce("last", "to").alias("fin"), "dias",
        *COUNTS, *SUMS, *[(F.col(name) * 100.0 / F.col("NUMERO_CLIENTES")).alias(rate) for rate, name in RATES.items()])


def period_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    store = work_dir(spark, "bank_period_kpis")
    store_daily_summary(stored(bank.debtor_days(bank.fee_detail_job(spark, root), load(spark, root, "bank_intents"))), store)
    return period_kpis(spark, store)


# ----------------------------------------------------------------------------- recovery by month of entry

def recovery_vintages(detail: DataFrame, history: DataFrame) -> DataFrame:
    """Share of the debt of each entry month that was paid back, by full weeks since a debtor's first version.

    Debtors who entered on the same day pass their weeks together, so debts and payments are summed per entry day
    before weeks are laid out: those tables hold at most one row per entry day and week.
    """
    entries = history.groupBy("CEDULA").agg(F.min("TIME_STAMP").alias("entry"), F.min_by("VALOR_TOTAL_DEUDA", "TIME_STAMP").alias("debt"))
    end = history.agg(F.max("TIME_STAMP").alias("end"))
    weeks = (entries.groupBy("entry").agg(F.count("*").alias("n"), F.sum("debt").alias("debt")).join(F.broadcast(end))
             .withColumn("n_weeks", F.floor((F.datediff("end", "entry") + 1) / 7).cast("int")).where("n_weeks > 0")
             .select("entry", "n", "debt", F.explode(F.sequence(F.lit(0), F.col("n_weeks") - 1)).alias("semana")))
    paid = (detail.where("MONTO_PAGO <> 0").join(entries.select("CEDULA", "entry"), "CEDULA")
            .groupBy("entry", F.floor(F.datediff("TIME_STAMP", "entry") / 7).cast("int").alias("semana"))
            .agg(F.sum("MONTO_PAGO").alias("paid")))
    so_far = Window.partitionBy("entry").orderBy("semana").rowsBetween(Window.unboundedPreceding, 0)
    curves = weeks.join(paid, ["entry", "semana"], "left").withColumn("paid", F.sum("paid").over(so_far))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)")

    sums = curves.groupBy(F.trunc("entry", "month").alias("cosecha"), "semana").agg(
        F.sum("n").alias("deudores"), total("debt").alias("deuda_inicial"), total("paid").alias("pagado_acumulado"))
    share = F.col("pagado_acumulado").cast("double") * 100 / F.nullif(F.col("deuda_inicial").cast("double"), F.lit(0.0))
    return sums.withColumn("porcentaje_recuperado", F.coalesce(share, F.lit(0.0)))


def recovery_vintages_job(spark: SparkSession, root: str) -> DataFrame:
    history = stored(bank.snapshot_job(spark, root).select(
        "CEDULA", "TIME_STAMP", "CAMPANIA", "RESPOND", "DIAS_MORA", "PAGO_MINIMO", "VALOR_TOTAL_DEUDA"))
    return recovery_vintages(bank.fee_detail(history), history)


PERIOD_KPIS_SQL = f"""
WITH last_chat AS (SELECT CEDULA, MAX(CAST(CREATED_AT AS DATE)) AS last_day FROM bank_intents GROUP BY CEDULA),
days AS (
  SELECT d.*, l.last_day > d.FECHA_PROCESO AS later
  FROM ({bank.FEE_DETAIL_SQL}) d LEFT JOIN last_chat l ON d.CEDULA = l.CEDULA),
periods AS (
  SELECT 'SEMANA' AS tipo_periodo, FECHA_PROCESO - CAST(dayofweek(FECHA_PROCESO) AS INTEGER) AS inicio,
         FECHA_PROCESO - CAST(dayofweek(FECHA_PROCESO) AS INTEGER) + 6 AS fin, * FROM days
  UNION ALL
  SELECT 'MES', CAST(date_trunc('month', FECHA_PROCESO) AS DATE), last_day(FECHA_PROCESO), * FROM days
  UNION ALL
  SELECT 'TOTAL', (SELECT MIN(FECHA_PROCESO) FROM days), (SELECT MAX(FECHA_PROCESO) FROM days), * FROM days)
SELECT tipo_periodo, inicio, fin, COUNT(DISTINCT FECHA_PROCESO) AS dias, COUNT(DISTINCT CEDULA) AS clientes,
       COUNT(DISTINCT CEDULA) FILTER (WHERE later) AS interactuaron,
       COUNT(DISTINCT CEDULA) FILTER (WHERE RESPOND = 2) AS gestion,
       COUNT(DISTINCT CEDULA) FILTER (WHERE TIPO_CAMBIO = 'PAGO_INFERIDO') AS pagaron,
       SUM(MONTO_PAGO), SUM(Honorario), COALESCE(SUM(MONTO_PAGO) FILTER (WHERE RESPOND = 2), 0),
       interactuaron * 100.0 / clientes, gestion * 100.0 / clientes, pagaron * 100.0 / clientes
FROM periods GROUP BY tipo_periodo, inicio, fin
"""

RECOVERY_VINTAGES_SQL = f"""
WITH history AS ({bank.SNAPSHOT_SQL}), detail AS ({bank.FEE_DETAIL_SQL}),
entries AS (
  SELECT CEDULA, CAST(MIN(TIME_STAMP) AS DATE) AS entry, arg_min(VALOR_TOTAL_DEUDA, TIME_STAMP) AS debt FROM history GROUP BY CEDULA),
weeks AS (
  SELECT e.*, k.semana FROM entries e, (SELECT CAST(unnest(range(60)) AS INTEGER) AS semana) k
  WHERE e.entry + 7 * k.semana + 6 <= (SELECT CAST(MAX(TIME_STAMP) AS DATE) FROM history)),
paid AS (
  SELECT w.*, (SELECT COALESCE(SUM(MONTO_PAGO), 0) FROM detail d
               WHERE d.CEDULA = w.CEDULA AND d.FECHA_PROCESO <= w.entry + 7 * w.semana + 6) AS paid
  FROM weeks w)
SELECT CAST(date_trunc('month', entry) AS DATE) AS cosecha, semana, COUNT(*), SUM(debt), SUM(paid),
       CASE WHEN SUM(debt) = 0 THEN 0 ELSE SUM(paid) * 100.0 / SUM(debt) END
FROM paid GROUP BY cosecha, semana
"""
