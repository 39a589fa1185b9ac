"""Bank card portfolio: cleaning, ledger, history, payment inference, fees and KPIs.

The bank sends two deliveries per weekday: a collection portfolio and a
payment-agreement portfolio, one row per debtor card. The jobs here clean both,
stack them, keep an append-only ledger and a type-2 history per debtor, infer
payments from drops in the minimum due, price the collector's fee and report
daily KPIs.

Each ``*_job(spark, root)`` function reads the landing tables under ``root`` and
returns a DataFrame; the other functions are DataFrame-to-DataFrame steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.operators import quality as Q
from recaudo.operators.history import scd2_backfill
from recaudo.operators.rows import greatest_first, top_per_key
from recaudo.operators.skew import count_events_up_to, lag_within_key_by_day
from recaudo.session import stored
from recaudo.sources.tables import exists, load

AMOUNTS = ["VALOR_TOTAL_DEUDA", "SALDO_CAPITAL", "PAGO_MINIMO", "VALOR_NO_CUBIERTO"]

CLEAN_COLUMNS = [
    "NOMBRE_COMPLETO", "CEDULA", "CORREO", "DIRECCION", "CELULAR", "VALOR_TOTAL_DEUDA", "SALDO_CAPITAL",
    "PAGO_MINIMO", "VALOR_NO_CUBIERTO", "DIAS_MORA", "TARJETA", "MARCA", "CALIFICACION", "TARJETA_DIG",
    "TIPO_OPERACION", "FECHA_CORTE", "FECHA_PAGO", "BUCKET", "ESTADO_PRD", "EDAD", "VALIDACION", "CAMPANIA",
    "TIME_STAMP", "NOMBRE", "APELLIDO", "RESPOND", "FECHA_PROCESO",
]
PORTFOLIO_COLUMNS = CLEAN_COLUMNS + ["CRD", "ESTADO_CONVENIO"]

LEDGER_COLUMNS = [
    "ID_DEUDA", "NOMBRE_COMPLETO", "CEDULA", "VALOR_TOTAL_DEUDA", "SALDO_CAPITAL", "PAGO_MINIMO",
    "VALOR_NO_CUBIERTO", "DIAS_MORA", "MARCA", "CALIFICACION", "RESPOND", "TARJETA_DIG", "TIPO_OPERACION",
    "FECHA_CORTE", "BUCKET", "ESTADO_PRD", "EDAD", "FECHA_PAGO", "CAMPANIA", "ESTADO_CONVENIO", "TIME_STAMP",
]

CHANGE_COLUMNS = [
    "ID_DEUDA", "CEDULA", "TIME_STAMP", "PAGO_MINIMO", "PAGO_MINIMO_INICIAL", "PAGO_MINIMO_ULTIMO",
    "PAGO_MINIMO_PREVIO", "DIFERENCIA", "MONTO_PAGO", "AUMENTO_DEUDA", "TIPO_CAMBIO", "DIAS_MORA",
    "CALIFICACION", "RESPOND", "CAMPANIA", "BUCKET", "ESTADO_CONVENIO", "TIPO_GESTION",
]

CURRENT_COLUMNS = [
    "NOMBRE_COMPLETO", "CEDULA", "DIRECCION", "CELULAR", "CORREO", "CRD", "VALOR_TOTAL_DEUDA", "SALDO_CAPITAL",
    "PAGO_MINIMO", "VALOR_NO_CUBIERTO", "DIAS_MORA", "TARJETA", "MARCA", "CALIFICACION", "TARJETA_DIG",
    "TIPO_OPERACION", "FECHA_CORTE", "BUCKET", "ESTADO_PRD", "EDAD", "FECHA_PAGO", "CAMPANIA", "ESTADO_CONVENIO",
    "TIME_STAMP", "NOMBRE", "APELLIDO", "RESPOND", "VALIDACION", "FECHA_PROCESO",
]

# Collector's fee schedule by days overdue (inclusive bands):
# (low, high, rate % for payments 20-1499.99, rate % above 1500, minimum fee, maximum fee).
FEE_BANDS = [
    (1, 15, "0", "0", "0.37", "0.37"),
    (16, 30, "1.61", "1.71", "3.11", "7.92"),
    (31, 60, "2.59", "1.73", "5.18", "17.83"),
    (61, 90, "4.32", "2.59", "6.91", "25.77"),
    (91, 180, "6.91", "5.18", "8.64", "29.03"),
    (181, 9999, "9.07", "8.21", "8.64", "29.03"),
]
FEE_FLOOR = "0.37"  # charge used when the percentage charge is zero
SMALL_PAYMENT, LARGE_PAYMENT = "20", "1500"

# Outbound templates whose read receipt counts as a template contact.
CONTACT_TEMPLATES = [
    "rbc_primer_contacto_61_90", "rbc_primer_mensaje_241_360", "rbc_primer_mensaje_121_240",
    "rbc_primer_contacto_91_120", "rbc_tercer_contacto_31_60", "rbc_segundo_contacto_6_30",
    "rbc_primer_contacto_1_5", "rbc_compromiso_pago", "rbc_dias",
]
# Intents that mean the debtor asked for their balance.
BALANCE_INTENTS = ["detalle_saldo", "detalle_saldo_val"]


# ----------------------------------------------------------------------------- cleaning

def clean_feed(raw: DataFrame, agreements: bool) -> DataFrame:
    """Clean one bank feed and keep one row per (delivery date, padded id).

    The kept row has the latest statement cut-off (NULL last); remaining ties go to
    the row greatest in its output columns, so the result never depends on order.
    """
    extra = ["CRD", "ESTADO_CONVENIO"] if agreements else []
    out = raw.select(
        F.col("NOMBRE_COMPLETO"),
        C.pad_national_id("CEDULA").alias("CEDULA"),
        F.lit("example@email.com").alias("CORREO"),
        F.when(F.col("DIRECCION") != "null", F.col("DIRECCION")).alias("DIRECCION"),
        F.col("CELULAR"),
        *[C.money(a).alias(a) for a in AMOUNTS],
        F.col("DIAS_MORA").cast("long"), F.col("TARJETA"), F.col("MARCA"), F.col("CALIFICACION"),
        F.col("TARJETA_DIG"), F.col("TIPO_OPERACION"), F.col("FECHA_CORTE").cast("long"),
        C.date_text("FECHA_PAGO").alias("FECHA_PAGO"), F.col("BUCKET"), F.col("ESTADO_PRD"),
        F.col("EDAD").cast("long"),
        (F.lit("ok") if agreements else F.col("VALIDACION")).alias("VALIDACION"),
        F.col("CAMPANIA" if agreements else "MES_CAMPANIA").alias("CAMPANIA"),
        C.date_text("TIME_STAMP").alias("TIME_STAMP"),
        F.col("NOMBRE"), F.col("APELLIDO"),
        F.lit(1 if agreements else 2).cast("int").alias("RESPOND"),
        *[F.col(c) for c in extra],
    ).withColumn("FECHA_PROCESO", F.col("TIME_STAMP"))
    columns = CLEAN_COLUMNS + extra
    out = out.select(*columns)
    order = [F.col("FECHA_CORTE").desc_nulls_last()] + greatest_first(columns)
    return top_per_key(out, ["TIME_STAMP", "CEDULA"], order)


def collections_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(load(spark, root, "bank_collection_feed"), agreements=False)


def agreements_clean_job(spark: SparkSession, root: str) -> DataFrame:
    out = clean_feed(load(spark, root, "bank_agreement_feed"), agreements=True)
    return out.withColumn("ESTADO_CONVENIO", F.col("ESTADO_CONVENIO").cast("double"))


def portfolio(collections: DataFrame | None, agreements: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """Stack whichever cleaned feeds exist into the 29-column portfolio."""
    parts = []
    for part in (agreements, collections):
        if part is None:
            continue
        for c in ("CRD", "ESTADO_CONVENIO"):
            if c not in part.columns:
                part = part.withColumn(c, F.lit(None).cast("string" if c == "CRD" else "double"))
        parts.append(part.select(*PORTFOLIO_COLUMNS))
    if not parts:
        if spark is None:
            raise ValueError("a session is needed to build an empty portfolio")
        return spark.createDataFrame([], PORTFOLIO_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PORTFOLIO_SCHEMA = (
    "NOMBRE_COMPLETO string, CEDULA string, CORREO string, DIRECCION string, CELULAR string, "
    "VALOR_TOTAL_DEUDA decimal(18,2), SALDO_CAPITAL decimal(18,2), PAGO_MINIMO decimal(18,2), "
    "VALOR_NO_CUBIERTO decimal(18,2), DIAS_MORA bigint, TARJETA string, MARCA string, CALIFICACION string, "
    "TARJETA_DIG string, TIPO_OPERACION string, FECHA_CORTE bigint, FECHA_PAGO date, BUCKET string, "
    "ESTADO_PRD string, EDAD bigint, VALIDACION string, CAMPANIA string, TIME_STAMP date, NOMBRE string, "
    "APELLIDO string, RESPOND int, FECHA_PROCESO date, CRD string, ESTADO_CONVENIO double"
)


def portfolio_job(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio of whichever bank feeds lie below ``root``."""
    collections = collections_clean_job(spark, root) if exists(spark, root, "bank_collection_feed") else None
    agreements = agreements_clean_job(spark, root) if exists(spark, root, "bank_agreement_feed") else None
    return portfolio(collections, agreements, spark)


# ----------------------------------------------------------------------------- ledger and history

def ledger_rows(portfolio_df: DataFrame) -> DataFrame:
    """Ledger rows of a portfolio: dated rows with a repeatable debt id."""
    return (portfolio_df.where(F.col("TIME_STAMP").isNotNull())
            .withColumn("ID_DEUDA", C.sha256_key("CEDULA", F.date_format("TIME_STAMP", "yyyy-MM-dd"), "RESPOND"))
            .select(*LEDGER_COLUMNS))


def ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after loading every delivery in date order.

    Each delivery date is later than every date loaded before it, so the daily
    high-water rule admits every dated portfolio row exactly once; the backfill is
    therefore the dated portfolio itself. ``recaudo.plans.daily.append_bank_ledger``
    performs the same step one delivery at a time against a stored ledger.
    """
    return ledger_rows(portfolio_job(spark, root))


def snapshot_rows(portfolio_df: DataFrame) -> DataFrame:
    """One row per debtor and delivery: agreement rows first, then the latest, then greatest."""
    order = [F.col("RESPOND").asc_nulls_last(), F.col("TIME_STAMP").desc_nulls_last()] + greatest_first(PORTFOLIO_COLUMNS)
    dated = portfolio_df.where(F.col("TIME_STAMP").isNotNull())
    return top_per_key(dated, ["CEDULA", "TIME_STAMP"], order)


def snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of every debtor over all deliveries."""
    rows = snapshot_rows(portfolio_job(spark, root))
    return scd2_backfill(rows, "CEDULA", "TIME_STAMP").select(*PORTFOLIO_COLUMNS, "valid_from", "valid_to")


# ----------------------------------------------------------------------------- payments and fees

def _management(respond: Column) -> Column:
    return F.when(respond == 1, "CONVENIO").when(respond == 2, "COBRANZA").otherwise("OTRO")


def _classify_change(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag("PAGO_MINIMO").over(w)
    df = df.withColumn("PAGO_MINIMO_PREVIO", prev)
    diff = (F.coalesce(F.col("PAGO_MINIMO_PREVIO"), F.lit(0)) - F.col("PAGO_MINIMO")).cast(C.MONEY)
    first = F.col("PAGO_MINIMO_PREVIO").isNull() & (F.row_number().over(w) == 1)
    zero = F.lit(0).cast(C.MONEY)
    return (df.withColumn("DIFERENCIA", diff)
            .withColumn("__first", first)
            .withColumn("TIPO_CAMBIO", F.when(F.col("__first"), "SIN_CAMBIO")
                        .when(F.col("DIFERENCIA") > 0, "PAGO_INFERIDO")
                        .when(F.col("DIFERENCIA") < 0, "AUMENTO_DEUDA").otherwise("SIN_CAMBIO"))
            .withColumn("MONTO_PAGO", F.when(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO", F.col("DIFERENCIA")).otherwise(zero))
            .withColumn("AUMENTO_DEUDA", F.when(F.col("TIPO_CAMBIO") == "AUMENTO_DEUDA", -F.col("DIFERENCIA")).otherwise(zero).cast(C.MONEY))
            .withColumn("TIPO_GESTION", _management(F.col("RESPOND")))
            .drop("__first"))


def balance_changes(ledger: DataFrame) -> DataFrame:
    """Infer payments and debt increases from changes of the minimum due.

    Per (debtor, campaign), ordered by delivery date: a drop of the minimum due is a
    payment, a rise a debt increase; the first row of a campaign is no change. The
    partition holds one row per delivery, so windows stay small per key.
    """
    keys = ["CEDULA", "CAMPANIA"]
    order = [F.col("TIME_STAMP"), F.col("RESPOND"), F.col("ID_DEUDA")]
    out = _classify_change(ledger, keys, order)
    whole = Window.partitionBy(*keys)
    out = (out.withColumn("PAGO_MINIMO_INICIAL", F.when(F.col("TIME_STAMP") == F.min("TIME_STAMP").over(whole), F.col("PAGO_MINIMO")))
              .withColumn("PAGO_MINIMO_ULTIMO", F.when(F.col("TIME_STAMP") == F.max("TIME_STAMP").over(whole), F.col("PAGO_MINIMO"))))
    return out.select(*CHANGE_COLUMNS)


def balance_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return balance_changes(ledger_job(spark, root))


def _band_value(days: Column, pick) -> Column:
    out = None
    for band in FEE_BANDS:
        cond = days.between(band[0], band[1])
        val = pick(band)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def fee_columns(payment: Column, days: Column) -> dict[str, Column]:
    """Fee of one payment: rate by band and size, charge floor, clamp to the band."""
    money = "decimal(18,2)"
    rate_a = _band_value(days, lambda b: F.lit(Decimal(b[2])))
    rate_b = _band_value(days, lambda b: F.lit(Decimal(b[3])))
    last = FEE_BANDS[-1]
    rate_a = F.when(days > last[1], F.lit(Decimal(last[2]))).otherwise(rate_a)
    rate_b = F.when(days > last[1], F.lit(Decimal(last[3]))).otherwise(rate_b)
    small, large = F.lit(Decimal(SMALL_PAYMENT)), F.lit(Decimal(LARGE_PAYMENT))
    rate = F.coalesce(F.when((payment >= small) & (payment < large), rate_a)
                      .when(payment > large, rate_b), F.lit(Decimal("0"))).cast("decimal(5,2)")
    charge = (payment * rate / 100).cast("decimal(18,6)")
    charge = F.when(charge == 0, F.lit(Decimal(FEE_FLOOR))).otherwise(charge).cast("decimal(18,6)")
    lo = _band_value(days, lambda b: F.lit(Decimal(b[4]))).cast(money)
    hi = _band_value(days, lambda b: F.lit(Decimal(b[5]))).cast(money)
    fee = F.when(lo.isNull(), charge).when(charge < lo, lo).when(charge > hi, hi).otherwise(charge).cast("decimal(18,6)")
    return {"rate": rate, "Percentage_Charge": charge, "Honorario_Min": lo, "Honorario_Max": hi, "Honorario": fee}


def fees(changes: DataFrame) -> DataFrame:
    """Price the collector's fee of every inferred payment.

    The schedule is a handful of bands, so it is compiled into one CASE expression
    instead of a range join: no shuffle, no nested loop, and it stays in codegen.
    """
    paid = changes.where(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO")
    cols = fee_columns(F.col("MONTO_PAGO"), F.col("DIAS_MORA"))
    return paid.withColumns(cols)


def fees_job(spark: SparkSession, root: str) -> DataFrame:
    return fees(balance_changes_job(spark, root))


DETAIL_COLUMNS = [
    "ID", "CEDULA", "TIME_STAMP", "FECHA_PROCESO", "d_tiempo", "CAMPANIA", "RESPOND", "TIPO_GESTION", "DIAS_MORA",
    "PAGO_MINIMO", "PAGO_MINIMO_PREVIO", "DIFERENCIA", "MONTO_PAGO", "AUMENTO_DEUDA", "TIPO_CAMBIO", "Honorario",
]


def fee_detail(history: DataFrame) -> DataFrame:
    """Every history version with its inferred change and fee (0 for non-payments)."""
    out = _classify_change(history, ["CEDULA", "CAMPANIA"], [F.col("TIME_STAMP")])
    fee = fee_columns(F.col("MONTO_PAGO"), F.col("DIAS_MORA"))["Honorario"]
    return (out.withColumn("Honorario", F.when(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO", fee)
                           .otherwise(F.lit(0)).cast("decimal(18,6)"))
            .withColumn("FECHA_PROCESO", F.col("TIME_STAMP"))
            .withColumn("d_tiempo", F.date_format("TIME_STAMP", "yyyyMMdd").cast("int"))
            .withColumn("ID", C.sha256_key("CEDULA", F.date_format("TIME_STAMP", "yyyy-MM-dd")))
            .select(*DETAIL_COLUMNS))


def fee_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact table after upserting each run: equal to the detail over the full history."""
    return fee_detail(snapshot_job(spark, root))


# ----------------------------------------------------------------------------- portfolio movements and messages

def portfolio_bridge(history: DataFrame) -> DataFrame:
    """What moved the total debt from each delivery to the next: debtors in and out, rises and falls.

    ``history`` has one row per debtor and delivery. Each row looks back at the debtor's row before it,
    which counts only if it belongs to the delivery just before; the rest is one sum per delivery. The
    windows over all deliveries see one row for each of them.
    """
    by_day = Window.orderBy("TIME_STAMP")
    days = history.select("TIME_STAMP").distinct().withColumn("before", F.lag("TIME_STAMP").over(by_day))
    own = Window.partitionBy("CEDULA").orderBy("TIME_STAMP")
    debt = F.col("VALOR_TOTAL_DEUDA")
    rows = history.select("CEDULA", "TIME_STAMP", debt, F.lag("TIME_STAMP").over(own).alias("seen"),
                          F.lag(debt).over(own).alias("old")).join(F.broadcast(days), "TIME_STAMP")
    rows = rows.withColumn("stays", F.coalesce(F.col("seen") == F.col("before"), F.lit(False)))
    stays, change = F.col("stays"), debt - F.col("old")

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(name)

    sums = rows.groupBy("TIME_STAMP").agg(
        total(debt, "saldo_final"), F.count("*").alias("deudores_final"),
        total(F.when(~stays, debt), "saldo_entradas"), F.count_if(~stays).alias("deudores_entran"),
        total(F.when(stays, F.col("old")), "kept"), F.count_if(stays).alias("n_kept"),
        total(F.when(stays & (change > 0), change), "aumentos"), total(F.when(stays & (change < 0), -change), "disminuciones"))
    sums = sums.withColumns({
        "saldo_inicial": F.coalesce(F.lag("saldo_final").over(by_day), F.lit(0)).cast("decimal(28,2)"),
        "deudores_inicial": F.coalesce(F.lag("deudores_final").over(by_day), F.lit(0)).cast("long")})
    return sums.select(
        "TIME_STAMP", "saldo_inicial", "saldo_entradas",
        (F.col("saldo_inicial") - F.col("kept")).cast("decimal(28,2)").alias("saldo_salidas"), "aumentos", "disminuciones",
        "saldo_final", "deudores_inicial", "deudores_entran",
        (F.col("deudores_inicial") - F.col("n_kept")).alias("deudores_salen"), "deudores_final")


def portfolio_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_bridge(snapshot_job(spark, root))


VALID_MESSAGES = ["sent", "delivered", "read"]


def template_funnel(messages: DataFrame, intents: DataFrame, detail: DataFrame, days: int = 15) -> DataFrame:
    """Per campaign month and template: messages, and the debtors who wrote or paid within ``days`` of one.

    Messages, chats and payments are reduced to one row per debtor and day before they meet, so a heavy
    chatbot user counts no more than the days of a window. A payment counts once in each group.
    """
    group = ["CAMPANIA", "TEMPLATE"]
    status = F.lower("ULTIMO_ESTADO_MSJ")
    sent = messages.distinct().select(
        *group, status.alias("status"), F.coalesce(status.isin(VALID_MESSAGES), F.lit(False)).alias("valid"),
        C.pad_national_id("CEDULA").alias("debtor"), F.to_date("CREATED_AT").alias("day"))
    reached = sent.where("valid").select(*group, "debtor", "day").distinct()
    chats = intents.select(C.pad_national_id("CEDULA").alias("who"), F.to_date("CREATED_AT").alias("on")).distinct()
    paid = detail.where(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO").select(
        F.col("CEDULA").alias("who"), F.col("TIME_STAMP").alias("on"), "MONTO_PAGO")
    in_time = (F.col("debtor") == F.col("who")) & F.col("on").between(F.col("day"), F.date_add("day", days))
    parts = [
        sent.groupBy(*group).agg(
            F.count("*").alias("mensajes"), F.count_if("valid").alias("validos"),
            F.count_if(F.col("status") == "read").alias("leidos"), F.count_if(F.col("status") == "failed").alias("fallidos")),
        reached.select(*group, "debtor").distinct().groupBy(*group).agg(F.count("debtor").alias("deudores")),
        reached.join(chats, in_time, "left_semi").select(*group, "debtor").distinct().groupBy(*group).agg(
            F.count("*").alias("deudores_interactuaron")),
        reached.join(paid, in_time).select(*group, "debtor", "on", "MONTO_PAGO").distinct().groupBy(*group, "debtor").agg(
            F.sum("MONTO_PAGO").alias("amount")).groupBy(*group).agg(
            F.count("*").alias("deudores_pagaron"), F.sum("amount").alias("monto_pagado")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    counts = [name for name in stacked.columns if name not in (*group, "monto_pagado")]
    return stacked.groupBy(*group).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce(F.sum("monto_pagado"), F.lit(0)).cast(C.MONEY).alias("monto_pagado"))


def template_funnel_job(spark: SparkSession, root: str, days: int = 15) -> DataFrame:
    return template_funnel(load(spark, root, "bank_messages"), load(spark, root, "bank_intents"),
                           fee_detail_job(spark, root), days)


# ----------------------------------------------------------------------------- KPIs

def debtor_days(detail: DataFrame, intents: DataFrame) -> DataFrame:
    """One row per debtor and day with the flags the KPIs count.

    The latest intent date per id is a one-row-per-id aggregate (partially
    aggregated map-side, so heavy chatbot users do not skew it), joined back by id:
    a debtor 'interacted later' when that date is after the processing day.
    """
    last_intent = intents.groupBy("CEDULA").agg(F.max(F.to_date("CREATED_AT")).alias("__last_intent"))
    rows = detail.join(last_intent, "CEDULA", "left")
    return rows.groupBy("FECHA_PROCESO", "CEDULA").agg(
        F.max(F.coalesce(F.col("__last_intent") > F.col("FECHA_PROCESO"), F.lit(False)).cast("int")).alias("later"),
        F.max((F.col("RESPOND") == 2).cast("int")).alias("managed"),
        F.max((F.col("TIPO_CAMBIO") == "PAGO_INFERIDO").cast("int")).alias("paid"),
        F.sum("MONTO_PAGO").alias("pay"),
        F.sum("Honorario").alias("fee"),
        F.sum(F.when(F.col("RESPOND") == 2, F.col("MONTO_PAGO"))).alias("pay_managed"),
    )


def _kpi_frame(df: DataFrame, n: Column, later: Column, managed: Column, paid: Column,
               pay: str, fee: str, pay_managed: str) -> DataFrame:
    g = df.groupBy("FECHA_PROCESO").agg(
        n.cast("long").alias("NUMERO_CLIENTES"), later.cast("long").alias("CLIENTES_INTERACTUARON"),
        managed.cast("long").alias("GESTION_COBRO"), paid.cast("long").alias("INFERENCIAS_PAGO"),
        F.coalesce(F.sum(pay), F.lit(0)).cast("decimal(18,2)").alias("VALOR_USD_INFERENCIAS"),
        F.coalesce(F.sum(fee), F.lit(0)).cast("decimal(28,6)").alias("VALOR_USD_HONORARIOS"),
        F.coalesce(F.sum(pay_managed), F.lit(0)).cast("decimal(18,2)").alias("VALOR_USD_GESTION"),
    )

    def pct(c):
        return F.when(F.col("NUMERO_CLIENTES") == 0, F.lit(0.0)).otherwise(
            F.col(c).cast("double") * 100.0 / F.col("NUMERO_CLIENTES").cast("double"))

    return g.withColumns({"PORC_CLIENTES_INTERACT": pct("CLIENTES_INTERACTUARON"),
                          "PORC_GESTION_COBRO": pct("GESTION_COBRO"),
                          "PORC_INFERENCIAS_PAGO": pct("INFERENCIAS_PAGO")})


def daily_kpis(detail: DataFrame, intents: DataFrame) -> DataFrame:
    """Daily debtors, later chatbot contact, management, payments, fees and rates.

    Distinct counts are reduced to debtor-day flags first, so the day aggregate is a
    plain sum with no ``Expand`` of several distinct counts.
    """
    dd = debtor_days(detail, intents)
    return _kpi_frame(dd, F.count("*"), F.sum("later"), F.sum("managed"), F.sum("paid"), "pay", "fee", "pay_managed")


def daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis(fee_detail_job(spark, root), load(spark, root, "bank_intents"))


def daily_kpis_approx(detail: DataFrame, intents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily KPIs with HyperLogLog debtor counts and exact sums, for very large portfolios.

    Skips the debtor-day reduction: every count is a mergeable sketch computed in the
    same single aggregation as the exact sums.
    """
    last_intent = intents.groupBy("CEDULA").agg(F.max(F.to_date("CREATED_AT")).alias("__last_intent"))
    rows = detail.join(last_intent, "CEDULA", "left")
    ced = F.col("CEDULA")
    out = _kpi_frame(
        rows.withColumn("pay_managed", F.when(F.col("RESPOND") == 2, F.col("MONTO_PAGO"))),
        F.approx_count_distinct(ced, rsd),
        F.approx_count_distinct(F.when(F.col("__last_intent") > F.col("FECHA_PROCESO"), ced), rsd),
        F.approx_count_distinct(F.when(F.col("RESPOND") == 2, ced), rsd),
        F.approx_count_distinct(F.when(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO", ced), rsd),
        "MONTO_PAGO", "Honorario", "pay_managed")
    # A sketch may overshoot the total by a little; a share can never pass 100 %.
    for c in ("CLIENTES_INTERACTUARON", "GESTION_COBRO", "INFERENCIAS_PAGO"):
        out = out.withColumn(c, F.least(F.col(c), F.col("NUMERO_CLIENTES")))
    for p in ("PORC_CLIENTES_INTERACT", "PORC_GESTION_COBRO", "PORC_INFERENCIAS_PAGO"):
        out = out.withColumn(p, F.least(F.greatest(F.col(p), F.lit(0.0)), F.lit(100.0)))
    return out


def kpis_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis_approx(fee_detail_job(spark, root), load(spark, root, "bank_intents"))


# ----------------------------------------------------------------------------- debtor views

def effective_collection(changes: DataFrame, intents: DataFrame) -> DataFrame:
    paid = changes.where(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO").select("CEDULA").distinct()
    last = intents.where(F.col("INTENT").isNotNull()).groupBy("CEDULA").agg(F.max("CREATED_AT").alias("CREATED_AT"))
    return (paid.join(last, "CEDULA", "left")
            .withColumn("INTERACCION", F.when(F.col("CREATED_AT").isNotNull(), "INTERACCION").otherwise("SIN_INTERACCION"))
            .select("CEDULA", "CREATED_AT", "INTERACCION"))


def effective_collection_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_collection(balance_changes_job(spark, root), load(spark, root, "bank_intents"))


SUMMARY_FIELDS = [
    ("PAGO_MINIMO", "ULTIMO_PAGO_MINIMO"), ("PAGO_MINIMO_INICIAL", "ULTIMO_PAGO_MINIMO_INICIAL"),
    ("PAGO_MINIMO_ULTIMO", "ULTIMO_PAGO_MINIMO_ULTIMO"), ("PAGO_MINIMO_PREVIO", "ULTIMO_PAGO_MINIMO_PREVIO"),
    ("DIFERENCIA", "ULTIMA_DIFERENCIA"), ("TIPO_CAMBIO", "ULTIMO_TIPO_CAMBIO"), ("DIAS_MORA", "ULTIMOS_DIAS_MORA"),
    ("CALIFICACION", "ULTIMA_CALIFICACION"), ("RESPOND", "ULTIMO_RESPOND"), ("CAMPANIA", "ULTIMA_CAMPANIA"),
    ("BUCKET", "ULTIMO_BUCKET"), ("ESTADO_CONVENIO", "ULTIMO_ESTADO_CONVENIO"), ("TIPO_GESTION", "ULTIMO_TIPO_GESTION"),
]


def debtor_summary(changes: DataFrame, intents: DataFrame) -> DataFrame:
    """One row per debtor in a single aggregation: latest state, lifetime sums, labels."""
    latest = F.max_by(F.struct(*[F.col(s) for s, _ in SUMMARY_FIELDS]),
                      F.struct("TIME_STAMP", "RESPOND", "ID_DEUDA"))
    g = changes.groupBy("CEDULA").agg(
        latest.alias("__last"),
        F.sum("MONTO_PAGO").cast(C.MONEY).alias("TOTAL_MONTO_PAGO"),
        F.sum("AUMENTO_DEUDA").cast(C.MONEY).alias("TOTAL_AUMENTO_DEUDA"),
        F.bool_or(F.col("TIPO_CAMBIO") == "PAGO_INFERIDO").alias("__paid"),
    )
    talked = intents.select("CEDULA").where(F.col("CEDULA").isNotNull()).distinct().withColumn("__talked", F.lit(True))
    out = g.join(talked, "CEDULA", "left")
    return out.select(
        "CEDULA", *[F.col(f"__last.{s}").alias(t) for s, t in SUMMARY_FIELDS],
        "TOTAL_MONTO_PAGO", "TOTAL_AUMENTO_DEUDA",
        F.when(F.col("__talked"), "CON INTERACCION").otherwise("SIN INTERACCION").alias("INTERACCION"),
        F.when(F.col("__paid"), "PAGO_INFERIDO").otherwise("NO PAGO INFERIDO").alias("SENT_PAGO"),
    )


def debtor_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return debtor_summary(balance_changes_job(spark, root), load(spark, root, "bank_intents"))


def _contact_type(intent: Column, template: Column, status: Column, intent_at: Column, updated_at: Column) -> Column:
    return (F.when(intent.isin(*BALANCE_INTENTS), "INTECION")
            .when(template.isin(*CONTACT_TEMPLATES) & (status == "read"), "TEMPLATE")
            .when((intent_at <= updated_at) & ~status.isin("read", "failed"), "TEMPLATE_INTECION"))


def intents_typed(raw: DataFrame) -> DataFrame:
    ts = F.col("CREATED_AT").cast("timestamp_ntz")
    return raw.select("CEDULA", "INTENT", ts.alias("CREATED_AT"),
                      F.hour(ts).cast("long").alias("HOUR"), F.minute(ts).cast("long").alias("MINUTE"))


def intents_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return intents_typed(load(spark, root, "bank_intents"))


MESSAGE_TYPES = [
    ("CEDULA", "string"), ("CELULAR", "string"), ("CARTERA", "bigint"), ("CAMPANIA", "bigint"),
    ("CONTACT_ID", "bigint"), ("MESSAGE_ID", "bigint"), ("TEMPLATE", "string"), ("ULTIMO_ESTADO_MSJ", "string"),
    ("STATUS", "bigint"), ("CREATED_AT", "timestamp"), ("UPDATED_AT", "timestamp"), ("MSG_ERROR", "string"),
    ("DIFUSION_ID", "string"),
]


def messages_typed(raw: DataFrame) -> DataFrame:
    """Strict casts to the declared schema: a bad value fails the job (ANSI cast)."""
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in MESSAGE_TYPES])


def messages_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return messages_typed(load(spark, root, "bank_messages"))


def contact_type(messages: DataFrame, intents: DataFrame) -> DataFrame:
    """Classify each debtor's latest message against their latest intent.

    Each side is first reduced to its top row per debtor (partial top-1 before the
    shuffle), so the join is one-to-one instead of messages times intents.
    """
    msg = top_per_key(messages.where(F.col("CEDULA").isNotNull()), ["CEDULA"],
                      [F.col("UPDATED_AT").desc_nulls_last(), F.col("MESSAGE_ID").desc_nulls_last()])
    itn = top_per_key(intents.where(F.col("CEDULA").isNotNull()), ["CEDULA"],
                      [F.col("CREATED_AT").desc_nulls_last(), F.col("INTENT").desc_nulls_last()])
    j = msg.alias("m").join(itn.alias("i"), "CEDULA", "inner")
    return j.select(
        F.col("CEDULA").alias("difusion_cedula"), F.col("m.TEMPLATE").alias("difusion_template"),
        F.col("m.ULTIMO_ESTADO_MSJ").alias("difusion_ultimo_estado_msj"),
        F.col("m.UPDATED_AT").alias("difusion_updated_at"), F.col("i.INTENT").alias("client_intent"),
        F.col("i.CREATED_AT").cast("timestamp_ntz").alias("client_created_at"),
        _contact_type(F.col("i.INTENT"), F.col("m.TEMPLATE"), F.col("m.ULTIMO_ESTADO_MSJ"),
                      F.col("i.CREATED_AT").cast("timestamp"), F.col("m.UPDATED_AT")).alias("TIPO_CE"),
    )


def contact_type_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_type(load(spark, root, "bank_messages"), load(spark, root, "bank_intents"))


def message_intent_pairs(messages: DataFrame, intents: DataFrame) -> DataFrame:
    """Count message-intent pairs of each debtor by contact type, without building the pairs.

    Pairs per debtor are products of per-debtor counts: balance intents pair as
    'INTECION' with every message; other intents pair as 'TEMPLATE' with read
    template messages; with the remaining open messages they pair as
    'TEMPLATE_INTECION' when the intent is not after the message update, counted by
    a running sum over time (``count_events_up_to``); every other pair has no type.
    """
    msgs = messages.where(F.col("CEDULA").isNotNull()).select("CEDULA", "TEMPLATE", "ULTIMO_ESTADO_MSJ", "UPDATED_AT")
    ints = intents.where(F.col("CEDULA").isNotNull()).select(
        "CEDULA", F.col("INTENT").isin(*BALANCE_INTENTS).alias("balance"),
        F.col("CREATED_AT").cast("timestamp").alias("at"))
    ints = ints.withColumn("balance", F.coalesce("balance", F.lit(False)))
    template = F.coalesce(F.col("TEMPLATE").isin(*CONTACT_TEMPLATES) & (F.col("ULTIMO_ESTADO_MSJ") == "read"), F.lit(False))
    open_ = (~template & F.col("ULTIMO_ESTADO_MSJ").isNotNull() & ~F.col("ULTIMO_ESTADO_MSJ").isin("read", "failed")
             & F.col("UPDATED_AT").isNotNull())
    msgs = msgs.withColumn("__open", F.coalesce(open_, F.lit(False))).withColumn("__tpl", template)

    m_counts = msgs.groupBy("CEDULA").agg(F.count("*").alias("m_all"), F.count_if("__tpl").alias("m_tpl"))
    i_counts = ints.groupBy("CEDULA").agg(F.count("*").alias("i_all"), F.count_if("balance").alias("i_bal"))
    # Open messages: pairs with non-balance intents no later than the update time.
    early = count_events_up_to(
        points=msgs.where("__open").select("CEDULA", F.col("UPDATED_AT").alias("at")),
        events=ints.where(~F.col("balance")).select("CEDULA", "at"),
        key="CEDULA", ts="at",
    ).groupBy("CEDULA").agg(F.sum("events_up_to").alias("p_open"))

    base = (m_counts.join(i_counts, "CEDULA", "inner").join(early, "CEDULA", "left")
            .fillna(0, ["p_open"]))
    base = base.withColumns({
        "INTECION": F.col("m_all") * F.col("i_bal"),
        "TEMPLATE": F.col("m_tpl") * (F.col("i_all") - F.col("i_bal")),
        "TEMPLATE_INTECION": F.col("p_open"),
    })
    base = base.withColumn("__none", F.col("m_all") * F.col("i_all") - F.col("INTECION") - F.col("TEMPLATE")
                           - F.col("TEMPLATE_INTECION"))
    stacked = base.select("CEDULA", F.explode(F.array(
        F.struct(F.lit("INTECION").alias("t"), F.col("INTECION").alias("n")),
        F.struct(F.lit("TEMPLATE").alias("t"), F.col("TEMPLATE").alias("n")),
        F.struct(F.lit("TEMPLATE_INTECION").alias("t"), F.col("TEMPLATE_INTECION").alias("n")),
        F.struct(F.lit(None).cast("string").alias("t"), F.col("__none").alias("n")),
    )).alias("x"))
    return stacked.where("x.n > 0").select("CEDULA", F.col("x.t").alias("TIPO_CE"), F.col("x.n").cast("long").alias("pairs"))


def message_intent_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return message_intent_pairs(load(spark, root, "bank_messages"), load(spark, root, "bank_intents"))


def intent_volume(intents: DataFrame, grain: str | None = None) -> DataFrame:
    """Intent counts per instant (or per day/hour with ``grain``) and intent, with day part."""
    ts = F.col("CREATED_AT").cast("timestamp_ntz")
    fecha = ts if grain is None else F.date_trunc(grain, ts).cast("timestamp_ntz")
    g = (intents.where(F.col("CREATED_AT").isNotNull())
         .groupBy(fecha.alias("fecha"), F.col("INTENT").alias("tipo_interaccion"))
         .agg(F.count("*").alias("total_intenciones")))
    return g.withColumn("periodo_dia", C.day_part(F.hour("fecha"))).orderBy("fecha", "tipo_interaccion")


def intent_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return intent_volume(load(spark, root, "bank_intents"))


def intent_transitions(intents: DataFrame) -> DataFrame:
    """Weighted edge list of consecutive intents per debtor, most frequent first.

    The previous intent is found within (debtor, day) buckets and bridged across
    days from per-bucket last values, so a very heavy chatbot user is spread over
    many tasks instead of one.
    """
    rows = intents.select("CEDULA", "INTENT", "CREATED_AT")
    with_prev = lag_within_key_by_day(rows, key="CEDULA", ts="CREATED_AT", tiebreak="INTENT",
                                      value="INTENT", out="intent_anterior")
    return (with_prev.where(F.col("intent_anterior").isNotNull())
            .groupBy("intent_anterior", F.col("INTENT").alias("intent_actual"))
            .agg(F.count("*").alias("cantidad"))
            .orderBy(F.col("cantidad").desc(), F.col("intent_anterior").asc(), F.col("intent_actual").asc()))


def intent_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return intent_transitions(load(spark, root, "bank_intents"))


# ----------------------------------------------------------------------------- current table

def _contactability(validacion: Column) -> Column:
    return F.when(validacion == "ok", 2).when(validacion == "Incontactable", 3).cast("int")


def current_table(history: DataFrame, portfolio_df: DataFrame) -> DataFrame:
    """Current row per debtor after every daily run.

    The newest version of each debtor wins; its agreement state is zeroed when the
    debtor is missing from the last delivery (its newest version predates it).
    """
    newest = top_per_key(history, ["CEDULA"], [F.col("TIME_STAMP").desc()] + greatest_first(PORTFOLIO_COLUMNS))
    last_day = portfolio_df.where(F.col("TIME_STAMP").isNotNull()).agg(F.max("TIME_STAMP").alias("__last"))
    out = newest.crossJoin(F.broadcast(last_day))
    out = out.withColumn("ESTADO_CONVENIO", F.when(F.col("TIME_STAMP") < F.col("__last"), F.lit(0.0))
                         .otherwise(F.col("ESTADO_CONVENIO")))
    return out.withColumn("RESPOND", _contactability(F.col("VALIDACION"))).select(*CURRENT_COLUMNS)


def current_job(spark: SparkSession, root: str) -> DataFrame:
    port = stored(portfolio_job(spark, root))
    history = scd2_backfill(snapshot_rows(port), "CEDULA", "TIME_STAMP").select(*PORTFOLIO_COLUMNS, "valid_from", "valid_to")
    return current_table(history, port)


# ----------------------------------------------------------------------------- quality

def quality_checks(collections: DataFrame, agreements: DataFrame, portfolio_df: DataFrame, current: DataFrame) -> DataFrame:
    d = "TIME_STAMP"
    parts = [
        Q.not_null(collections, "bank_collections_clean", ["CEDULA", "NOMBRE_COMPLETO", "FECHA_PROCESO"], d),
        Q.unique(collections, "bank_collections_clean", "CEDULA", d),
        Q.not_null(agreements, "bank_agreements_clean", ["CEDULA", "NOMBRE_COMPLETO", "VALOR_TOTAL_DEUDA", "FECHA_CORTE"], d),
        Q.unique(agreements, "bank_agreements_clean", "CEDULA", d),
        Q.not_null(portfolio_df, "bank_portfolio", ["CEDULA", "NOMBRE_COMPLETO"], d),
        Q.unique(portfolio_df, "bank_portfolio", "CEDULA", d),
        Q.not_null(current, "bank_current", ["CEDULA", "NOMBRE_COMPLETO", "CELULAR"]),
        Q.unique(current, "bank_current", "CEDULA"),
        Q.unique(current, "bank_current", "NOMBRE_COMPLETO"),
    ]
    return Q.union_failures(parts)


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    col = collections_clean_job(spark, root)
    agr = agreements_clean_job(spark, root)
    port = stored(portfolio(col, agr, spark))
    cur = current_table(scd2_backfill(snapshot_rows(port), "CEDULA", "TIME_STAMP"), port)
    return quality_checks(col, agr, port, cur)


# ----------------------------------------------------------------------------- result SQL
# Plain SQL statements of what some jobs return, over the landing tables as views.
# Tests run them on an independent SQL engine and compare the rows.

INTENT_VOLUME_SQL = """
SELECT CREATED_AT AS fecha, INTENT AS tipo_interaccion, COUNT(*) AS total_intenciones,
       CASE WHEN hour(CREATED_AT) BETWEEN 0 AND 5 THEN 'Madrugada'
            WHEN hour(CREATED_AT) BETWEEN 6 AND 11 THEN 'Mañana'
            WHEN hour(CREATED_AT) BETWEEN 12 AND 17 THEN 'Tarde'
            ELSE 'Noche' END AS periodo_dia
FROM bank_intents
WHERE CREATED_AT IS NOT NULL
GROUP BY CREATED_AT, INTENT
"""

INTENT_TRANSITIONS_SQL = """
WITH ordered AS (
  SELECT INTENT AS intent_actual,
         LAG(INTENT) OVER (PARTITION BY CEDULA
                           ORDER BY CREATED_AT ASC NULLS FIRST, INTENT ASC NULLS FIRST) AS intent_anterior
  FROM bank_intents)
SELECT intent_anterior, intent_actual, COUNT(*) AS cantidad
FROM ordered
WHERE intent_anterior IS NOT NULL
GROUP BY intent_anterior, intent_actual
"""

INTENTS_TYPED_SQL = """
SELECT CEDULA, INTENT, CREATED_AT, CAST(hour(CREATED_AT) AS BIGINT) AS HOUR,
       CAST(minute(CREATED_AT) AS BIGINT) AS MINUTE
FROM bank_intents
"""

_MONEY_SQL = ("COALESCE(TRY_CAST(round(COALESCE(TRY_CAST(trim({c}) AS DECIMAL(38,9)), "
              "TRY_CAST(replace(trim({c}), ',', '.') AS DECIMAL(38,9))), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))")
_DATE_SQL = "CAST(try_strptime(trim({c}), ['%Y-%m-%d', '%d/%m/%Y', '%m-%d-%Y', '%Y-%m-%d %H:%M:%S']) AS DATE)"
def _clean_sql(table: str, agreements: bool) -> str:
    columns = CLEAN_COLUMNS + (["CRD", "ESTADO_CONVENIO"] if agreements else [])
    expr = {
        "CEDULA": "CASE WHEN length(CEDULA) = 9 THEN '0' || CEDULA ELSE CEDULA END",
        "CORREO": "'example@email.com'",
        "DIRECCION": "CASE WHEN DIRECCION = 'null' THEN NULL ELSE DIRECCION END",
        **{a: _MONEY_SQL.format(c=a) for a in AMOUNTS},
        "DIAS_MORA": "CAST(DIAS_MORA AS BIGINT)", "FECHA_CORTE": "CAST(FECHA_CORTE AS BIGINT)",
        "FECHA_PAGO": _DATE_SQL.format(c="FECHA_PAGO"), "EDAD": "CAST(EDAD AS BIGINT)",
        "VALIDACION": "'ok'" if agreements else "VALIDACION",
        "CAMPANIA": "CAMPANIA" if agreements else "MES_CAMPANIA",
        "TIME_STAMP": _DATE_SQL.format(c="TIME_STAMP"),
        "RESPOND": f"CAST({1 if agreements else 2} AS INTEGER)",
        "FECHA_PROCESO": _DATE_SQL.format(c="TIME_STAMP"),
        "ESTADO_CONVENIO": "CAST(ESTADO_CONVENIO AS DOUBLE)",
    }
    return ("WITH c AS (SELECT " + ", ".join(f"{expr.get(n, n)} AS {n}" for n in columns) + f" FROM {table}), "
            "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY TIME_STAMP, CEDULA ORDER BY FECHA_CORTE DESC NULLS LAST, "
            + ", ".join(f"{n} DESC NULLS LAST" for n in columns) + ") AS rn FROM c) SELECT "
            + ", ".join(columns) + " FROM r WHERE rn = 1")


COLLECTIONS_CLEAN_SQL = _clean_sql("bank_collection_feed", agreements=False)
AGREEMENTS_CLEAN_SQL = _clean_sql("bank_agreement_feed", agreements=True)
PORTFOLIO_SQL = ("SELECT " + ", ".join(PORTFOLIO_COLUMNS) + " FROM (" + AGREEMENTS_CLEAN_SQL + ") UNION ALL SELECT "
                 + ", ".join(c if c not in ("CRD", "ESTADO_CONVENIO") else f"CAST(NULL AS {'VARCHAR' if c == 'CRD' else 'DOUBLE'}) AS {c}"
                             for c in PORTFOLIO_COLUMNS) + " FROM (" + COLLECTIONS_CLEAN_SQL + ")")
LEDGER_SQL = ("SELECT sha256(CEDULA || '|' || strftime(TIME_STAMP, '%Y-%m-%d') || '|' || CAST(RESPOND AS VARCHAR)) AS ID_DEUDA, "
              + ", ".join(c for c in LEDGER_COLUMNS if c != "ID_DEUDA") + " FROM (" + PORTFOLIO_SQL + ") WHERE TIME_STAMP IS NOT NULL")
_CHANGE_EXPR = {
    "PAGO_MINIMO_INICIAL": "CASE WHEN TIME_STAMP = MIN(TIME_STAMP) OVER part THEN PAGO_MINIMO END",
    "PAGO_MINIMO_ULTIMO": "CASE WHEN TIME_STAMP = MAX(TIME_STAMP) OVER part THEN PAGO_MINIMO END",
    "PAGO_MINIMO_PREVIO": "prev",
    "DIFERENCIA": "CAST(COALESCE(prev, 0) - PAGO_MINIMO AS DECIMAL(18,2))",
    "MONTO_PAGO": "CAST(CASE WHEN rn > 1 AND COALESCE(prev, 0) - PAGO_MINIMO > 0 THEN COALESCE(prev, 0) - PAGO_MINIMO ELSE 0 END AS DECIMAL(18,2))",
    "AUMENTO_DEUDA": "CAST(CASE WHEN rn > 1 AND COALESCE(prev, 0) - PAGO_MINIMO < 0 THEN PAGO_MINIMO - COALESCE(prev, 0) ELSE 0 END AS DECIMAL(18,2))",
    "TIPO_CAMBIO": ("CASE WHEN rn = 1 THEN 'SIN_CAMBIO' WHEN COALESCE(prev, 0) - PAGO_MINIMO > 0 THEN 'PAGO_INFERIDO' "
                    "WHEN COALESCE(prev, 0) - PAGO_MINIMO < 0 THEN 'AUMENTO_DEUDA' ELSE 'SIN_CAMBIO' END"),
    "TIPO_GESTION": "CASE WHEN RESPOND = 1 THEN 'CONVENIO' WHEN RESPOND = 2 THEN 'COBRANZA' ELSE 'OTRO' END",
}
BALANCE_CHANGES_SQL = (
    "WITH l AS (" + LEDGER_SQL + "), o AS (SELECT *, LAG(PAGO_MINIMO) OVER ord AS prev, ROW_NUMBER() OVER ord AS rn "
    "FROM l WINDOW ord AS (PARTITION BY CEDULA, CAMPANIA ORDER BY TIME_STAMP, RESPOND, ID_DEUDA)) SELECT "
    + ", ".join(f"{_CHANGE_EXPR.get(c, c)} AS {c}" for c in CHANGE_COLUMNS)
    + " FROM o WINDOW part AS (PARTITION BY CEDULA, CAMPANIA)"
)

SNAPSHOT_SQL = (
    "WITH p AS (" + PORTFOLIO_SQL + "), s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CEDULA, TIME_STAMP ORDER BY "
    "RESPOND ASC NULLS LAST, " + ", ".join(f"{n} DESC NULLS LAST" for n in PORTFOLIO_COLUMNS)
    + ") AS rn FROM p WHERE TIME_STAMP IS NOT NULL) SELECT " + ", ".join(PORTFOLIO_COLUMNS)
    + ", TIME_STAMP AS valid_from, LEAD(TIME_STAMP) OVER (PARTITION BY CEDULA ORDER BY TIME_STAMP) AS valid_to "
    "FROM s WHERE rn = 1"
)


def _band_sql(days: str, pick) -> str:
    return "CASE " + " ".join(f"WHEN {days} BETWEEN {b[0]} AND {b[1]} THEN {pick(b)}" for b in FEE_BANDS) + " END"


def _fee_sql(payment: str, days: str) -> str:
    last = FEE_BANDS[-1]
    rate_a = f"CASE WHEN {days} > {last[1]} THEN {last[2]} ELSE {_band_sql(days, lambda b: b[2])} END"
    rate_b = f"CASE WHEN {days} > {last[1]} THEN {last[3]} ELSE {_band_sql(days, lambda b: b[3])} END"
    rate = (f"COALESCE(CASE WHEN {payment} >= {SMALL_PAYMENT} AND {payment} < {LARGE_PAYMENT} THEN {rate_a} "
            f"WHEN {payment} > {LARGE_PAYMENT} THEN {rate_b} END, 0)")
    raw = f"CAST({payment} * {rate} / 100 AS DECIMAL(18,6))"
    charge = f"(CASE WHEN {raw} = 0 THEN {FEE_FLOOR} ELSE {raw} END)"
    lo, hi = _band_sql(days, lambda b: b[4]), _band_sql(days, lambda b: b[5])
    return (f"CASE WHEN ({lo}) IS NULL THEN {charge} WHEN {charge} < ({lo}) THEN ({lo}) "
            f"WHEN {charge} > ({hi}) THEN ({hi}) ELSE {charge} END")


FEE_DETAIL_SQL = (
    "WITH h AS (" + SNAPSHOT_SQL + "), o AS (SELECT *, LAG(PAGO_MINIMO) OVER ord AS prev, ROW_NUMBER() OVER ord AS rn "
    "FROM h WINDOW ord AS (PARTITION BY CEDULA, CAMPANIA ORDER BY TIME_STAMP)), c AS (SELECT *, "
    + ", ".join(f"{_CHANGE_EXPR[k]} AS {k}" for k in ["DIFERENCIA", "MONTO_PAGO", "AUMENTO_DEUDA", "TIPO_CAMBIO",
                                                       "TIPO_GESTION"])
    + " FROM o) SELECT sha256(CEDULA || '|' || strftime(TIME_STAMP, '%Y-%m-%d')) AS ID, CEDULA, TIME_STAMP, "
    "TIME_STAMP AS FECHA_PROCESO, CAST(strftime(TIME_STAMP, '%Y%m%d') AS INTEGER) AS d_tiempo, CAMPANIA, RESPOND, "
    "TIPO_GESTION, DIAS_MORA, PAGO_MINIMO, prev AS PAGO_MINIMO_PREVIO, DIFERENCIA, MONTO_PAGO, AUMENTO_DEUDA, "
    "TIPO_CAMBIO, CAST(CASE WHEN TIPO_CAMBIO = 'PAGO_INFERIDO' THEN " + _fee_sql("MONTO_PAGO", "DIAS_MORA")
    + " ELSE 0 END AS DECIMAL(18,6)) AS Honorario FROM c"
)

CURRENT_SQL = (
    "WITH h AS (" + SNAPSHOT_SQL + "), p AS (" + PORTFOLIO_SQL + "), last AS (SELECT MAX(TIME_STAMP) AS d FROM p), "
    "n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CEDULA ORDER BY TIME_STAMP DESC) AS rn FROM h) SELECT "
    + ", ".join({"ESTADO_CONVENIO": "CASE WHEN n.TIME_STAMP < last.d THEN 0.0 ELSE ESTADO_CONVENIO END AS ESTADO_CONVENIO",
                 "RESPOND": "CAST(CASE WHEN VALIDACION = 'ok' THEN 2 WHEN VALIDACION = 'Incontactable' THEN 3 END "
                            "AS INTEGER) AS RESPOND",
                 "TIME_STAMP": "n.TIME_STAMP"}.get(c, c) for c in CURRENT_COLUMNS)
    + " FROM n CROSS JOIN last WHERE rn = 1"
)

DAILY_KPIS_SQL = (
    "WITH d AS (" + FEE_DETAIL_SQL + "), li AS (SELECT CEDULA, MAX(CAST(CREATED_AT AS DATE)) AS last_d "
    "FROM bank_intents GROUP BY CEDULA), k AS (SELECT FECHA_PROCESO, COUNT(DISTINCT d.CEDULA) AS NUMERO_CLIENTES, "
    "COUNT(DISTINCT CASE WHEN li.last_d > d.FECHA_PROCESO THEN d.CEDULA END) AS CLIENTES_INTERACTUARON, "
    "COUNT(DISTINCT CASE WHEN RESPOND = 2 THEN d.CEDULA END) AS GESTION_COBRO, "
    "COUNT(DISTINCT CASE WHEN TIPO_CAMBIO = 'PAGO_INFERIDO' THEN d.CEDULA END) AS INFERENCIAS_PAGO, "
    "COALESCE(SUM(MONTO_PAGO), 0) AS VALOR_USD_INFERENCIAS, COALESCE(SUM(Honorario), 0) AS VALOR_USD_HONORARIOS, "
    "COALESCE(SUM(CASE WHEN RESPOND = 2 THEN MONTO_PAGO END), 0) AS VALOR_USD_GESTION "
    "FROM d LEFT JOIN li ON d.CEDULA = li.CEDULA GROUP BY FECHA_PROCESO) "
    "SELECT *, CLIENTES_INTERACTUARON * 100.0 / NUMERO_CLIENTES AS PORC_CLIENTES_INTERACT, "
    "GESTION_COBRO * 100.0 / NUMERO_CLIENTES AS PORC_GESTION_COBRO, "
    "INFERENCIAS_PAGO * 100.0 / NUMERO_CLIENTES AS PORC_INFERENCIAS_PAGO FROM k"
)


# ----------------------------------------------------------------------------- roll rates

def bucket_transitions(history: DataFrame) -> DataFrame:
    """Debtors moving between days-overdue buckets from one delivery of theirs to the next.

    Per delivery date: the count of debtors going from each bucket to each bucket,
    and that count as a share of the debtors that left the origin bucket on that
    date. The previous version is one row back in a debtor's own history, so each
    window partition holds one row per delivery of one debtor.
    """
    w = Window.partitionBy("CEDULA").orderBy("TIME_STAMP")
    moves = (history.select("CEDULA", "TIME_STAMP", "BUCKET", F.lag("BUCKET").over(w).alias("BUCKET_PREVIO"),
                            F.lag("TIME_STAMP").over(w).alias("__prev_ts"))
             .where(F.col("__prev_ts").isNotNull()))
    counts = moves.groupBy(F.col("TIME_STAMP").alias("FECHA_PROCESO"), "BUCKET_PREVIO", "BUCKET").agg(
        F.count("*").alias("deudores"))
    origin = Window.partitionBy("FECHA_PROCESO", "BUCKET_PREVIO")
    return counts.withColumn("porcentaje", (F.col("deudores") * 100.0 / F.sum("deudores").over(origin)).cast("double"))


def bucket_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return bucket_transitions(snapshot_job(spark, root))


BUCKET_TRANSITIONS_SQL = (
    "WITH h AS (" + SNAPSHOT_SQL + "), m AS (SELECT TIME_STAMP, BUCKET, LAG(BUCKET) OVER w AS BUCKET_PREVIO, "
    "LAG(TIME_STAMP) OVER w AS prev_ts FROM h WINDOW w AS (PARTITION BY CEDULA ORDER BY TIME_STAMP)), "
    "c AS (SELECT TIME_STAMP AS FECHA_PROCESO, BUCKET_PREVIO, BUCKET, COUNT(*) AS deudores FROM m "
    "WHERE prev_ts IS NOT NULL GROUP BY TIME_STAMP, BUCKET_PREVIO, BUCKET) "
    "SELECT *, deudores * 100.0 / SUM(deudores) OVER (PARTITION BY FECHA_PROCESO, BUCKET_PREVIO) AS porcentaje FROM c"
)
