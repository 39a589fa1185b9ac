"""Credit-coop loan portfolio: base, history, current table, marts and attribution.

The coop delivers a daily portfolio (one row per obligation) and keeps a customer
master. The jobs here join them into a cleaned base, keep a type-2 history per
obligation, maintain the current table, derive payoff amounts and contact lists,
infer payments and commissions, and credit payments to chatbot conversations or
outbound messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.functions.calendar import CALENDAR_END, CALENDAR_START, calendar_columns, calendar_hourly, hour_block
from recaudo.operators import quality as Q
from recaudo.operators.history import scd2_backfill
from recaudo.operators.rows import greatest_first, top_per_key
from recaudo.session import stored
from recaudo.sources.tables import load

MONEY_COLUMNS = [
    "VALOR_TOTAL_DEUDA", "SALDO_CAPITAL", "PAGO_MINIMO", "CAP_VENCIDO_CV", "INTERESES", "CALCULO_MORA",
    "SEG_DE_VIDA_CV", "SALDO_CAPITAL_C", "P_CONDONACION_CAPITAL", "VR_MAX_COND_CAP", "INTERESES_CTES",
    "P_COND_INT", "VR_MAX_COND_INT", "INTERESES_MORA", "P_COND_INT_1", "VR_MAX_COND_INT_M", "VR_MAX_COND",
    "TOTAL_RECUP_ENTIDAD", "VR_HONORARIOS", "VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_",
    "VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1", "VL_MIN_PAGO", "ANO_CASTIGO", "F_CASTIGO",
]
# Rates and write-off fields are not amounts owed and are never clipped.
NOT_CLIPPED = ["P_CONDONACION_CAPITAL", "P_COND_INT", "P_COND_INT_1", "ANO_CASTIGO", "F_CASTIGO"]
CLIPPED = [c for c in MONEY_COLUMNS if c not in NOT_CLIPPED]

BASE_COLUMNS = (
    ["UNIQUE_ID", "CEDULA", "CELULAR", "NOMBRE_COMPLETO", "DIRECCION"] + MONEY_COLUMNS +
    ["DIAS_MORA", "TARJETA", "MARCA", "CALIFICACION", "TARJETA_DIG", "TIPO_OPERACION", "FECHA_CORTE", "BUCKET",
     "ESTADO_PRD", "FECHA_PAGO", "CAMPANIA", "ESTADO_CONVENIO", "INSTANCIA_DE_COBRO", "TIME_STAMP", "NOMBRE",
     "APELLIDO", "EDAD", "CAMPANA", "RESPOND", "POLITICA", "SESION", "SESSION_TIME", "AUX_SOLUCION",
     "FECHA_PROCESO"]
)

# Intent flags of the conversation mart: output flag name and the catalog intent it marks.
INTENT_FLAGS = [
    ("fallback", "Default Fallback Intent"), ("welcome", "Default Welcome Intent"),
    ("agencia_cercana", "agencia_cercana"), ("corresponsales_bancarios", "corresponsales_bancarios"),
    ("datos_personales", "datos_personales"), ("desempleo", "desempleo"), ("detalle_saldo", "detalle_saldo"),
    ("detalle_saldo_val", "detalle_saldo_val"), ("formas_pago", "formas_pago"), ("gracias", "gracias"),
    ("hablar_asesor", "hablar_asesor"), ("mas_info", "mas_info"), ("menu", "menu"),
    ("num_incorrecto", "num_incorrecto"), ("pago_pse", "pago_pse"), ("sp_cedula", "sp-cedula"),
    ("sp_pag_acepto_convenio", "sp-pag-acepto-convenio"), ("sp_pag_firmar", "sp-pag-firmar"),
    ("sp_prop", "sp-prop"), ("sp_pag", "sp_pag"), ("ya_pague", "ya_pague"),
]

VALID_MESSAGE_STATUS = ["sent", "delivered", "read"]
VALID_MOBILE = r"^(573[0-9]{9}|5939[0-9]{8})\z"
SESSION_TIME = "2023-01-01 08:00:00"


# ----------------------------------------------------------------------------- base

def base(master: DataFrame, daily: DataFrame) -> DataFrame:
    """Join the master to every delivery, clean it, keep each person's largest debt per delivery.

    The join keys are the feed's id texts read as whole numbers, matched to the
    master's numeric ids. Spark picks broadcast or sort-merge by the master's size.
    """
    d = daily.select(
        "*", C.whole_number("CEDULA").alias("__ced"), C.whole_number("TARJETA_DIG").alias("__tar"),
        C.instant("TIME_STAMP").alias("__ts"))
    m = master.select(F.col("cedula").alias("__m_ced"), F.col("tarjeta_dig").alias("__m_tar"),
                      F.col("celular").alias("__m_cel"), F.col("nombre").alias("__m_nom"),
                      F.col("apellido").alias("__m_ape"), F.col("edad").alias("__m_edad"),
                      F.col("campana").alias("__m_camp"))
    j = d.join(m, (F.col("__ced") == F.col("__m_ced")) & (F.col("__tar") == F.col("__m_tar")), "inner")
    camp0 = C.whole_number("CAMPANIA") == 0
    out = j.select(
        F.concat(F.col("__m_ced").cast("string"), F.lit("-"), F.col("TARJETA_DIG")).alias("UNIQUE_ID"),
        F.col("__m_ced").cast("string").alias("CEDULA"),
        C.add_country_code(F.col("__m_cel")).alias("CELULAR"),
        C.full_name(F.col("__m_nom"), F.col("__m_ape")).alias("NOMBRE_COMPLETO"),
        F.col("DIRECCION"),
        *[C.money(c).alias(c) for c in MONEY_COLUMNS],
        C.days_overdue("DIAS_MORA").alias("DIAS_MORA"),
        C.whole_number("TARJETA").alias("TARJETA"),
        "MARCA", "CALIFICACION", F.col("__m_tar").alias("TARJETA_DIG"), "TIPO_OPERACION",
        C.date_text("FECHA_CORTE").alias("FECHA_CORTE"), "BUCKET", "ESTADO_PRD",
        C.date_text("FECHA_PAGO").alias("FECHA_PAGO"), "CAMPANIA", "ESTADO_CONVENIO", "INSTANCIA_DE_COBRO",
        F.col("__ts").alias("TIME_STAMP"),
        F.col("__m_nom").alias("NOMBRE"), F.col("__m_ape").alias("APELLIDO"),
        F.floor("__m_edad").cast("long").alias("EDAD"), F.floor("__m_camp").cast("long").alias("CAMPANA"),
        F.when(F.coalesce(camp0, F.lit(False)), 0).when(F.col("ESTADO_PRD") == "ACTIVO", 1)
         .when(F.col("ESTADO_PRD") == "CASTIGADO", 2).cast("int").alias("RESPOND"),
        F.lit(0).alias("POLITICA"), F.lit(0).alias("SESION"),
        F.lit(SESSION_TIME).cast("timestamp").alias("SESSION_TIME"), F.lit(0).alias("AUX_SOLUCION"),
        F.to_date("__ts").alias("FECHA_PROCESO"),
    )
    order = [F.col("VALOR_TOTAL_DEUDA").desc_nulls_last()] + greatest_first(BASE_COLUMNS)
    return top_per_key(out, ["FECHA_PROCESO", "CEDULA"], order)


def base_job(spark: SparkSession, root: str) -> DataFrame:
    return base(load(spark, root, "coop_master"), load(spark, root, "coop_daily_feed"))


def keys(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("CEDULA").isNotNull() & F.col("TARJETA_DIG").isNotNull())
            .select(F.trim("CEDULA").alias("CEDULA"), F.trim("TARJETA_DIG").alias("TARJETA_DIG")).distinct())


def keys_job(spark: SparkSession, root: str) -> DataFrame:
    return keys(load(spark, root, "coop_daily_feed"))


def customers(master: DataFrame, daily: DataFrame, run_ts: str) -> DataFrame:
    """Obligations of both sources, daily values preferred, one row per obligation number."""
    m = master.select(F.col("cedula").cast("string").alias("m_ced"), F.col("tarjeta_dig").cast("string").alias("m_tar"),
                      C.full_name(F.col("nombre"), F.col("apellido")).alias("m_nom")).distinct()
    m = top_per_key(m, ["m_tar"], greatest_first(["m_ced", "m_tar", "m_nom"]))
    d = daily.where(F.col("TARJETA_DIG").isNotNull()).select(
        F.col("CEDULA").alias("d_ced"), F.col("TARJETA_DIG").alias("d_tar"),
        F.col("NOMBRE_COMPLETO").alias("d_nom"), C.instant("TIME_STAMP").alias("d_ts"))
    d = top_per_key(d, ["d_tar"], [F.col("d_ts").desc_nulls_last()] + greatest_first(["d_ced", "d_tar", "d_nom"]))
    j = d.join(m, F.col("d_tar") == F.col("m_tar"), "full")
    return j.select(
        F.coalesce("d_ced", "m_ced").alias("cedula"), F.coalesce("d_tar", "m_tar").alias("tarjeta_dig_str"),
        F.coalesce("d_nom", "m_nom").alias("nombre_completo"), F.lit(run_ts).cast("timestamp").alias("last_update_ts"))


DEFAULT_RUN_TS = "2024-04-01 08:00:00"


def customers_job(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return customers(load(spark, root, "coop_master"), load(spark, root, "coop_daily_feed"), run_ts)


def intents_typed(raw: DataFrame) -> DataFrame:
    ts = F.col("created_at")
    return raw.select("id", "id_intent", "id_cliente", "created_at", "updated_at",
                      F.to_date(ts).alias("fecha"), F.year(ts).alias("anio"), F.hour(ts).alias("hora"),
                      F.minute(ts).alias("minuto"))


def intents_typed_job(spark: SparkSession, root: str) -> DataFrame:
    return intents_typed(load(spark, root, "coop_intents"))


# ----------------------------------------------------------------------------- history, ledger, current

def snapshot_rows(base_df: DataFrame) -> DataFrame:
    """One row per obligation and delivery: active first, then latest; out-of-campaign coded 0."""
    order = [(F.col("RESPOND") == 1).desc_nulls_last(), F.col("TIME_STAMP").desc_nulls_last()] + greatest_first(BASE_COLUMNS)
    rows = top_per_key(base_df.where(F.col("TIME_STAMP").isNotNull()), ["UNIQUE_ID", "FECHA_PROCESO"], order)
    return rows.withColumn("RESPOND", F.when(F.col("CAMPANA") == 0, F.lit(0)).otherwise(F.col("RESPOND")).cast("int"))


def snapshot(base_df: DataFrame) -> DataFrame:
    return scd2_backfill(snapshot_rows(base_df), "UNIQUE_ID", "TIME_STAMP").select(*BASE_COLUMNS, "valid_from", "valid_to")


def snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(base_job(spark, root))


def ledger(base_df: DataFrame) -> DataFrame:
    """Ledger after loading each delivery in date order: every timed base row, with a repeatable id.

    Deliveries are loaded in ascending date order, so every row of a later delivery
    is past the ledger's high-water mark; the backfill is the timed base.
    """
    iso = F.date_format("TIME_STAMP", "yyyy-MM-dd'T'HH:mm:ssXXX")
    return (base_df.where(F.col("TIME_STAMP").isNotNull())
            .withColumn("ID", C.sha256_key("UNIQUE_ID", iso)).select("ID", *BASE_COLUMNS))


def ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger(base_job(spark, root))


def current(history: DataFrame, base_df: DataFrame) -> DataFrame:
    """The current table after one upsert run per delivery date, computed in one pass.

    Each run ranks every version of an obligation by status code then time (so an
    old written-off version can outrank a newer active one), upserts the winners
    whose processing date is on or after the table's latest, and zeroes status and
    campaign of rows whose key is missing from that day's base.

    The replay reduces to per-key facts: the winner only changes when a new version
    ties or beats the best status so far; the table's high-water date after run r
    is the latest such change date up to r; a key is last upserted at the run after
    the high-water mark last equalled its winner's date. The zeroing then depends on
    whether the key was absent from any run since that upsert. All steps are
    windows over at most one row per key and delivery, plus tiny per-run tables.
    """
    runs = base_df.where(F.col("FECHA_PROCESO").isNotNull()).select("FECHA_PROCESO").distinct()
    runs = runs.withColumn("run", F.row_number().over(Window.orderBy("FECHA_PROCESO")))
    n_runs = runs.agg(F.max("run").alias("n_runs"))

    rank = F.coalesce(F.col("RESPOND"), F.lit(-1))
    w = Window.partitionBy("UNIQUE_ID").orderBy("TIME_STAMP")
    best_before = F.max(rank).over(w.rowsBetween(Window.unboundedPreceding, -1))
    v = history.withColumn("__wins", best_before.isNull() | (rank >= best_before))
    winners = v.where("__wins")
    # The winner of each key after the last run, and the date it took over.
    final = top_per_key(winners, ["UNIQUE_ID"], [F.col("TIME_STAMP").desc()])
    # High-water mark after each run: latest date at which any winner changed.
    change_dates = winners.select("FECHA_PROCESO").distinct().withColumn("__changed", F.lit(True))
    marks = (runs.join(change_dates, "FECHA_PROCESO", "left")
             .withColumn("mark", F.max(F.when(F.col("__changed"), F.col("FECHA_PROCESO")))
                         .over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0))))
    last_run_at_mark = marks.groupBy("mark").agg(F.max("run").alias("q"))
    f = (final.join(F.broadcast(last_run_at_mark), F.col("FECHA_PROCESO") == F.col("mark"), "left")
         .crossJoin(F.broadcast(n_runs))
         .withColumn("__upserted_at", F.least(F.col("n_runs"), F.col("q") + 1)))
    # Runs since that upsert in which the key was present in the day's base.
    present = (base_df.where(F.col("FECHA_PROCESO").isNotNull())
               .select(F.col("CEDULA").alias("__c"), F.col("TARJETA_DIG").cast("string").alias("__t"), "FECHA_PROCESO")
               .distinct().join(F.broadcast(runs), "FECHA_PROCESO"))
    keyed = f.select("UNIQUE_ID", "CEDULA", F.col("TARJETA_DIG").cast("string").alias("__tk"), "__upserted_at")
    seen = (keyed.join(present, (F.col("CEDULA") == F.col("__c")) & (F.col("__tk") == F.col("__t"))
                       & (F.col("run") >= F.col("__upserted_at")))
            .groupBy("UNIQUE_ID").agg(F.count("*").alias("__present")))
    out = f.join(seen, "UNIQUE_ID", "left")
    gone = (F.coalesce(F.col("__present"), F.lit(0)) < (F.col("n_runs") - F.col("__upserted_at") + 1)) | (F.col("RESPOND") == 0)
    out = out.withColumn("__gone", F.coalesce(gone, F.lit(False)))
    out = out.withColumn("RESPOND", F.when(F.col("__gone"), F.lit(0)).otherwise(F.col("RESPOND")).cast("int"))
    out = out.withColumn("CAMPANA", F.when(F.col("__gone"), F.lit(0)).otherwise(F.col("CAMPANA")).cast("long"))
    return out.select(*BASE_COLUMNS)


def current_job(spark: SparkSession, root: str) -> DataFrame:
    b = stored(base_job(spark, root))
    return current(snapshot(b), b)


# ----------------------------------------------------------------------------- marts

def _clip(name: str) -> Column:
    return C.clip_low(F.col(name)).cast(C.MONEY)


def amounts_due(cur: DataFrame) -> DataFrame:
    out = cur.withColumns({c: _clip(c) for c in CLIPPED})
    out = out.withColumn("DIAS_MORA", F.when(F.col("DIAS_MORA") > 0, F.col("DIAS_MORA")).otherwise(F.lit(0)).cast("long"))
    return out.withColumns({
        "VALOR_TOTAL_DEUDA_C": F.col("VL_MIN_PAGO"),
        "VALOR_TOTAL_DEUDA_V": (F.col("VALOR_TOTAL_DEUDA") + F.col("VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_")).cast(C.MONEY),
        "VALOR_MINIMO_DEUDA_V": (F.col("PAGO_MINIMO") + F.col("VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1")).cast(C.MONEY),
    })


def amounts_due_job(spark: SparkSession, root: str) -> DataFrame:
    return amounts_due(current_job(spark, root))


CONTACT_AMOUNTS = ["VALOR_TOTAL_DEUDA", "VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_", "PAGO_MINIMO", "VL_MIN_PAGO"]


def contact_list(cur: DataFrame) -> DataFrame:
    """Obligations with a valid Colombian or Ecuadorian mobile, names and formatted amounts."""
    ok = cur.where(F.col("CELULAR").rlike(VALID_MOBILE))
    clip = {c: _clip(c) for c in CONTACT_AMOUNTS + ["VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1"]}
    derived = {
        "VALOR_TOTAL_DEUDA_C": clip["VL_MIN_PAGO"],
        "VALOR_TOTAL_DEUDA_V": clip["VALOR_TOTAL_DEUDA"] + clip["VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_"],
        "VALOR_MINIMO_DEUDA_V": clip["PAGO_MINIMO"] + clip["VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1"],
    }
    return ok.select(
        "UNIQUE_ID", "CEDULA", "CELULAR", C.first_word("NOMBRE").alias("PRIMER_NOMBRE"),
        C.first_surname("APELLIDO").alias("PRIMER_APELLIDO"), "NOMBRE_COMPLETO",
        *[C.format_amount(clip[c]).alias(c) for c in CONTACT_AMOUNTS],
        *[C.format_amount(e).alias(n) for n, e in derived.items()],
        "DIAS_MORA", "CALIFICACION", "TARJETA_DIG", "TIPO_OPERACION", "RESPOND", "POLITICA", "AUX_SOLUCION", "CAMPANA")


def contact_list_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_list(current_job(spark, root))


def contact_payloads(contacts: DataFrame) -> DataFrame:
    """One JSON object per contact (NULL fields omitted), keyed by mobile number."""
    return contacts.select("CELULAR", F.to_json(F.struct(*contacts.columns)).alias("payload"))


def contact_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_payloads(contact_list_job(spark, root))


def write_payloads(payloads: DataFrame, path: str) -> None:
    """Write the payload lines as UTF-8 text files for the messaging service."""
    payloads.select("payload").write.mode("errorifexists").text(path)


# ----------------------------------------------------------------------------- payments

PAYMENT_COLUMNS = [
    "ID", "UNIQUE_ID", "cedula", "campana", "time_stamp", "fecha_proceso", "estado_prd", "dias_mora",
    "dias_mora_previo", "valor", "valor_previo", "diferencia", "monto_pago", "aumento_deuda", "monto_excedente",
    "tipo_cambio", "comision", "monto_comision",
]


def inferred_payments(history: DataFrame, by_obligation: bool = False, round_commission: bool = False) -> DataFrame:
    """Payments, overpayments, debt increases and commission per history version.

    The amount due is the write-off minimum for written-off loans, else minimum due
    plus collection fees; a fall from the previous version is a payment. Partitions
    are (person, campaign) or, with ``by_obligation``, (obligation, campaign).
    """
    keys = ["UNIQUE_ID" if by_obligation else "CEDULA", "CAMPANA"]
    w = Window.partitionBy(*keys).orderBy("TIME_STAMP", "FECHA_PROCESO", "UNIQUE_ID")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    written_off = F.upper(F.col("ESTADO_PRD")) == "CASTIGADO"
    v = F.when(written_off, F.col("VL_MIN_PAGO")).otherwise(
        F.col("PAGO_MINIMO") + F.coalesce(F.col("VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1"), F.lit(0)))
    df = history.withColumn("valor", v.cast(C.MONEY))
    df = df.withColumns({
        "valor_previo": F.lag("valor").over(w),
        "dias_mora_previo": F.coalesce(F.lag("DIAS_MORA").over(w), F.col("DIAS_MORA")),
        "saldo_previo": F.lag("SALDO_CAPITAL").over(w),
        "__last": F.row_number().over(w) == F.count("*").over(whole),
    })
    p = F.coalesce(F.col("valor_previo"), F.lit(0))
    val = F.col("valor")
    zero = F.lit(0).cast(C.MONEY)
    d = F.col("dias_mora_previo")
    rate = (F.when(written_off, F.when(d <= 365, F.lit(0.15)).otherwise(F.lit(0.20)))
            .when(d.between(1, 60), F.lit(0.03)).when(d > 60, F.lit(0.05)).otherwise(F.lit(0.0))).cast("decimal(5,2)")
    df = df.withColumns({
        "diferencia": (p - val).cast(C.MONEY),
        "monto_pago": F.when(val < 0, p + F.abs(val)).otherwise(F.greatest(p - val, zero)).cast(C.MONEY),
        "aumento_deuda": F.greatest(val - p, zero).cast(C.MONEY),
        "monto_excedente": F.when(val < 0, F.abs(val)).cast(C.MONEY),
        "tipo_cambio": F.when((val < 0) & (p - val > 0), "PAGO_EXCESIVO").when(F.col("__last"), "ULTIMO_REGISTRO")
                        .when(F.col("valor_previo").isNull(), "PRIMER_REGISTRO").when(p - val > 0, "PAGO_INFERIDO")
                        .when(val - p > 0, "AUMENTO_DEUDA").otherwise("SIN_CAMBIO"),
        "comision": rate,
    })
    commission = F.col("monto_pago") * F.col("comision")
    if round_commission:
        commission = F.round(commission, 2)
    iso = F.date_format("valid_from", "yyyy-MM-dd'T'HH:mm:ssXXX")
    return df.withColumns({"monto_comision": commission.cast("decimal(18,4)"), "ID": C.sha256_key("UNIQUE_ID", iso)})


def inferred_payments_job(spark: SparkSession, root: str) -> DataFrame:
    h = snapshot_job(spark, root)
    out = inferred_payments(h)
    return out.select(
        "ID", "UNIQUE_ID", F.col("CEDULA").alias("cedula"), F.col("CAMPANA").alias("campana"),
        F.col("TIME_STAMP").alias("time_stamp"), F.col("FECHA_PROCESO").alias("fecha_proceso"),
        F.col("ESTADO_PRD").alias("estado_prd"), F.col("DIAS_MORA").alias("dias_mora"), *PAYMENT_COLUMNS[8:])


def confirmed_payments(history: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per obligation and day: payments confirmed by a fall in principal, with commission totals.

    ``also`` names columns of ``history`` to add as they stand in the day's last confirmed version.
    """
    p = inferred_payments(history, by_obligation=True, round_commission=True)
    ok = p.where((F.col("monto_pago") > 0)
                 & (F.coalesce(F.col("SALDO_CAPITAL"), F.lit(0)) < F.coalesce(F.col("saldo_previo"), F.lit(0))))
    last = F.max_by(F.struct("DIAS_MORA", "dias_mora_previo", "comision", *also), F.col("TIME_STAMP"))
    g = ok.groupBy(F.col("UNIQUE_ID").alias("id_cliente"), F.to_date("TIME_STAMP").alias("fecha_pago")).agg(
        F.sum("monto_pago").cast(C.MONEY).alias("total_pagado_dia"),
        F.sum("monto_comision").cast(C.MONEY).alias("total_monto_comision_dia"),
        last.alias("__l"))
    return g.select("id_cliente", "fecha_pago", "total_pagado_dia", "total_monto_comision_dia",
                    F.col("__l.DIAS_MORA").alias("ultimo_dias_mora_dia"),
                    F.col("__l.dias_mora_previo").alias("penultimo_dias_mora_dia"),
                    F.col("__l.comision").alias("ultimo_comision_dia"), *[F.col(f"__l.{c}") for c in also])


def confirmed_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return confirmed_payments(snapshot_job(spark, root))


# ----------------------------------------------------------------------------- contact activity

def message_days(messages: DataFrame) -> DataFrame:
    """Per client and day: sends, valid sends, first send and the day's last message."""
    m = messages.where(F.col("cedula").isNotNull() & F.col("tarjeta_dig").isNotNull())
    last = F.max_by(F.struct("templatename", "category", "status", "message"),
                    F.struct("timestamp", "templatename", "category", "status", "message"))
    g = m.groupBy(F.concat("cedula", F.lit("-"), "tarjeta_dig").alias("id_cliente"),
                  F.to_date("timestamp").alias("fecha_mensaje")).agg(
        F.min("timestamp").alias("primer_envio_ts"), F.count("*").alias("mensajes_enviados_en_el_dia"),
        F.count_if(F.lower("status").isin(*VALID_MESSAGE_STATUS)).alias("mensajes_validos_en_el_dia"),
        last.alias("__l"))
    return g.select("id_cliente", "fecha_mensaje", "primer_envio_ts", "mensajes_enviados_en_el_dia",
                    "mensajes_validos_en_el_dia", "__l.templatename", "__l.category", "__l.status", "__l.message")


def message_days_job(spark: SparkSession, root: str) -> DataFrame:
    return message_days(load(spark, root, "message_tracking"))


def chat_days(intents: DataFrame) -> DataFrame:
    """Per client (id as stored) and day: interactions, first and last time, minutes between.

    Map-side partial aggregation collapses the contact-centre test line, which holds
    a large share of events, before the shuffle.
    """
    g = intents.where(F.col("id_cliente").isNotNull()).groupBy(
        "id_cliente", F.to_date("created_at").alias("fecha_interaccion")).agg(
        F.min("created_at").alias("primera_interaccion"), F.max("created_at").alias("ultima_interaccion"),
        F.count("*").alias("mensajes_en_el_dia"))
    return g.select("id_cliente", "fecha_interaccion", "primera_interaccion", "ultima_interaccion",
                    C.elapsed_minutes("primera_interaccion", "ultima_interaccion").alias("duracion_min"),
                    "mensajes_en_el_dia")


def chat_days_job(spark: SparkSession, root: str) -> DataFrame:
    return chat_days(load(spark, root, "coop_intents"))


def unanswered_days(msg_days: DataFrame, chats: DataFrame, days: int = 15) -> DataFrame:
    """The rows of ``msg_days`` with a valid message and no chat by the same client in [day, day + days]."""
    valid = msg_days.where(F.col("mensajes_validos_en_el_dia") > 0)
    c = chats.where(F.col("fecha_interaccion").isNotNull()).select(
        F.col("id_cliente").alias("__c"), F.col("fecha_interaccion").alias("__d"))
    cond = ((F.col("id_cliente") == F.col("__c"))
            & F.col("__d").between(F.col("fecha_mensaje"), F.date_add(F.col("fecha_mensaje"), days)))
    return valid.join(c, cond, "left_anti")


def message_without_chat(msg_days: DataFrame, chats: DataFrame, days: int = 15) -> DataFrame:
    return unanswered_days(msg_days, chats, days).select("id_cliente", "fecha_mensaje", "mensajes_validos_en_el_dia",
                                                         "templatename", "status")


def message_without_chat_job(spark: SparkSession, root: str, days: int = 15) -> DataFrame:
    return message_without_chat(message_days_job(spark, root), chat_days_job(spark, root), days)


def payment_attribution(history: DataFrame, intents: DataFrame, messages: DataFrame, days: int = 15) -> DataFrame:
    """Credit each client's confirmed payments to a chat or to an unanswered valid message.

    Chat days are joined to confirmed payment days in [chat day, chat day + days]
    ('INTERACCION_Y_PAGO'); valid message days with no chat in their window but a
    payment in it form 'MENSAJE_SIN_INTERACCION_Y_PAGO'. Both sides are reduced to
    client-days first, so the range join has at most days + 1 matches per row. The
    latest event per client is kept (event date, payment date, total, descending).
    """
    pays = confirmed_payments(history)
    chats = chat_days(intents)
    msgs = message_days(messages)

    def credit(events: DataFrame, date_col: str, kind: str) -> DataFrame:
        p = pays.select(F.col("id_cliente").alias("__p"), "fecha_pago", "total_pagado_dia", "total_monto_comision_dia",
                        "ultimo_dias_mora_dia", "penultimo_dias_mora_dia", "ultimo_comision_dia")
        j = events.select("id_cliente", F.col(date_col).alias("fecha_evento")).join(
            p, (F.col("id_cliente") == F.col("__p"))
            & F.col("fecha_pago").between(F.col("fecha_evento"), F.date_add(F.col("fecha_evento"), days)))
        last = F.max_by(F.struct("ultimo_comision_dia", "penultimo_dias_mora_dia"), F.col("fecha_pago"))
        g = j.groupBy("id_cliente", "fecha_evento").agg(
            F.min("fecha_pago").alias("fecha_primer_pago"), F.max("fecha_pago").alias("fecha_ultimo_pago"),
            F.sum("total_pagado_dia").cast(C.MONEY).alias("total_pagado"),
            F.sum("total_monto_comision_dia").cast(C.MONEY).alias("total_comision"), last.alias("__l"))
        return g.select(F.lit(kind).alias("tipo_gestion"), "id_cliente", "fecha_evento", "fecha_primer_pago",
                        "fecha_ultimo_pago", "total_pagado", "total_comision",
                        F.col("__l.ultimo_comision_dia").alias("ultima_comision"),
                        F.col("__l.penultimo_dias_mora_dia").alias("dias_mora_previo"))

    chat_events = chats.where(F.col("fecha_interaccion").isNotNull())
    by_chat = credit(chat_events, "fecha_interaccion", "INTERACCION_Y_PAGO")
    lonely = message_without_chat(msgs, chats, days)
    by_msg = credit(lonely, "fecha_mensaje", "MENSAJE_SIN_INTERACCION_Y_PAGO")
    both = by_chat.unionByName(by_msg)
    return top_per_key(both, ["id_cliente"], [F.col("fecha_evento").desc(), F.col("fecha_ultimo_pago").desc(),
                                               F.col("total_pagado").desc(), F.col("tipo_gestion").asc()])


def payment_attribution_job(spark: SparkSession, root: str, days: int = 15) -> DataFrame:
    return payment_attribution(snapshot_job(spark, root), load(spark, root, "coop_intents"),
                               load(spark, root, "message_tracking"), days)


def commission_statement(history: DataFrame, intents: DataFrame, messages: DataFrame, days: int = 15) -> DataFrame:
    """Every confirmed payment that follows a contact within ``days``, with the contact it is credited to.

    A chat comes before an unanswered message, a later contact before an earlier one. Both sides are one
    row per client and day, so a payment meets at most two contacts for each day of its window.
    """
    pays = confirmed_payments(history, also=["NOMBRE_COMPLETO", "ESTADO_PRD"])
    chats = chat_days(intents).where(F.col("fecha_interaccion").isNotNull())
    contacts = chats.select(
        F.col("id_cliente").alias("__c"), F.lit(True).alias("chat"), F.col("fecha_interaccion").alias("fecha_evento"),
        "mensajes_en_el_dia", "duracion_min").unionByName(unanswered_days(message_days(messages), chats, days).select(
            F.col("id_cliente").alias("__c"), F.lit(False).alias("chat"), F.col("fecha_mensaje").alias("fecha_evento"),
            F.col("mensajes_validos_en_el_dia").alias("mensajes_en_el_dia"), "templatename", "category", "status",
            "message"), allowMissingColumns=True)
    in_time = (F.col("id_cliente") == F.col("__c")) & F.col("fecha_evento").between(
        F.date_sub("fecha_pago", days), F.col("fecha_pago"))
    details = ["fecha_evento", "chat", "mensajes_en_el_dia", "duracion_min", "templatename", "category", "status", "message"]
    credited = pays.join(contacts, in_time).groupBy(*pays.columns).agg(
        F.max_by(F.struct(*details), F.struct("chat", "fecha_evento")).alias("e"))
    return credited.select(
        "id_cliente", "fecha_pago", F.col("NOMBRE_COMPLETO").alias("nombre_completo"),
        F.upper("ESTADO_PRD").alias("estado_prd"), F.month("fecha_pago").alias("mes_gestion"),
        F.col("total_pagado_dia").alias("total_pagado"), F.col("total_monto_comision_dia").alias("monto_comision"),
        F.col("ultimo_comision_dia").alias("comision"), F.col("penultimo_dias_mora_dia").alias("dias_mora"),
        "e.fecha_evento",
        F.when(F.col("e.chat"), "INTERACCION_Y_PAGO").otherwise("MENSAJE_SIN_INTERACCION_Y_PAGO").alias(
            "cobranza_efectiva_tipo"),
        *[f"e.{name}" for name in details[2:]])


def commission_statement_job(spark: SparkSession, root: str, days: int = 15) -> DataFrame:
    return commission_statement(snapshot_job(spark, root), load(spark, root, "coop_intents"),
                                load(spark, root, "message_tracking"), days)


def conversations(intents: DataFrame, catalog: DataFrame, base_df: DataFrame) -> DataFrame:
    """Per client and day: span, intent list, intent flags, recurrence and calendar fields.

    Events are first reduced per (stored id, day) with the catalog names gathered as
    a set (bounded by the catalog), then the latest base status is looked up by the
    stored id and the rows are folded to the trimmed id.
    """
    cat = catalog.select(F.col("id").cast("string").alias("__cid"), F.col("intent").alias("__name"))
    ev = (intents.where(F.col("id_cliente").isNotNull())
          .join(F.broadcast(cat), F.col("id_intent") == F.col("__cid"), "left")
          .withColumn("__day", F.to_date("created_at")))
    per_raw = ev.groupBy("id_cliente", "__day").agg(
        F.min("created_at").alias("__first"), F.max("created_at").alias("__last"),
        F.collect_set("__name").alias("__names"))
    latest = base_df.agg(F.max("FECHA_PROCESO").alias("__d"))
    status = (base_df.join(F.broadcast(latest), F.col("FECHA_PROCESO") == F.col("__d"))
              .groupBy("UNIQUE_ID").agg(F.min("ESTADO_PRD").alias("__estado")))
    per_raw = per_raw.join(status, F.col("id_cliente") == F.col("UNIQUE_ID"), "left")
    g = per_raw.groupBy(F.trim("id_cliente").alias("id_cliente"), F.col("__day").alias("fecha_interaccion")).agg(
        F.min("__first").alias("primer_interaccion"), F.max("__last").alias("ultima_interaccion"),
        F.array_distinct(F.flatten(F.collect_list("__names"))).alias("__names"),
        F.min("__estado").alias("estado_prd"))
    names = F.array_sort(F.col("__names"))
    out = g.select(
        "id_cliente", "fecha_interaccion", "primer_interaccion", "ultima_interaccion",
        C.elapsed_minutes("primer_interaccion", "ultima_interaccion").alias("duracion_conversacion_min"),
        F.when(F.size(names) > 0, F.array_join(names, ",")).alias("pipeline_conversacion"), "estado_prd",
        *[F.array_contains("__names", intent).cast("int").alias(f"flag_{flag}") for flag, intent in INTENT_FLAGS])
    per_client = Window.partitionBy("id_cliente")
    out = out.withColumns({
        "dias_interactuo": F.count("*").over(per_client),
        "es_primer_contacto": (F.col("fecha_interaccion") == F.min("fecha_interaccion").over(per_client)).cast("int"),
    })
    day = F.col("fecha_interaccion")
    in_range = day.between(F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date"))
    hora = F.hour("primer_interaccion")
    return out.select(
        *[c for c in out.columns if c not in ("dias_interactuo", "es_primer_contacto")],
        F.col("dias_interactuo").cast("long"),
        F.when(F.col("dias_interactuo") > 1, "Recurrente").otherwise("Único").alias("tipo_cliente"),
        "es_primer_contacto",
        F.to_date("primer_interaccion").alias("fecha_primer_intent"), hora.alias("hora_dia"),
        hour_block(hora).alias("bloque_horario"),
        *[F.when(in_range, c).alias(n) for n, c in calendar_columns(day).items()],
    )


def conversations_job(spark: SparkSession, root: str) -> DataFrame:
    return conversations(load(spark, root, "coop_intents"), load(spark, root, "intent_catalog"), base_job(spark, root))


# ----------------------------------------------------------------------------- checks

def phone_check(master: DataFrame, daily: DataFrame) -> DataFrame:
    """Reconcile id and phone per obligation between master and the latest delivery."""
    d = daily.withColumn("__day", F.to_date(C.instant("TIME_STAMP")))
    last = d.agg(F.max("__day").alias("__last"))
    d = d.join(F.broadcast(last), F.col("__day") == F.col("__last")).select(
        F.trim("CEDULA").alias("cedula_diaria"), F.col("TARJETA_DIG").alias("__d_tar"),
        C.strip_country_code(F.col("CELULAR")).alias("celular_diaria"))
    m = master.select(F.col("cedula").cast("string").alias("cedula_master"),
                      F.col("tarjeta_dig").cast("string").alias("__m_tar"), F.col("celular").alias("celular_master"))
    j = m.join(d, F.col("__m_tar") == F.col("__d_tar"), "full")
    same = F.col("cedula_master") == F.col("cedula_diaria")
    estado = (F.when(same & (F.col("celular_diaria").isNull() | (F.trim("celular_diaria") == "")), "NO_DATOS_ACORDADOS")
              .when(same & ~F.col("celular_master").eqNullSafe(F.col("celular_diaria")), "CAMBIO")
              .when(same, "MATCH").when(F.col("__d_tar").isNull(), "SOLO_CLEAN")
              .when(F.col("__m_tar").isNull(), "SOLO_DIARIA").otherwise("OTRO"))
    return j.select(F.coalesce("__m_tar", "__d_tar").alias("tarjeta_dig"), "cedula_master", "cedula_diaria",
                    "celular_master", "celular_diaria", estado.alias("estado")).withColumn(
        "failing", F.col("estado") == "CAMBIO")


def phone_check_job(spark: SparkSession, root: str) -> DataFrame:
    return phone_check(load(spark, root, "coop_master"), load(spark, root, "coop_daily_feed"))


def quality_checks(base_df: DataFrame, cur: DataFrame, amounts: DataFrame, history: DataFrame) -> DataFrame:
    d = "FECHA_PROCESO"
    open_versions = history.where(F.col("valid_to").isNull())
    parts = [
        Q.not_null(base_df, "coop_base", ["UNIQUE_ID", "CEDULA"], d),
        Q.unique(base_df, "coop_base", "UNIQUE_ID", d),
        Q.accepted_values(base_df, "coop_base", "RESPOND", [0, 1, 2], d),
    ]
    for name, df in (("coop_current", cur), ("coop_amounts_due", amounts), ("coop_snapshot_scd2", open_versions)):
        parts += [Q.not_null(df, name, ["UNIQUE_ID", "TIME_STAMP"]), Q.unique(df, name, "UNIQUE_ID")]
    return Q.union_failures(parts)


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    b = stored(base_job(spark, root))
    h = snapshot(b)
    cur = current(h, b)
    return quality_checks(b, cur, amounts_due(cur), h)


def active_clients_approx(intents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily approximate distinct clients, exact distinct events, and the busiest client.

    Repeated events are removed first (ids are near-unique, so that shuffle is even), then counted per (day, client),
    partially map-side, which collapses the very heavy test line. Clients are sketched from those counts: a sketch
    takes kilobytes, so there is one per day and never one per event.
    """
    ev = intents.where(F.col("created_at").isNotNull()).select(
        "id", F.to_date("created_at").alias("fecha"), F.trim("id_cliente").alias("cli")).distinct()
    events = ev.select("fecha", "id").distinct().groupBy("fecha").agg(F.count("id").alias("eventos"))
    per_client = ev.groupBy("fecha", "cli").agg(F.count("id").alias("n"))
    busiest = F.min(F.when(F.col("cli").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("cli"))))
    clients = per_client.groupBy("fecha").agg(F.approx_count_distinct("cli", rsd).alias("clientes"), busiest.alias("__t"))
    return clients.join(events, "fecha").select("fecha", F.col("clientes").cast("long"), F.col("eventos").cast("long"),
                                                F.col("__t.cli").alias("top_cliente"))


def active_clients_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return active_clients_approx(load(spark, root, "coop_intents"))


# ----------------------------------------------------------------------------- result SQL
# Plain SQL statements of what some jobs return, over the landing tables as views.
# Tests run them on an independent SQL engine (session time zone UTC) and compare the rows.

KEYS_SQL = """
SELECT DISTINCT trim(CEDULA) AS CEDULA, trim(TARJETA_DIG) AS TARJETA_DIG
FROM coop_daily_feed
WHERE CEDULA IS NOT NULL AND TARJETA_DIG IS NOT NULL
"""

CHAT_DAYS_SQL = """
SELECT id_cliente, CAST(created_at AS DATE) AS fecha_interaccion,
       MIN(created_at) AS primera_interaccion, MAX(created_at) AS ultima_interaccion,
       CAST(floor((epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) / 60000000.0) AS BIGINT) AS duracion_min,
       COUNT(*) AS mensajes_en_el_dia
FROM coop_intents
WHERE id_cliente IS NOT NULL
GROUP BY id_cliente, CAST(created_at AS DATE)
"""

MESSAGE_DAYS_SQL = """
WITH m AS (
  SELECT cedula || '-' || tarjeta_dig AS id_cliente, CAST("timestamp" AS DATE) AS fecha_mensaje, *
  FROM message_tracking
  WHERE cedula IS NOT NULL AND tarjeta_dig IS NOT NULL),
agg AS (
  SELECT id_cliente, fecha_mensaje, MIN("timestamp") AS primer_envio_ts, COUNT(*) AS mensajes_enviados_en_el_dia,
         COUNT(*) FILTER (WHERE lower(status) IN ('sent', 'delivered', 'read')) AS mensajes_validos_en_el_dia
  FROM m GROUP BY id_cliente, fecha_mensaje),
last AS (
  SELECT id_cliente, fecha_mensaje, templatename, category, status, message,
         ROW_NUMBER() OVER (PARTITION BY id_cliente, fecha_mensaje
                            ORDER BY "timestamp" DESC, templatename DESC NULLS LAST, category DESC NULLS LAST,
                                     status DESC NULLS LAST, message DESC NULLS LAST) AS rn
  FROM m)
SELECT a.id_cliente, a.fecha_mensaje, a.primer_envio_ts, a.mensajes_enviados_en_el_dia,
       a.mensajes_validos_en_el_dia, l.templatename, l.category, l.status, l.message
FROM agg a JOIN last l ON a.id_cliente = l.id_cliente AND a.fecha_mensaje = l.fecha_mensaje AND l.rn = 1
"""

_MONEY_SQL = ("COALESCE(TRY_CAST(round(COALESCE(TRY_CAST(trim({c}) AS DECIMAL(38,9)), "
              "TRY_CAST(replace(trim({c}), ',', '.') AS DECIMAL(38,9))), 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))")
_DATE_SQL = "CAST(try_strptime(trim({c}), ['%Y-%m-%d', '%d/%m/%Y', '%m-%d-%Y', '%Y-%m-%d %H:%M:%S']) AS DATE)"
_WHOLE_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"
_INSTANT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:"
                "[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') THEN TRY_CAST(trim({c}) AS TIMESTAMPTZ) END")
_BASE_SQL_EXPR = {
    "UNIQUE_ID": "CAST(m.cedula AS VARCHAR) || '-' || d.TARJETA_DIG",
    "CEDULA": "CAST(m.cedula AS VARCHAR)",
    "CELULAR": "'57' || m.celular",
    "NOMBRE_COMPLETO": "trim(m.nombre) || ' ' || trim(m.apellido)",
    **{c: _MONEY_SQL.format(c=f"d.{c}") for c in MONEY_COLUMNS},
    "DIAS_MORA": ("COALESCE(CASE WHEN TRY_CAST(round(TRY_CAST(trim(d.DIAS_MORA) AS DECIMAL(38,9)), 0) AS BIGINT) >= 0 "
                  "THEN TRY_CAST(round(TRY_CAST(trim(d.DIAS_MORA) AS DECIMAL(38,9)), 0) AS BIGINT) END, 0)"),
    "TARJETA": _WHOLE_SQL.format(c="d.TARJETA"),
    "TARJETA_DIG": "m.tarjeta_dig",
    "FECHA_CORTE": _DATE_SQL.format(c="d.FECHA_CORTE"),
    "FECHA_PAGO": _DATE_SQL.format(c="d.FECHA_PAGO"),
    "TIME_STAMP": _INSTANT_SQL.format(c="d.TIME_STAMP"),
    "NOMBRE": "m.nombre", "APELLIDO": "m.apellido",
    "EDAD": "CAST(floor(m.edad) AS BIGINT)", "CAMPANA": "CAST(floor(m.campana) AS BIGINT)",
    "RESPOND": ("CAST(CASE WHEN " + _WHOLE_SQL.format(c="d.CAMPANIA") + " = 0 THEN 0 WHEN d.ESTADO_PRD = 'ACTIVO' "
                "THEN 1 WHEN d.ESTADO_PRD = 'CASTIGADO' THEN 2 END AS INTEGER)"),
    "POLITICA": "0", "SESION": "0", "AUX_SOLUCION": "0",
    "SESSION_TIME": f"TIMESTAMPTZ '{SESSION_TIME}+00'",
    "FECHA_PROCESO": "CAST(" + _INSTANT_SQL.format(c="d.TIME_STAMP") + " AS DATE)",
}
BASE_SQL = (
    "WITH j AS (SELECT " + ", ".join(f"{_BASE_SQL_EXPR.get(n, 'd.' + n)} AS {n}" for n in BASE_COLUMNS)
    + " FROM coop_daily_feed d JOIN coop_master m ON " + _WHOLE_SQL.format(c="d.CEDULA") + " = m.cedula AND "
    + _WHOLE_SQL.format(c="d.TARJETA_DIG") + " = m.tarjeta_dig), r AS (SELECT *, ROW_NUMBER() OVER ("
    + "PARTITION BY FECHA_PROCESO, CEDULA ORDER BY VALOR_TOTAL_DEUDA DESC NULLS LAST, "
    + ", ".join(f"{n} DESC NULLS LAST" for n in BASE_COLUMNS) + ") AS rn FROM j) SELECT "
    + ", ".join(BASE_COLUMNS) + " FROM r WHERE rn = 1"
)

SNAPSHOT_SQL = (
    "WITH b AS (" + BASE_SQL + "), s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY UNIQUE_ID, FECHA_PROCESO ORDER BY "
    + "(RESPOND = 1) DESC NULLS LAST, TIME_STAMP DESC NULLS LAST, " + ", ".join(f"{n} DESC NULLS LAST" for n in BASE_COLUMNS)
    + ") AS rn2 FROM b WHERE TIME_STAMP IS NOT NULL), z AS (SELECT "
    + ", ".join("CAST(CASE WHEN CAMPANA = 0 THEN 0 ELSE RESPOND END AS INTEGER) AS RESPOND" if n == "RESPOND" else n
                for n in BASE_COLUMNS)
    + " FROM s WHERE rn2 = 1), d AS (SELECT *, LAG(TIME_STAMP) OVER (PARTITION BY UNIQUE_ID ORDER BY TIME_STAMP) AS prev"
    + " FROM z) SELECT " + ", ".join(BASE_COLUMNS) + ", TIME_STAMP AS valid_from, LEAD(TIME_STAMP) OVER "
    + "(PARTITION BY UNIQUE_ID ORDER BY TIME_STAMP) AS valid_to FROM d WHERE prev IS NULL OR TIME_STAMP > prev"
)

_AMOUNT_DUE_SQL = ("CAST(CASE WHEN upper(ESTADO_PRD) = 'CASTIGADO' THEN VL_MIN_PAGO "
                   "ELSE PAGO_MINIMO + COALESCE(VR_HONORARIOS_PAGO_VALOR_TOTAL_DEUDA_1, 0) END AS DECIMAL(18,2))")
_PAID_SQL = "CASE WHEN valor < 0 THEN p + abs(valor) ELSE greatest(p - valor, 0) END"
INFERRED_PAYMENTS_SQL = (
    "WITH h AS (" + SNAPSHOT_SQL + "), v AS (SELECT *, " + _AMOUNT_DUE_SQL + " AS valor FROM h), "
    "w AS (SELECT *, LAG(valor) OVER win AS valor_previo, COALESCE(LAG(DIAS_MORA) OVER win, DIAS_MORA) AS dias_mora_previo, "
    "ROW_NUMBER() OVER win = COUNT(*) OVER (PARTITION BY CEDULA, CAMPANA) AS is_last FROM v "
    "WINDOW win AS (PARTITION BY CEDULA, CAMPANA ORDER BY TIME_STAMP, FECHA_PROCESO, UNIQUE_ID)), "
    "c AS (SELECT *, COALESCE(valor_previo, 0) AS p, CASE WHEN upper(ESTADO_PRD) = 'CASTIGADO' THEN "
    "CASE WHEN dias_mora_previo <= 365 THEN 0.15 ELSE 0.20 END WHEN dias_mora_previo BETWEEN 1 AND 60 THEN 0.03 "
    "WHEN dias_mora_previo > 60 THEN 0.05 ELSE 0 END AS rate FROM w) "
    "SELECT sha256(UNIQUE_ID || '|' || strftime(valid_from, '%Y-%m-%dT%H:%M:%S') || 'Z') AS ID, UNIQUE_ID, "
    "CEDULA AS cedula, CAMPANA AS campana, TIME_STAMP AS time_stamp, FECHA_PROCESO AS fecha_proceso, "
    "ESTADO_PRD AS estado_prd, DIAS_MORA AS dias_mora, dias_mora_previo, valor, valor_previo, "
    "CAST(p - valor AS DECIMAL(18,2)) AS diferencia, CAST(" + _PAID_SQL + " AS DECIMAL(18,2)) AS monto_pago, "
    "CAST(greatest(valor - p, 0) AS DECIMAL(18,2)) AS aumento_deuda, "
    "CAST(CASE WHEN valor < 0 THEN abs(valor) END AS DECIMAL(18,2)) AS monto_excedente, "
    "CASE WHEN valor < 0 AND p - valor > 0 THEN 'PAGO_EXCESIVO' WHEN is_last THEN 'ULTIMO_REGISTRO' "
    "WHEN valor_previo IS NULL THEN 'PRIMER_REGISTRO' WHEN p - valor > 0 THEN 'PAGO_INFERIDO' "
    "WHEN valor - p > 0 THEN 'AUMENTO_DEUDA' ELSE 'SIN_CAMBIO' END AS tipo_cambio, "
    "CAST(rate AS DECIMAL(5,2)) AS comision, "
    "CAST(CAST(" + _PAID_SQL + " AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(5,2)) AS DECIMAL(18,4)) AS monto_comision FROM c"
)

_RATE_SQL = ("CAST(CASE WHEN upper(ESTADO_PRD) = 'CASTIGADO' THEN CASE WHEN dias_mora_previo <= 365 THEN 0.15 ELSE 0.20 END "
             "WHEN dias_mora_previo BETWEEN 1 AND 60 THEN 0.03 WHEN dias_mora_previo > 60 THEN 0.05 ELSE 0 END "
             "AS DECIMAL(5,2))")
CONFIRMED_PAYMENTS_SQL = (
    "WITH h AS (" + SNAPSHOT_SQL + "), v AS (SELECT *, " + _AMOUNT_DUE_SQL + " AS valor FROM h), "
    "w AS (SELECT *, LAG(valor) OVER win AS valor_previo, COALESCE(LAG(DIAS_MORA) OVER win, DIAS_MORA) AS dias_mora_previo, "
    "LAG(SALDO_CAPITAL) OVER win AS saldo_previo FROM v "
    "WINDOW win AS (PARTITION BY UNIQUE_ID, CAMPANA ORDER BY TIME_STAMP, FECHA_PROCESO, UNIQUE_ID)), "
    "c AS (SELECT *, COALESCE(valor_previo, 0) AS p, " + _RATE_SQL + " AS rate FROM w), "
    "m AS (SELECT *, CAST(" + _PAID_SQL + " AS DECIMAL(18,2)) AS monto_pago FROM c), "
    "ok AS (SELECT *, round(monto_pago * rate, 2) AS monto_comision FROM m "
    "WHERE monto_pago > 0 AND COALESCE(SALDO_CAPITAL, 0) < COALESCE(saldo_previo, 0)) "
    "SELECT UNIQUE_ID AS id_cliente, CAST(TIME_STAMP AS DATE) AS fecha_pago, "
    "CAST(SUM(monto_pago) AS DECIMAL(18,2)) AS total_pagado_dia, "
    "CAST(SUM(monto_comision) AS DECIMAL(18,2)) AS total_monto_comision_dia, "
    "arg_max(DIAS_MORA, TIME_STAMP) AS ultimo_dias_mora_dia, arg_max(dias_mora_previo, TIME_STAMP) AS penultimo_dias_mora_dia, "
    "arg_max(rate, TIME_STAMP) AS ultimo_comision_dia FROM ok GROUP BY UNIQUE_ID, CAST(TIME_STAMP AS DATE)"
)

MESSAGE_WITHOUT_CHAT_SQL = (
    "WITH md AS (" + MESSAGE_DAYS_SQL + "), cd AS (" + CHAT_DAYS_SQL + ") "
    "SELECT id_cliente, fecha_mensaje, mensajes_validos_en_el_dia, templatename, status FROM md "
    "WHERE mensajes_validos_en_el_dia > 0 AND NOT EXISTS (SELECT 1 FROM cd WHERE cd.id_cliente = md.id_cliente "
    "AND cd.fecha_interaccion BETWEEN md.fecha_mensaje AND md.fecha_mensaje + INTERVAL 15 DAY)"
)

INTENTS_TYPED_SQL = """
SELECT id, id_intent, id_cliente, created_at, updated_at, CAST(created_at AS DATE) AS fecha,
       CAST(year(created_at) AS INTEGER) AS anio, CAST(hour(created_at) AS INTEGER) AS hora,
       CAST(minute(created_at) AS INTEGER) AS minuto
FROM coop_intents
"""

PHONE_CHECK_SQL = (
    "WITH d0 AS (SELECT *, CAST(" + _INSTANT_SQL.format(c="TIME_STAMP") + " AS DATE) AS day FROM coop_daily_feed), "
    "d AS (SELECT trim(CEDULA) AS cedula_diaria, TARJETA_DIG AS d_tar, CASE WHEN substr(CELULAR, 1, 2) = '57' "
    "THEN substr(CELULAR, 3) ELSE CELULAR END AS celular_diaria FROM d0 WHERE day = (SELECT MAX(day) FROM d0)), "
    "m AS (SELECT CAST(cedula AS VARCHAR) AS cedula_master, CAST(tarjeta_dig AS VARCHAR) AS m_tar, "
    "celular AS celular_master FROM coop_master), j AS (SELECT * FROM m FULL OUTER JOIN d ON m.m_tar = d.d_tar), "
    "e AS (SELECT *, CASE WHEN cedula_master = cedula_diaria AND (celular_diaria IS NULL OR trim(celular_diaria) = '') "
    "THEN 'NO_DATOS_ACORDADOS' WHEN cedula_master = cedula_diaria AND celular_master IS DISTINCT FROM celular_diaria "
    "THEN 'CAMBIO' WHEN cedula_master = cedula_diaria THEN 'MATCH' WHEN d_tar IS NULL THEN 'SOLO_CLEAN' "
    "WHEN m_tar IS NULL THEN 'SOLO_DIARIA' ELSE 'OTRO' END AS estado FROM j) "
    "SELECT COALESCE(m_tar, d_tar) AS tarjeta_dig, cedula_master, cedula_diaria, celular_master, celular_diaria, "
    "estado, estado = 'CAMBIO' AS failing FROM e"
)


# ----------------------------------------------------------------------------- chats: promises and hours

PROMISE_INTENT = "sp-pag-acepto-convenio"


def promise_kept(events: DataFrame, catalog: DataFrame, payments: DataFrame, intent: str = PROMISE_INTENT,
                 days: int = 15) -> DataFrame:
    """Per chat day and overall: clients whose chat ended in a promise, and those who paid within ``days``.

    A chat is a client's events of one day. The row without a day covers all days and counts each
    client once; it is there even when nobody promised anything.
    """
    promise = F.broadcast(catalog.where(F.col("intent") == intent).select(
        F.col("id").cast("string").alias("id_intent"), F.lit(True).alias("promise")).distinct())
    chats = (events.select(F.trim("id_cliente").alias("client"), "id_intent", "created_at")
             .where("client IS NOT NULL AND created_at IS NOT NULL").join(promise, "id_intent", "left")
             .groupBy("client", F.to_date("created_at").alias("day"))
             .agg(F.max(F.struct("created_at", F.coalesce("promise", F.lit(False)).alias("promise"))).alias("end")))
    paid = payments.select(F.trim("id_cliente").alias("payer"), F.to_date("fecha_pago").alias("paid")).distinct()
    in_time = (F.col("client") == F.col("payer")) & F.col("paid").between(F.col("day"), F.date_add("day", days))
    promises = (chats.where("end.promise").join(paid, in_time, "left").groupBy("client", "day")
                .agg((F.count("paid") > 0).alias("kept")))
    by_day = promises.groupBy("day").agg(F.count("*").alias("n"), F.count_if("kept").alias("n_kept"))
    overall = (promises.groupBy("client").agg(F.max("kept").alias("kept"))
               .agg(F.lit(None).cast("date").alias("day"), F.count("*").alias("n"), F.count_if("kept").alias("n_kept")))
    share = F.coalesce(F.col("n_kept") * 100 / F.nullif("n", F.lit(0)), F.lit(0.0))
    return by_day.unionByName(overall).select(
        F.col("day").alias("fecha_promesa"), F.col("n").alias("clientes_promesa"),
        F.col("n_kept").alias("clientes_cumplieron"), share.alias("porcentaje_cumplimiento"))


def promise_kept_job(spark: SparkSession, root: str) -> DataFrame:
    return promise_kept(load(spark, root, "coop_intents"), load(spark, root, "intent_catalog"),
                        confirmed_payments_job(spark, root))


def intent_heatmap(events: DataFrame) -> DataFrame:
    """Distinct chatbot events per weekday and hour block of the hourly calendar, zeros included."""
    slots = calendar_hourly(events.sparkSession).select("dia_semana", "nombre_dia", "bloque_horario").distinct()
    counts = (events.where(F.to_date("created_at").between(CALENDAR_START, CALENDAR_END))
              .groupBy(F.dayofweek("created_at").alias("dia_semana"),
                       hour_block(F.hour("created_at")).alias("bloque_horario"))
              .agg(F.countDistinct("id").alias("n")))
    return slots.join(F.broadcast(counts), ["dia_semana", "bloque_horario"], "left").select(
        "dia_semana", "nombre_dia", "bloque_horario", F.coalesce("n", F.lit(0)).cast("long").alias("eventos"))


def intent_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return intent_heatmap(load(spark, root, "coop_intents"))
