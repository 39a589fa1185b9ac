"""Audits of the coop's client contact and data: agreement dialogue, contact hours, changes of the customer master."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.plans.coop import VALID_MESSAGE_STATUS
from recaudo.plans.master_file import COLUMNS, typed
from recaudo.session import stored
from recaudo.sources.landing import fetch_rows, file_name
from recaudo.sources.tables import load

AGREEMENT_STEPS = ["sp-cedula", "sp-prop", "sp-pag-acepto-convenio", "sp-pag-firmar"]


def agreement_funnel(events: DataFrame, catalog: DataFrame, steps: Sequence[str] = AGREEMENT_STEPS) -> DataFrame:
    """Per month: chats and clients that got as far as each step of a dialogue, with the share of the step before.

    A chat is a client's events of one day. It is at a step from the earliest event of that step that doesn't come
    before the step before; each step joins only the chats that are left, and is reduced to one row a chat.
    """
    chat = ["client", "day"]
    rows = events.select(F.trim("id_cliente").alias("client"), F.to_date("created_at").alias("day"), "created_at", "id_intent").where(
        "client IS NOT NULL AND day IS NOT NULL")
    names = F.broadcast(catalog.where(F.col("intent").isin(*steps)).select(F.col("id").cast("string").alias("id_intent"), "intent").distinct())
    named = stored(rows.join(names, "id_intent").select(*chat, "created_at", "intent"))
    reached = rows.select(*chat).distinct().withColumn("since", F.col("day").cast("timestamp"))
    levels = [reached]
    for step in steps:
        at_step = named.where(F.col("intent") == step).join(levels[-1], chat).where("created_at >= since")
        levels.append(stored(at_step.groupBy(*chat).agg(F.min("created_at").alias("since"))))
    per_client = [level.groupBy(F.trunc("day", "month").alias("mes"), F.lit(n).alias("paso"), "client").agg(F.count("*").alias("n"))
                  for n, level in enumerate(levels)]
    found = per_client[0]
    for part in per_client[1:]:
        found = found.unionByName(part)
    found = stored(found.groupBy("mes", "paso").agg(F.sum("n").alias("chats"), F.count("*").alias("clientes")))
    labels = F.array(*[F.struct(F.lit(n).alias("paso"), F.lit(name).cast("string").alias("intent"))
                       for n, name in enumerate([None, *steps])])
    every = found.select("mes").distinct().select("mes", F.inline(labels))
    table = every.join(found, ["mes", "paso"], "left").select(
        "mes", "paso", "intent", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("chats", "clientes")])
    before = F.lag("chats").over(Window.partitionBy("mes").orderBy("paso"))
    return table.withColumn("porcentaje_anterior", F.when(before == 0, 0.0).otherwise(F.col("chats") * 100.0 / F.nullif(before, F.lit(0))))


def agreement_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return agreement_funnel(load(spark, root, "coop_intents"), load(spark, root, "intent_catalog"))


#: Hours in which clients may be written to, by day of the week (1 is Sunday): from the first, before the second.
CONTACT_HOURS = {**dict.fromkeys(range(2, 7), (7, 19)), 7: (8, 15)}
HOLIDAYS = ("01-01", "12-25")


def contact_breaches(messages: DataFrame, hours: Mapping[int, tuple[int, int]] = CONTACT_HOURS,
                     holidays: Sequence[str] = HOLIDAYS, limit: int = 1) -> DataFrame:
    """Clients and days (UTC-5) with valid messages outside the permitted hours or above ``limit``.

    Equal rows are one message; for that comparison a digest stands for the text, which can be long. A client is a
    person: messages about several obligations add up.
    """
    valid = messages.where(F.lower("status").isin(*VALID_MESSAGE_STATUS) & F.col("cedula").isNotNull() & F.col("timestamp").isNotNull())
    once = valid.withColumn("message", F.sha2("message", 256)).distinct()
    local = F.timestamp_add("HOUR", F.lit(-5), F.col("timestamp"))
    permitted = F.lit(False)
    for weekday, (first, end) in hours.items():
        permitted = permitted | ((F.dayofweek("local") == weekday) & (F.hour("local") >= first) & (F.hour("local") < end))
    permitted = permitted & ~F.date_format("local", "MM-dd").isin(*holidays)
    days = once.withColumn("local", local).groupBy(F.trim("cedula").alias("cedula"), F.to_date("local").alias("fecha")).agg(
        F.count("*").alias("mensajes"), F.count_if(~permitted).alias("fuera_de_horario"),
        F.min("timestamp").alias("primer_envio"), F.max("timestamp").alias("ultimo_envio"))
    excess = F.greatest(F.col("mensajes") - limit, F.lit(0)).cast("long")
    return days.select("cedula", "fecha", "mensajes", "fuera_de_horario", excess.alias("en_exceso"), "primer_envio",
                       "ultimo_envio").where("fuera_de_horario > 0 OR en_exceso > 0")


def contact_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_breaches(load(spark, root, "message_tracking"))


def master_changes(files: DataFrame, contains: str = "maestro") -> DataFrame:
    """Obligations that each delivered master file adds, drops or alters against the delivery before it.

    All deliveries are compared in one pass: an obligation has one row in each delivery that holds it, and looks at its
    neighbours. The order of the deliveries is a window over one row per file.
    """
    fetches = files.where(F.contains(file_name(F.col("path")), F.lit(contains))).groupBy("path").agg(
        F.max("modified_at").alias("modified_at"), F.lit(0).alias("titles"))
    deliveries = stored(fetches.withColumn("n", F.row_number().over(Window.orderBy("modified_at", "path"))))
    rows = fetch_rows(files, F.broadcast(deliveries), {name: [name] for name in COLUMNS}).where("NOT surplus")
    texts = {name: F.nullif(F.trim(name), F.lit("")) for name in COLUMNS}
    key, others = ["cedula", "tarjeta_dig"], [name for name in COLUMNS if name not in ("cedula", "tarjeta_dig")]
    held = rows.select(*[typed(F.col(name), COLUMNS[name]).alias(name) for name in key], "n", "line_no",
                       F.struct(*[texts[name].alias(name) for name in others]).alias("texts")).where(
        "cedula IS NOT NULL AND tarjeta_dig IS NOT NULL").groupBy(*key, "n").agg(F.max_by("texts", "line_no").alias("texts"))
    own = Window.partitionBy(*key).orderBy("n")
    seen = held.select("*", F.lag("n").over(own).alias("n_before"), F.lag("texts").over(own).alias("before"),
                       F.lead("n").over(own).alias("n_after"))
    follows = F.coalesce(F.col("n_before") == F.col("n") - 1, F.lit(False))
    leaves = F.coalesce(F.col("n_after") != F.col("n") + 1, F.lit(True))
    nothing = F.lit(None).cast("string")

    def change(when, n, kind: str, column=nothing, old=nothing, new=nothing):
        return F.when(when, F.struct(n.cast("int").alias("n"), F.lit(kind).alias("tipo"), column.alias("columna"),
                                     old.alias("valor_anterior"), new.alias("valor_nuevo")))

    found = [change(~follows & (F.col("n") > 1), F.col("n"), "ALTA"), change(leaves, F.col("n") + 1, "BAJA")]
    for name in others:
        old, new = F.col(f"before.{name}"), F.col(f"texts.{name}")
        differs = ~typed(old, COLUMNS[name]).eqNullSafe(typed(new, COLUMNS[name]))
        found.append(change(follows & differs, F.col("n"), "CAMBIO", F.lit(name), old, new))
    changes = seen.select(*key, F.inline(F.array_compact(F.array(*found))))
    # An obligation of the last delivery leaves towards one that doesn't exist; the join drops that.
    return changes.join(F.broadcast(deliveries.select("n", "path", "modified_at")), "n").select(
        "path", "modified_at", *key, "tipo", "columna", "valor_anterior", "valor_nuevo")


def master_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return master_changes(load(spark, root, "landing_files"))


AGREEMENT_FUNNEL_SQL = """
WITH events AS (
  SELECT trim(id_cliente) AS client, CAST(created_at AS DATE) AS day, created_at AS moment, c.intent
  FROM coop_intents e LEFT JOIN intent_catalog c ON CAST(c.id AS VARCHAR) = e.id_intent
  WHERE id_cliente IS NOT NULL AND created_at IS NOT NULL),
s0 AS (SELECT client, day, MIN(moment) AS moment FROM events GROUP BY client, day),
s1 AS (SELECT client, day, MIN(e.moment) AS moment FROM events e JOIN s0 s USING (client, day)
       WHERE intent = 'sp-cedula' AND e.moment >= s.moment GROUP BY client, day),
s2 AS (SELECT client, day, MIN(e.moment) AS moment FROM events e JOIN s1 s USING (client, day)
       WHERE intent = 'sp-prop' AND e.moment >= s.moment GROUP BY client, day),
s3 AS (SELECT client, day, MIN(e.moment) AS moment FROM events e JOIN s2 s USING (client, day)
       WHERE intent = 'sp-pag-acepto-convenio' AND e.moment >= s.moment GROUP BY client, day),
s4 AS (SELECT client, day, MIN(e.moment) AS moment FROM events e JOIN s3 s USING (client, day)
       WHERE intent = 'sp-pag-firmar' AND e.moment >= s.moment GROUP BY client, day),
reached AS (
  SELECT 0 AS paso, * FROM s0 UNION ALL SELECT 1, * FROM s1 UNION ALL SELECT 2, * FROM s2
  UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4),
labels(paso, intent) AS (
  VALUES (0, NULL), (1, 'sp-cedula'), (2, 'sp-prop'), (3, 'sp-pag-acepto-convenio'), (4, 'sp-pag-firmar')),
months AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS mes FROM s0),
counts AS (
  SELECT m.mes, l.paso, l.intent, COUNT(r.client) AS chats, COUNT(DISTINCT r.client) AS clientes
  FROM months m CROSS JOIN labels l
  LEFT JOIN reached r ON r.paso = l.paso AND CAST(date_trunc('month', r.day) AS DATE) = m.mes
  GROUP BY m.mes, l.paso, l.intent)
SELECT *, CASE WHEN paso > 0 THEN COALESCE(chats * 100.0 / NULLIF(LAG(chats) OVER (PARTITION BY mes ORDER BY paso), 0), 0) END
FROM counts
"""

CONTACT_BREACHES_SQL = """
WITH sent AS (
  SELECT trim(cedula) AS cedula, "timestamp" AS moment, "timestamp" - INTERVAL 5 HOUR AS here
  FROM (SELECT DISTINCT * FROM message_tracking)
  WHERE lower(status) IN ('sent', 'delivered', 'read') AND cedula IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
  SELECT *, strftime(here, '%m-%d') NOT IN ('01-01', '12-25') AND (
    (dayofweek(here) BETWEEN 1 AND 5 AND hour(here) BETWEEN 7 AND 18)
    OR (dayofweek(here) = 6 AND hour(here) BETWEEN 8 AND 14)) AS permitted
  FROM sent),
days AS (
  SELECT cedula, CAST(here AS DATE) AS fecha, COUNT(*) AS mensajes, COUNT(*) FILTER (WHERE NOT permitted) AS fuera_de_horario,
         COUNT(*) - 1 AS en_exceso, MIN(moment) AS primer_envio, MAX(moment) AS ultimo_envio
  FROM marked GROUP BY cedula, fecha)
SELECT * FROM days WHERE fuera_de_horario > 0 OR en_exceso > 0
"""
