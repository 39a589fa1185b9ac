"""Load and service level of the call queues, to staff shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.plans import calls
from recaudo.session import stored


def with_queue(timeline: DataFrame, typed: DataFrame) -> DataFrame:
    """Timeline rows with ``cola``: the least queue among the typed rows of the same call id and start."""
    queues = typed.where("call_queue IS NOT NULL").groupBy(F.col("unique_id").alias("_id"), F.col("start_time").alias("_start")).agg(
        F.min("call_queue").alias("cola"))
    same = F.col("unique_id").eqNullSafe(F.col("_id")) & (F.col("hora_entrada_llamada") == F.col("_start"))
    return timeline.join(queues, same, "left").drop("_id", "_start")


def queue_load(entered: DataFrame, minutes: int = 30, threshold: int = 20) -> DataFrame:
    """Per queue and interval: calls, answered, answered in time, abandoned, and the most callers waiting and talking at once.

    ``entered`` has timeline rows with ``cola``. Intervals count from midnight UTC, so the last of a day is shorter if
    ``minutes`` doesn't divide the day. Each wait and talk is cut at the interval borders, so that every interval of a
    queue is counted on its own, however busy the queue is as a whole.
    """
    start = F.col("hora_entrada_llamada")
    rows = entered.where(start.isNotNull())

    def interval(at: Column) -> Column:
        midnight = F.unix_seconds(F.date_trunc("day", at))
        since = F.unix_seconds(at) - midnight
        return F.timestamp_seconds(midnight + since - F.pmod(since, F.lit(minutes * 60)))

    answered = F.coalesce(F.lower("call_status") == "answered", F.lit(False))
    entries = rows.groupBy("cola", interval(start).alias("inicio")).agg(
        F.count("*").alias("llamadas"), F.count_if(answered).alias("atendidas"),
        F.count_if(answered & (F.col("tiempo_de_espera") <= threshold)).alias("a_tiempo"),
        F.count_if(F.col("hora_llamada_abandonada").isNotNull()).alias("abandonadas"))

    def span(kind: str, begin: Column, seconds: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), begin.alias("begin"), F.timestamp_add("SECOND", seconds, begin).alias("end"))

    spans = rows.select("cola", F.inline(F.array(
        span("waiting", start, F.col("tiempo_de_espera")),
        span("talking", F.col("hora_llamada_atendida_operador"), F.col("tiempo_de_llamada"))))).where("begin < end")
    by_day = spans.select("cola", "kind", "begin", "end", F.explode(F.sequence(
        F.date_trunc("day", "begin"), F.date_trunc("day", "end"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    day_end = F.timestamp_add("DAY", F.lit(1), F.col("day"))
    in_day = by_day.select("cola", "kind", F.greatest("begin", "day").alias("begin"), F.least("end", day_end).alias("end"),
                           day_end.alias("day_end")).where("begin < end")
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    cut = in_day.select("*", F.explode(F.sequence(
        interval(F.col("begin")), interval(last), F.expr(f"INTERVAL {int(minutes)} MINUTE"))).alias("inicio"))
    stop = F.least(F.timestamp_add("MINUTE", F.lit(minutes), F.col("inicio")), "end", "day_end")
    steps = cut.select("cola", "kind", "inicio", F.inline(F.array(
        F.struct(F.greatest("begin", "inicio").alias("at"), F.lit(1).alias("step")),
        F.struct(stop.alias("at"), F.lit(-1).alias("step")))))
    changes = steps.groupBy("cola", "kind", "inicio", "at").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("cola", "kind", "inicio").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    most = changes.withColumn("n", F.sum("step").over(so_far)).groupBy("cola", "inicio").agg(
        F.max(F.when(F.col("kind") == "waiting", F.col("n"))).alias("max_en_espera"),
        F.max(F.when(F.col("kind") == "talking", F.col("n"))).alias("max_en_conversacion"))

    counts = ["llamadas", "atendidas", "a_tiempo", "abandonadas"]
    peaks = ["max_en_espera", "max_en_conversacion"]
    both = entries.unionByName(most, allowMissingColumns=True).groupBy("cola", "inicio").agg(
        *[F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in counts + peaks])
    level = F.col("a_tiempo") * 100.0 / F.nullif("llamadas", F.lit(0))
    return both.select("cola", "inicio", *counts, level.alias("nivel_servicio"), *peaks)


def queue_load_job(spark: SparkSession, root: str, minutes: int = 30, threshold: int = 20) -> DataFrame:
    typed = stored(calls.bronze_job(spark, root))
    return queue_load(with_queue(calls.timeline(typed), typed), minutes, threshold)


QUEUE_LOAD_SQL = f"""
WITH typed AS ({calls.BRONZE_SQL}), kept AS ({calls.TIMELINE_SQL}),
rows AS (
  SELECT k.*, (SELECT MIN(call_queue) FROM typed t WHERE t.unique_id IS NOT DISTINCT FROM k.unique_id
               AND t.start_time = k.hora_entrada_llamada) AS cola
  FROM kept k WHERE hora_entrada_llamada IS NOT NULL),
spans AS (
  SELECT cola, 'waiting' AS kind, hora_entrada_llamada AS b, hora_entrada_llamada + to_seconds(tiempo_de_espera) AS e FROM rows
  UNION ALL
  SELECT cola, 'talking', hora_llamada_atendida_operador, hora_llamada_atendida_operador + to_seconds(tiempo_de_llamada) FROM rows),
cuts AS (
  SELECT *, unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, b), e, INTERVAL 30 MINUTE)) AS inicio
  FROM spans WHERE b < e),
points AS (SELECT DISTINCT cola, kind, inicio, greatest(b, inicio) AS at FROM cuts WHERE inicio < e),
peaks AS (
  SELECT p.cola, p.kind, p.inicio, p.at, COUNT(*) AS n FROM points p JOIN spans s
  ON s.cola IS NOT DISTINCT FROM p.cola AND s.kind = p.kind AND s.b <= p.at AND p.at < s.e GROUP BY ALL),
parts AS (
  SELECT cola, time_bucket(INTERVAL 30 MINUTE, hora_entrada_llamada) AS inicio, 1 AS calls,
         CAST(COALESCE(lower(call_status) = 'answered', FALSE) AS INTEGER) AS answered,
         answered * CAST(tiempo_de_espera <= 20 AS INTEGER) AS in_time,
         CAST(hora_llamada_abandonada IS NOT NULL AS INTEGER) AS abandoned, 0 AS waiting, 0 AS talking FROM rows
  UNION ALL
  SELECT cola, inicio, 0, 0, 0, 0, CASE WHEN kind = 'waiting' THEN n ELSE 0 END, CASE WHEN kind = 'talking' THEN n ELSE 0 END
  FROM peaks)
SELECT cola, inicio, SUM(calls), SUM(answered), SUM(in_time), SUM(abandoned), SUM(in_time) * 100.0 / NULLIF(SUM(calls), 0),
       MAX(waiting), MAX(talking)
FROM parts GROUP BY cola, inicio
"""
