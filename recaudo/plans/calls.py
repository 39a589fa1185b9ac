"""Contact-centre calls: export ingest, typing, timelines and the incremental calls mart.

The telephony system exports one call-detail file per day; a campaign tool exports
form files (a base and an alternate feed) that describe the same calls by
``uniqueid``. The jobs here pick each day's newest form exports, join them to the
call detail, type the merged rows (``bronze``), rebuild each call's timeline and keep
an incremental mart keyed by call id.

Each ``*_job(spark, root)`` function reads the landing tables under ``root`` and
returns a DataFrame; the other functions are DataFrame-to-DataFrame steps.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions import cleaning as C
from recaudo.operators import quality as Q
from recaudo.operators.history import newer_than_target, upsert
from recaudo.operators.rows import top_per_key
from recaudo.sources.landing import normalized_header
from recaudo.sources.tables import load

DEFAULT_RUN_TS = "2024-04-01 08:00:00"
UNASSIGNED_OPERATOR = "não atribuído"
DAY_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Markers of the alternate campaign feed inside a lower-cased file name.
ALT_MARKERS = [" alt", "_alt", "-alt", "alt."]
# Call-id column names tried, in order, when an export has no 'uniqueid' column.
KEY_FALLBACKS = ["unique_id", "id_unico", "id"]
META_COLUMNS = ["source_file", "file_modified"]

DETAIL_NAMES = {
    "agent": "agent_name", "phone": "phone_number_x", "status": "call_status", "duration": "call_duration",
    "duration_wait": "wait_duration", "queue": "call_queue", "type": "call_type", "transfer": "call_transfer",
    "did": "direct_inward_dialing",
}
CAMPAIGN_NAMES = {
    "agente": "agent", "phone": "phone_number_y", "status_call": "call_status_detail",
    "seleccione_la_cartera": "portfolio", "tipo_de_atencion": "attention_type", "estado": "state", "motivo": "reason",
}
RAW_COLUMNS = [
    "uniqueid", "no_agent", "agent_name", "start_time", "end_time", "call_duration", "wait_duration", "call_queue",
    "call_type", "phone_number_x", "call_transfer", "call_status", "direct_inward_dialing", "phone_number_y",
    "call_status_detail", "agent", "date_time", "duration_seg", "cedula_ruc", "first_name", "last_name", "portfolio",
    "attention_type", "state", "reason", "call_source", "fecha_carga",
]
BRONZE_COLUMNS = [
    "numero_entrada_llamada", "identificador_operador", "start_time", "end_time", "wait_duration", "wait_seconds",
    "call_duration", "call_status", "direct_inward_dialing", "unique_id", "portfolio", "attention_type", "state",
    "reason", "call_source", "call_queue", "call_type", "call_transfer", "phone_number_y", "call_status_detail",
    "datetime", "duration_seconds", "id_number", "first_name", "last_name", "fecha_carga",
]
TIMELINE_COLUMNS = [
    "numero_entrada_llamada", "hora_entrada_llamada", "hora_entrada_file_espera", "hora_llamada_atendida_operador",
    "hora_llamada_desligada", "hora_llamada_abandonada", "tiempo_de_llamada", "tiempo_de_espera", "tiempo_en_mute",
    "identificador_operador", "call_status", "direct_inward_dialing", "unique_id", "portfolio", "attention_type",
    "state", "reason", "call_source", "fecha_carga",
]
LOAD_ACTIONS = ["TRUNCATE", "DROP", "INSERT_INTO"]


# ----------------------------------------------------------------------------- headers and files

def normalize_header(name: str) -> str:
    """Export header as a column name: trim, white space to '_', other non-word runs to '_', lower case.

    Accented letters are word characters and stay, so 'Tipo de atención' becomes
    'tipo_de_atención' and 'No. Agent' becomes 'no__agent'.
    """
    s = re.sub(r"\s+", "_", name.strip())
    s = re.sub(r"[^\w]+", "_", s)
    return s.lower()


def key_column(names: Sequence[str]) -> str | None:
    """The call-id column of an export: 'uniqueid', else the first fallback name present."""
    normalized = [normalize_header(n) for n in names]
    for wanted in ["uniqueid", *KEY_FALLBACKS]:
        if wanted in normalized:
            return names[normalized.index(wanted)]
    return None


def header_map(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per export column: table, stored header, normalised header, call-id flag."""
    rows = []
    for table, df in tables.items():
        names = [n for n in df.columns if n not in META_COLUMNS]
        key = key_column(names)
        rows += [(table, n, n == key) for n in names]
    base = spark.createDataFrame(rows, "source_table string, header string, key_column boolean")
    return base.select("source_table", "header", normalized_header(F.col("header")).alias("normalized"),
                       "key_column")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of an export to its normalised header."""
    return df.toDF(*[normalize_header(n) for n in df.columns])


def report_day(source_file: Column) -> Column:
    """The report day written 'YYYY-MM-DD' inside an export file name."""
    return F.try_to_date(F.regexp_extract(source_file, DAY_IN_NAME, 1), "yyyy-MM-dd")


def variant(source_file: Column) -> Column:
    """'alt' for files of the alternate campaign feed, else 'base'."""
    low = F.lower(source_file)
    is_alt = None
    for marker in ALT_MARKERS:
        hit = F.instr(low, marker) > 0
        is_alt = hit if is_alt is None else is_alt | hit
    return F.when(is_alt, "alt").otherwise("base")


def pick_campaign_files(campaigns: DataFrame) -> DataFrame:
    """Newest export file per report day and variant, with its row count.

    Rows are first summed per file (a map-side partial aggregate), so the pick works
    on one row per file, however large the exports.
    """
    files = (campaigns.groupBy("source_file")
             .agg(F.max("file_modified").alias("file_modified"), F.count("*").alias("row_count"))
             .withColumn("report_day", report_day(F.col("source_file")))
             .withColumn("variant", variant(F.col("source_file"))))
    best = top_per_key(files, ["report_day", "variant"],
                       [F.col("file_modified").desc_nulls_last(), F.col("source_file").desc_nulls_last()])
    return best.select("report_day", "variant", "source_file", "file_modified", "row_count")


def kept_campaign_rows(campaigns: DataFrame) -> DataFrame:
    """Campaign rows of the picked files, with headers normalised, ``call_source`` and ``report_day``.

    The picked list has at most two rows per day; the semi join lets adaptive
    execution broadcast it once its measured size is under the broadcast threshold.
    """
    picked = pick_campaign_files(campaigns).select("source_file", "variant", "report_day")
    kept = campaigns.join(picked, "source_file", "inner")
    meta = {"variant": "call_source", "report_day": "report_day"}
    data = [c for c in campaigns.columns if c not in META_COLUMNS]
    key = key_column(data)
    return kept.select(*[F.col(c).alias("uniqueid" if c == key else normalize_header(c)) for c in data],
                       *[F.col(k).alias(v) for k, v in meta.items()])


# ----------------------------------------------------------------------------- ingest

def _raw_select(joined: DataFrame, run_ts: Column) -> DataFrame:
    cols = {
        "direct_inward_dialing": C.whole_number(F.col("direct_inward_dialing")),
        "duration_seg": C.whole_number(F.col("duration_seg")),
        "fecha_carga": F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"),
    }
    return joined.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in RAW_COLUMNS])


def _detail_side(detail: DataFrame) -> DataFrame:
    d = detail
    if "source_file" in d.columns:
        d = d.withColumn("__day", report_day(F.col("source_file")))
    d = d.drop(*[c for c in META_COLUMNS if c in d.columns])
    key = key_column(d.columns)
    d = d.toDF(*["uniqueid" if c == key else c if c.startswith("__") else normalize_header(c) for c in d.columns])
    return d.withColumnsRenamed(DETAIL_NAMES)


def _campaign_side(campaigns: DataFrame) -> DataFrame:
    return kept_campaign_rows(campaigns).withColumnsRenamed(CAMPAIGN_NAMES).withColumnRenamed("uniqueid", "__uid")


def ingest(detail: DataFrame, campaigns: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Raw calls: every call-detail row paired with every kept campaign row of the same ``uniqueid``.

    Equal-text join (NULL never matches); repeated rows multiply. Shuffled on
    ``uniqueid``, which holds at most the legs of one call.
    """
    d = _detail_side(detail)
    c = _campaign_side(campaigns)
    joined = d.join(c, d["uniqueid"] == c["__uid"], "inner")
    return _raw_select(joined, F.to_timestamp(F.lit(run_ts)))


def ingest_by_day(detail: DataFrame, campaigns: DataFrame) -> DataFrame:
    """All daily ingest runs at once: each call-detail file of day D paired with the campaign files of D.

    ``fecha_carga`` is D 08:00:00, the run time of day D's load. Calls whose detail
    and campaign rows sit in files of different days are not paired.
    """
    return pair_by_day(_detail_side(detail), _campaign_side(campaigns))


def pair_by_day(d: DataFrame, c: DataFrame) -> DataFrame:
    """Raw calls from the detail rows (``__day``) and campaign rows (``report_day``, ``__uid``) of the same day."""
    joined = d.join(c, (d["uniqueid"] == c["__uid"]) & (d["__day"] == c["report_day"]), "inner")
    run_ts = F.to_timestamp(F.concat(F.col("__day").cast("string"), F.lit(" 08:00:00")))
    return _raw_select(joined, run_ts)


def has_campaign_files(campaigns: DataFrame) -> bool:
    return not campaigns.select("source_file").limit(1).isEmpty()


def store_raw_calls(raw: DataFrame, current_path: str, backup_root: str, run_day: str,
                    action: str = "TRUNCATE") -> int:
    """Write one run's raw calls: the current table and the run day's backup partition.

    ``action`` says how the current table is loaded: TRUNCATE and DROP replace it,
    INSERT_INTO appends. The backup keeps one partition per run day; rewriting a day
    replaces only that day. Returns the loaded table's total row count.
    """
    mode = {"TRUNCATE": "overwrite", "DROP": "overwrite", "INSERT_INTO": "append"}.get(action.upper())
    if mode is None:
        raise ValueError(f"unknown load action {action!r}; expected one of {LOAD_ACTIONS}")
    raw.write.mode(mode).parquet(current_path)
    raw.write.mode("overwrite").parquet(f"{backup_root.rstrip('/')}/run_day={run_day}")
    return raw.sparkSession.read.parquet(current_path).count()


def ingest_job(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    campaigns = load(spark, root, "call_campaigns")
    if not has_campaign_files(campaigns):
        raise ValueError("no campaign export file for the run: neither the base nor the alternate feed")
    return ingest(load(spark, root, "call_detail"), campaigns, run_ts)


# ----------------------------------------------------------------------------- typing and timeline

def _clock_text(c: Column) -> Column:
    parts = [F.regexp_extract(c, C._CLOCK, i).cast("int") for i in (1, 2, 3)]
    return F.format_string("%02d:%02d:%02d", *parts)


def bronze(raw: DataFrame, phone_overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Typed calls, one row per raw row: operator label, wait time, instants, abandoned-call start."""
    wait = C.wait_seconds(F.col("wait_duration"))
    end = C.instant(F.col("end_time"))
    agent = F.trim(F.col("no_agent"))
    abandoned = (F.col("call_status") == "Abandoned") & end.isNotNull() & wait.isNotNull()
    cols = {
        "numero_entrada_llamada": C.apply_overrides(F.col("phone_number_x"), dict(phone_overrides or {})),
        "identificador_operador": F.when(agent.isNull() | (agent == "") | (agent == "0"),
                                         F.lit(UNASSIGNED_OPERATOR)).otherwise(agent),
        "start_time": F.when(abandoned, F.timestamp_add("SECOND", -wait, end)).otherwise(
            C.instant(F.col("start_time"))),
        "end_time": end,
        "wait_duration": F.when(wait.isNotNull(), _clock_text(F.col("wait_duration"))),
        "wait_seconds": wait,
        "direct_inward_dialing": F.col("direct_inward_dialing").cast("string"),
        "unique_id": F.col("uniqueid"),
        "datetime": C.instant(F.col("date_time")),
        "duration_seconds": F.col("duration_seg").cast("long"),
        "id_number": F.col("cedula_ruc"),
        "fecha_carga": C.instant(F.col("fecha_carga")),
    }
    return raw.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in BRONZE_COLUMNS])


def timeline_rows(typed: DataFrame, load_text: Column | None = None) -> DataFrame:
    """Each typed call's wait, answer, hang-up and abandon times, before keeping one row per call."""
    wait = F.coalesce(F.col("wait_seconds"), F.lit(0).cast("long"))
    talk = C.talk_seconds(F.col("call_duration"))
    start = F.col("start_time")
    hangup = F.timestamp_add("SECOND", wait + talk, start)
    answered = F.timestamp_add("SECOND", wait, start)
    status = F.col("call_status")
    is_abandoned = status == "Abandoned"
    null_ts = F.lit(None).cast("timestamp")
    null_long = F.lit(None).cast("long")
    cols = {
        "hora_entrada_llamada": start,
        "hora_entrada_file_espera": null_long,
        "hora_llamada_atendida_operador": F.when(status.isNull() | is_abandoned, null_ts).otherwise(answered),
        "hora_llamada_desligada": hangup,
        "hora_llamada_abandonada": F.when(is_abandoned, hangup).otherwise(null_ts),
        "tiempo_de_llamada": F.when(status.isNull() | is_abandoned, null_long).otherwise(talk),
        "tiempo_de_espera": wait,
        "tiempo_en_mute": null_long,
        "direct_inward_dialing": C.whole_number(F.col("direct_inward_dialing")),
        "fecha_carga": load_text if load_text is not None else F.concat(
            F.date_format(F.col("fecha_carga"), "yyyy-MM-dd HH:mm:ss"), F.lit("+00")),
    }
    return typed.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in TIMELINE_COLUMNS])


def timeline_order() -> list[Column]:
    """Earliest start first (NULL first), then every other column ascending, NULL first."""
    rest = [c for c in TIMELINE_COLUMNS if c != "hora_entrada_llamada"]
    return [F.col("hora_entrada_llamada").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def timeline(typed: DataFrame, keys: Sequence[str] = ("unique_id",)) -> DataFrame:
    """One timeline row per call id: the earliest-starting row, remaining ties by the other columns."""
    return top_per_key(timeline_rows(typed), list(keys), timeline_order())


def bronze_job(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return bronze(ingest_job(spark, root, run_ts))


def timeline_job(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return timeline(bronze_job(spark, root, run_ts))


# ----------------------------------------------------------------------------- calls mart

def mart_upsert(mart: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert timeline rows into the calls mart by ``unique_id``.

    Only batch rows loaded after the mart's latest ``fecha_carga`` are taken (all of
    them when the mart is missing or empty). Within the batch the latest load of a
    call id wins; a present id is replaced, a new one added, the rest kept.
    """
    fresh = newer_than_target(batch, mart, "fecha_carga")
    latest = top_per_key(fresh, ["unique_id"], [F.col("fecha_carga").desc()] + timeline_order())
    return upsert(mart, latest, ["unique_id"])


def mart_replay(detail: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The calls mart after replaying every daily load in date order.

    Each day's run loads strictly later than the one before, so the replay equals
    one upsert of all daily timelines where a call id keeps its latest day's row.
    Computed in one pass: the daily runs become a grouping key, not a driver loop.
    """
    runs = timeline(bronze(ingest_by_day(detail, campaigns)), keys=("unique_id", "fecha_carga"))
    return mart_upsert(None, runs)


def mart_run(spark: SparkSession, detail: DataFrame, campaigns: DataFrame, run_day: str, store: str,
             action: str = "TRUNCATE") -> DataFrame:
    """One daily run against a stored mart under ``store``.

    Loads the detail and campaign files of ``run_day``, writes the raw calls and
    their backup, types and times them, upserts the stored mart and writes the new
    mart as the next version. Returns the new mart as read back from storage.
    """
    store = store.rstrip("/")
    day_detail = detail.where(report_day(F.col("source_file")) == F.lit(run_day).cast("date"))
    day_campaigns = campaigns.where(report_day(F.col("source_file")) == F.lit(run_day).cast("date"))
    if not has_campaign_files(day_campaigns):
        raise ValueError(f"no campaign export file for {run_day}: neither the base nor the alternate feed")
    run_ts = f"{run_day} 08:00:00"
    raw = ingest(day_detail, day_campaigns, run_ts)
    store_raw_calls(raw, f"{store}/raw_calls", f"{store}/raw_calls_backup", run_day, action)
    # The raw table may hold earlier runs' rows as well: only this run's rows compete.
    batch = timeline(bronze(spark.read.parquet(f"{store}/raw_calls").where(F.col("fecha_carga") == run_ts)))
    versions = _mart_versions(spark, store)
    current = spark.read.parquet(versions[-1]) if versions else None
    nxt = mart_upsert(current, batch)
    path = f"{store}/mart/v={len(versions):06d}"
    nxt.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _mart_versions(spark: SparkSession, store: str) -> list[str]:
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{store}/mart")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    done = [s.getPath().toString() for s in fs.listStatus(root)
            if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return sorted(done)


def mart_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return mart_replay(load(spark, root, "call_detail"), load(spark, root, "call_campaigns"))


# ----------------------------------------------------------------------------- slices and parsers

def report_day_slice(detail: DataFrame, run_date: str, days_back: int = 1) -> DataFrame:
    """Call-detail rows that started on the day ``days_back`` days before ``run_date`` (UTC)."""
    start = F.date_sub(F.lit(run_date).cast("date"), days_back).cast("timestamp")
    ts = C.instant(F.col("start_time"))
    return detail.where((ts >= start) & (ts < F.timestamp_add("DAY", F.lit(1), start)))


def report_day_job(spark: SparkSession, root: str, run_date: str = "2024-01-16", days_back: int = 1) -> DataFrame:
    return report_day_slice(load(spark, root, "call_detail"), run_date, days_back)


def duration_parse(detail: DataFrame) -> DataFrame:
    """Wait and talk durations in seconds: wait must be a real clock time, talk any H:MM:SS (else 0)."""
    return detail.select("uniqueid", "duration_wait", "duration",
                         C.wait_seconds(F.col("duration_wait")).alias("wait_seconds"),
                         C.talk_seconds(F.col("duration")).alias("talk_seconds"))


def duration_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_parse(load(spark, root, "call_detail"))


def time_parse(detail: DataFrame, zone: str = "UTC") -> DataFrame:
    """Start and end texts as instants; zoneless text is local time in ``zone``."""
    return detail.select("uniqueid", "start_time", "end_time",
                         C.instant(F.col("start_time"), zone).alias("start_ts"),
                         C.instant(F.col("end_time"), zone).alias("end_ts"))


def time_parse_job(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    return time_parse(load(spark, root, "call_detail"), zone)


def header_map_job(spark: SparkSession, root: str) -> DataFrame:
    return header_map(spark, {t: load(spark, root, t) for t in ["call_detail", "call_campaigns"]})


def campaign_file_pick_job(spark: SparkSession, root: str) -> DataFrame:
    return pick_campaign_files(load(spark, root, "call_campaigns"))


# ----------------------------------------------------------------------------- checks

def quality_checks(timeline_df: DataFrame, mart: DataFrame) -> DataFrame:
    """Calls assertions: ids present and unique in timeline and mart, load time present in the mart."""
    parts = [
        Q.not_null(timeline_df, "calls_timeline", ["unique_id"]),
        Q.unique(timeline_df, "calls_timeline", "unique_id"),
        Q.not_null(mart, "calls_mart_upsert", ["unique_id", "fecha_carga"]),
        Q.unique(mart, "calls_mart_upsert", "unique_id"),
    ]
    return Q.union_failures(parts, with_delivery=False)


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_checks(timeline_job(spark, root), mart_upsert_job(spark, root))


# ----------------------------------------------------------------------------- result SQL
# Plain SQL statements of what some jobs return, over the landing tables as views.
# Tests run them on an independent SQL engine (session time zone UTC) and compare the rows.

CAMPAIGN_FILE_PICK_SQL = """
WITH files AS (
  SELECT source_file, MAX(file_modified) AS file_modified, COUNT(*) AS row_count,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS report_day,
         CASE WHEN contains(lower(source_file), ' alt') OR contains(lower(source_file), '_alt')
                OR contains(lower(source_file), '-alt') OR contains(lower(source_file), 'alt.')
              THEN 'alt' ELSE 'base' END AS variant
  FROM call_campaigns GROUP BY source_file),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY report_day, variant
                               ORDER BY file_modified DESC NULLS LAST, source_file DESC) AS rn
  FROM files)
SELECT report_day, variant, source_file, file_modified, row_count FROM ranked WHERE rn = 1
"""

DURATION_PARSE_SQL = """
SELECT uniqueid, duration_wait, duration,
       CASE WHEN regexp_full_match(duration_wait, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
             AND CAST(split_part(duration_wait, ':', 1) AS BIGINT) < 24
             AND CAST(split_part(duration_wait, ':', 2) AS BIGINT) < 60
             AND CAST(split_part(duration_wait, ':', 3) AS BIGINT) < 60
            THEN CAST(split_part(duration_wait, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(duration_wait, ':', 2) AS BIGINT) * 60
               + CAST(split_part(duration_wait, ':', 3) AS BIGINT) END AS wait_seconds,
       CASE WHEN regexp_full_match(duration, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600
               + CAST(split_part(duration, ':', 2) AS BIGINT) * 60
               + CAST(split_part(duration, ':', 3) AS BIGINT)
            ELSE 0 END AS talk_seconds
FROM call_detail
"""


# ----------------------------------------------------------------------------- agent report

def agent_daily(timeline_df: DataFrame) -> DataFrame:
    """Per operator and call day: calls, answered and abandoned counts, wait and talk time, abandon rate.

    One aggregation with a map-side partial step; an operator taking most calls is
    reduced in every input partition before the shuffle.
    """
    status = F.col("call_status")
    abandoned = status == "Abandoned"
    answered = status == "ANSWERED"
    g = (timeline_df.where(F.col("hora_entrada_llamada").isNotNull())
         .groupBy(F.col("identificador_operador"), F.to_date("hora_entrada_llamada").alias("fecha"))
         .agg(F.count("*").alias("llamadas"),
              F.count_if(answered).alias("atendidas"),
              F.count_if(abandoned).alias("abandonadas"),
              F.avg("tiempo_de_espera").alias("espera_media_seg"),
              F.coalesce(F.sum("tiempo_de_llamada"), F.lit(0)).cast("long").alias("conversacion_total_seg")))
    return g.withColumn("tasa_abandono", (F.col("abandonadas") / F.col("llamadas")).cast("double"))


def agent_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return agent_daily(timeline_job(spark, root))


AGENT_DAILY_SQL = """
SELECT identificador_operador, CAST(hora_entrada_llamada AS DATE) AS fecha, COUNT(*) AS llamadas,
       COUNT(*) FILTER (WHERE call_status = 'ANSWERED') AS atendidas,
       COUNT(*) FILTER (WHERE call_status = 'Abandoned') AS abandonadas,
       AVG(tiempo_de_espera) AS espera_media_seg,
       CAST(COALESCE(SUM(tiempo_de_llamada), 0) AS BIGINT) AS conversacion_total_seg,
       COUNT(*) FILTER (WHERE call_status = 'Abandoned') * 1.0 / COUNT(*) AS tasa_abandono
FROM timeline
WHERE hora_entrada_llamada IS NOT NULL
GROUP BY identificador_operador, CAST(hora_entrada_llamada AS DATE)
"""

_INSTANT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:"
                "[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') THEN TRY_CAST(trim({c}) AS TIMESTAMPTZ) END")
TIME_PARSE_SQL = ("SELECT uniqueid, start_time, end_time, " + _INSTANT_SQL.format(c="start_time") + " AS start_ts, "
                  + _INSTANT_SQL.format(c="end_time") + " AS end_ts FROM call_detail")
REPORT_DAY_SQL = ("SELECT * FROM call_detail WHERE " + _INSTANT_SQL.format(c="start_time")
                  + " >= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND " + _INSTANT_SQL.format(c="start_time")
                  + " < TIMESTAMPTZ '2024-01-16 00:00:00+00'")

_CLOCK_OK_SQL = "regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}')"
_PART_SQL = "CAST(split_part({c}, ':', {i}) AS BIGINT)"
_SECONDS_SQL = ("(" + _PART_SQL.format(c="{c}", i=1) + " * 3600 + " + _PART_SQL.format(c="{c}", i=2) + " * 60 + "
                + _PART_SQL.format(c="{c}", i=3) + ")")
_WAIT_SQL = ("CASE WHEN " + _CLOCK_OK_SQL + " AND " + _PART_SQL.format(c="{c}", i=1) + " < 24 AND "
             + _PART_SQL.format(c="{c}", i=2) + " < 60 AND " + _PART_SQL.format(c="{c}", i=3) + " < 60 THEN "
             + _SECONDS_SQL + " END")
_WHOLE_SQL = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

INGEST_SQL = (
    "WITH picked AS (" + CAMPAIGN_FILE_PICK_SQL + "), kept AS (SELECT c.*, p.variant FROM call_campaigns c "
    "JOIN picked p ON c.source_file = p.source_file) SELECT d.uniqueid, d.no_agent, d.agent AS agent_name, "
    "d.start_time, d.end_time, d.duration AS call_duration, d.duration_wait AS wait_duration, d.queue AS call_queue, "
    "d.type AS call_type, d.phone AS phone_number_x, d.transfer AS call_transfer, d.status AS call_status, "
    + _WHOLE_SQL.format(c="d.did") + " AS direct_inward_dialing, k.phone AS phone_number_y, "
    "k.status_call AS call_status_detail, k.agente AS agent, k.date_time, " + _WHOLE_SQL.format(c="k.duration_seg")
    + " AS duration_seg, k.cedula_ruc, k.first_name, k.last_name, k.seleccione_la_cartera AS portfolio, "
    "k.tipo_de_atencion AS attention_type, k.estado AS state, k.motivo AS reason, k.variant AS call_source, "
    f"'{DEFAULT_RUN_TS}' AS fecha_carga FROM call_detail d JOIN kept k ON d.uniqueid = k.uniqueid"
)

_END_SQL = _INSTANT_SQL.format(c="end_time")
_WAIT_OF_RAW = _WAIT_SQL.format(c="wait_duration")
BRONZE_SQL = (
    "SELECT phone_number_x AS numero_entrada_llamada, CASE WHEN trim(no_agent) IS NULL OR trim(no_agent) IN ('', '0') "
    f"THEN '{UNASSIGNED_OPERATOR}' ELSE trim(no_agent) END AS identificador_operador, "
    f"CASE WHEN call_status = 'Abandoned' AND {_END_SQL} IS NOT NULL AND {_WAIT_OF_RAW} IS NOT NULL "
    f"THEN {_END_SQL} - to_seconds({_WAIT_OF_RAW}) ELSE " + _INSTANT_SQL.format(c="start_time") + " END AS start_time, "
    f"{_END_SQL} AS end_time, CASE WHEN {_WAIT_OF_RAW} IS NOT NULL THEN printf('%02d:%02d:%02d', "
    + ", ".join(_PART_SQL.format(c="wait_duration", i=i) for i in (1, 2, 3)) + ") END AS wait_duration, "
    f"{_WAIT_OF_RAW} AS wait_seconds, call_duration, call_status, CAST(direct_inward_dialing AS VARCHAR) "
    "AS direct_inward_dialing, uniqueid AS unique_id, portfolio, attention_type, state, reason, call_source, call_queue, "
    "call_type, call_transfer, phone_number_y, call_status_detail, " + _INSTANT_SQL.format(c="date_time")
    + " AS datetime, duration_seg AS duration_seconds, cedula_ruc AS id_number, first_name, last_name, "
    + _INSTANT_SQL.format(c="fecha_carga") + " AS fecha_carga FROM (" + INGEST_SQL + ")"
)

_TALK_SQL = "CASE WHEN " + _CLOCK_OK_SQL.format(c="call_duration") + " THEN " + _SECONDS_SQL.format(c="call_duration") + " ELSE 0 END"
TIMELINE_SQL = (
    "WITH b AS (" + BRONZE_SQL + "), t AS (SELECT numero_entrada_llamada, start_time AS hora_entrada_llamada, "
    "CAST(NULL AS BIGINT) AS hora_entrada_file_espera, CASE WHEN call_status IS NULL OR call_status = 'Abandoned' "
    "THEN NULL ELSE start_time + to_seconds(COALESCE(wait_seconds, 0)) END AS hora_llamada_atendida_operador, "
    f"start_time + to_seconds(COALESCE(wait_seconds, 0) + {_TALK_SQL}) AS hora_llamada_desligada, "
    f"CASE WHEN call_status = 'Abandoned' THEN start_time + to_seconds(COALESCE(wait_seconds, 0) + {_TALK_SQL}) END "
    "AS hora_llamada_abandonada, CASE WHEN call_status IS NULL OR call_status = 'Abandoned' THEN NULL "
    f"ELSE {_TALK_SQL} END AS tiempo_de_llamada, COALESCE(wait_seconds, 0) AS tiempo_de_espera, "
    "CAST(NULL AS BIGINT) AS tiempo_en_mute, identificador_operador, call_status, "
    + _WHOLE_SQL.format(c="direct_inward_dialing") + " AS direct_inward_dialing, unique_id, portfolio, attention_type, "
    "state, reason, call_source, strftime(fecha_carga, '%Y-%m-%d %H:%M:%S') || '+00' AS fecha_carga FROM b), "
    "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY unique_id ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["hora_entrada_llamada"] + [c for c in TIMELINE_COLUMNS
                                                                          if c != "hora_entrada_llamada"])
    + ") AS rn FROM t) SELECT " + ", ".join(TIMELINE_COLUMNS) + " FROM r WHERE rn = 1"
)
