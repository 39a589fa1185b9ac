"""The daily calls run from landed export files: raw calls, their CSV copies and the calls mart.

Each day's run takes the newest call detail and the newest campaign exports of that day. All days that the stored
mart has not seen are loaded in one pass: the day is a column of the rows, and every line is read by the header of
its own file.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.rows import top_per_key
from recaudo.plans import calls
from recaudo.session import stored, use_utc, work_dir
from recaudo.sources.landing import fetch_rows, file_name
from recaudo.sources.tables import load
from recaudo.sources.versions import Versioned, exists

CALL_ID = ["uniqueid", *calls.KEY_FALLBACKS]
DETAIL_HEADERS = {
    "uniqueid": CALL_ID, "no_agent": ["no_agent", "no__agent"],
    **{name: [name] for name in ("agent", "start_time", "end_time", "duration", "duration_wait", "queue", "type", "phone",
                                 "transfer", "status", "did")},
}
CAMPAIGN_HEADERS = {
    "uniqueid": CALL_ID, "tipo_de_atencion": ["tipo_de_atencion", "tipo_de_atención"],
    "date_time": ["date_time", "date___time"], "duration_seg": ["duration_seg", "duration_seg_"],
    **{name: [name] for name in ("phone", "status_call", "agente", "cedula_ruc", "first_name", "last_name",
                                 "seleccione_la_cartera", "estado", "motivo")},
}
#: Values are written as they are, white space included.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def export_kind(path: Column) -> Column:
    """'detail', 'base' or 'alt' (campaign forms) by the file's name; NULL for other files."""
    name = F.lower(file_name(path))
    return F.when(F.contains(name, F.lit("reporte_llamadas")), "detail").when(
        F.contains(name, F.lit("campana")), calls.variant(name))


def newest_exports(files: DataFrame) -> DataFrame:
    """path, modified_at, day, kind and titles of the newest fetch of each kind and day: at most three rows a day."""
    fetches = files.select("path", "modified_at").distinct().select(
        "path", "modified_at", calls.report_day(file_name(F.col("path"))).alias("day"), export_kind(F.col("path")).alias("kind"))
    newest = top_per_key(fetches.where("day IS NOT NULL AND kind IS NOT NULL"), ["day", "kind"],
                         [F.col("modified_at").desc(), F.col("path").desc()])
    return newest.withColumn("titles", F.when(F.col("kind") == "detail", 0).otherwise(1))


def merged_calls(files: DataFrame, exports: DataFrame) -> DataFrame:
    """Raw calls of every day in ``exports``: detail and campaign rows with equal call ids.

    Lines with more fields than their header are dropped. A day gives nothing if it lacks the detail or any campaign
    file, or if one of its files has no call id.
    """
    def rows(chosen: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
        return fetch_rows(files, F.broadcast(chosen), columns)  # three files a day at most

    detail = rows(exports.where("kind = 'detail'"), DETAIL_HEADERS)
    campaigns = rows(exports.where("kind <> 'detail'"), CAMPAIGN_HEADERS)
    no_id = ~F.arrays_overlap("headers", F.array(*map(F.lit, CALL_ID)))
    failed = detail.where(no_id).select("day").union(campaigns.where(no_id).select("day")).distinct()
    d = (detail.where("NOT surplus").join(failed, "day", "left_anti")
         .select(F.col("day").alias("__day"), *DETAIL_HEADERS).withColumnsRenamed(calls.DETAIL_NAMES))
    c = (campaigns.where("NOT surplus")
         .select(F.col("day").alias("report_day"), F.col("kind").alias("call_source"), *CAMPAIGN_HEADERS)
         .withColumnsRenamed(calls.CAMPAIGN_NAMES).withColumnRenamed("uniqueid", "__uid"))
    return calls.pair_by_day(d, c)


def latest_day(mart: DataFrame | None) -> date | None:
    """The last day that was loaded into the mart."""
    return mart.agg(F.max(F.to_date(F.substring("fecha_carga", 1, 10)))).first()[0] if mart is not None else None


def load_days(raw: DataFrame, store: str) -> tuple[DataFrame, int]:
    """Load the raw calls of all days later than the stored mart's latest; returns the mart and the raw table's row count.

    Below ``store``: ``backup`` and ``csv`` (UTF-8 with a header) have one folder a day, ``raw_calls`` the latest
    day's rows, ``mart`` the mart's versions. Days that are loaded again replace only their own folders, so a run
    that was broken off can be repeated; a run without new days changes nothing.
    """
    spark, store = raw.sparkSession, store.rstrip("/")
    versions = Versioned(spark, f"{store}/mart")
    mart = versions.current()
    last = latest_day(mart)
    new = F.lit(True) if last is None else F.col("run_day") > F.lit(last)
    raw = raw.withColumn("run_day", F.to_date("fecha_carga"))
    (raw.where(new).repartitionByRange("run_day", "uniqueid").sortWithinPartitions("run_day", "uniqueid").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(f"{store}/backup"))
    loaded = spark.read.schema(raw.schema).parquet(f"{store}/backup").where(new)
    if mart is not None and loaded.isEmpty():
        return mart, stored_rows(spark, f"{store}/raw_calls")
    (loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_FORMAT)
     .partitionBy("run_day").csv(f"{store}/csv"))
    latest = loaded.agg(F.max("run_day").alias("run_day"))
    loaded.join(F.broadcast(latest), "run_day", "left_semi").drop("run_day").write.mode("overwrite").parquet(
        f"{store}/raw_calls")
    batch = calls.timeline(calls.bronze(loaded), keys=("unique_id", "fecha_carga"))
    return versions.write(calls.mart_upsert(mart, batch)), stored_rows(spark, f"{store}/raw_calls")


def load_landed_calls(files: DataFrame, store: str) -> tuple[DataFrame, int]:
    """``load_days`` of the landed files; files of days that the mart has are not read."""
    use_utc(files.sparkSession)
    last = latest_day(Versioned(files.sparkSession, f"{store.rstrip('/')}/mart").current())
    exports = newest_exports(files)
    return load_days(merged_calls(files, stored(exports if last is None else exports.where(F.col("day") > F.lit(last)))), store)


def stored_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if exists(spark, path) else 0


def daily_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """The calls mart after loading every day of the export files that landed below ``root``."""
    mart, n_rows = load_landed_calls(load(spark, root, "landing_files"), work_dir(spark, "calls_daily_cycle"))
    print(f"raw calls: {n_rows} rows")
    return mart
