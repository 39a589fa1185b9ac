"""Load every day's landed export files into one raw table per feed, and log what each load did.

The log shows operators which days have no file, how many lines were rejected and how large each raw table is. All
days of a feed are loaded in one pass; the log still has one row for each of them, as if loaded day by day.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.operators.rows import top_per_key
from recaudo.plans import calls, master_file
from recaudo.plans.landed_calls import CAMPAIGN_HEADERS, DETAIL_HEADERS
from recaudo.session import stored, work_dir
from recaudo.sources.actions import ACTIONS, load_table
from recaudo.sources.landing import fetch_rows, file_list, file_name, read_folder
from recaudo.sources.tables import load

#: For each feed the columns of its raw table, with the headers that they may have in a file.
FEEDS = {"detalle": DETAIL_HEADERS, "campana_base": CAMPAIGN_HEADERS, "campana_alt": CAMPAIGN_HEADERS,
         "maestro": {name: [name] for name in master_file.COLUMNS}}
CALL_FEEDS = ["detalle", "campana_base", "campana_alt"]
DEFAULT_ACTIONS = {**dict.fromkeys(CALL_FEEDS, "INSERT_INTO"), "maestro": "DROP"}


def feed_of(path: Column) -> Column:
    """The feed that a file belongs to by its name, or NULL."""
    name = F.lower(file_name(path))
    return (F.when(F.contains(name, F.lit("reporte_llamadas")), "detalle").when(F.contains(name, F.lit("maestro")), "maestro")
            .when(F.contains(name, F.lit("campana")), F.concat(F.lit("campana_"), calls.variant(name))))


def day_in_name(path: Column) -> Column:
    """The date in a file's name, written 2024-01-31 or 20240131."""
    digits = F.replace(F.regexp_extract(file_name(path), r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})", 1), F.lit("-"), F.lit(""))
    return F.try_to_date(digits, "yyyyMMdd")


def daily_fetches(fetches: DataFrame) -> DataFrame:
    """The latest fetch of each feed and day, with the number of fetches; ``fetches`` has ``path`` and ``modified_at``."""
    named = fetches.select("path", "modified_at").distinct().select(
        "*", feed_of(F.col("path")).alias("feed"), day_in_name(F.col("path")).alias("dia")).where("feed IS NOT NULL AND dia IS NOT NULL")
    counted = named.withColumn("descargas", F.count("*").over(Window.partitionBy("feed", "dia")))
    latest = top_per_key(counted, ["feed", "dia"], [F.col("modified_at").desc(), F.col("path").desc()])
    return latest.withColumn("titles", F.when(F.col("feed").startswith("campana"), 1).otherwise(0))


def load_feeds(files: DataFrame, store: str, tables: str, actions: Mapping[str, str] | None = None,
               fetches: DataFrame | None = None) -> DataFrame:
    """Load the landed ``files`` into the catalog tables ``<tables>_<feed>`` and return one log row per feed and day.

    ``actions`` overrides the load action of some feeds. With an action that replaces rows, a feed's last day is what
    stays. Lines with more fields than their header are kept below ``store``/rejected instead of being loaded.
    ``fetches`` may list the files (``path``, ``modified_at``) when that is cheaper than reading it off their lines.
    """
    spark, store, actions = files.sparkSession, store.rstrip("/"), {**DEFAULT_ACTIONS, **(actions or {})}
    wrong = {action for action in actions.values() if action not in ACTIONS}
    if wrong:
        raise ValueError(f"unknown load action {', '.join(sorted(wrong))}; expected one of {ACTIONS}")
    chosen = stored(daily_fetches(files if fetches is None else fetches))
    columns = {name: also for headers in FEEDS.values() for name, also in headers.items()}
    rows = fetch_rows(files, F.broadcast(chosen), columns)  # four files a day at most
    (rows.withColumn("part", F.col("feed")).repartitionByRange("part", "dia", "line_no").sortWithinPartitions("part", "dia")
     .write.partitionBy("part").parquet(f"{store}/lines"))
    rows = spark.read.parquet(f"{store}/lines")
    rows.where("surplus").select("feed", "dia", "path", "modified_at", "line_no", "line").write.parquet(f"{store}/rejected")
    counts = rows.groupBy("feed", "dia").agg(
        F.count_if(~F.col("surplus")).alias("filas_cargadas"), F.count_if("surplus").alias("filas_rechazadas"))
    before = []
    last_days = {row["feed"]: row["dia"] for row in chosen.groupBy("feed").agg(F.max("dia").alias("dia")).collect()}
    for feed, headers in FEEDS.items():
        table, action = f"{tables}_{feed}", actions[feed]
        before.append((feed, action, spark.table(table).count() if spark.catalog.tableExists(table) else 0))
        if feed in last_days:
            good = rows.where((F.col("part") == feed) & ~F.col("surplus"))
            if action != "INSERT_INTO":
                good = good.where(F.col("dia") == F.lit(last_days[feed]))
            load_table(good.select("dia", *headers), table, action, f"{store}/tables/{feed}")
    return _log(chosen, counts, spark.createDataFrame(before, "feed string, feed_action string, held long"))


def _log(chosen: DataFrame, loaded: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per load, and per day on which a call feed has no file; the windows see one row per feed and day."""
    days = chosen.where(F.col("feed").isin(CALL_FEEDS)).agg(F.min("dia").alias("low"), F.max("dia").alias("high"))
    every_day = days.where("low IS NOT NULL").select(
        F.explode(F.array(*map(F.lit, CALL_FEEDS))).alias("feed"), F.sequence("low", "high").alias("days")).select(
        "feed", F.explode("days").alias("dia"))
    rows = (chosen.join(every_day, ["feed", "dia"], "full").join(loaded, ["feed", "dia"], "left")
            .join(F.broadcast(feeds), "feed"))
    so_far = Window.partitionBy("feed").orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    n_loaded = F.coalesce("filas_cargadas", F.lit(0))
    has_file = F.col("path").isNotNull()
    total = F.when(F.col("feed_action") == "INSERT_INTO", F.col("held") + F.sum(n_loaded).over(so_far)).otherwise(
        F.coalesce(F.last(F.when(has_file, n_loaded), ignorenulls=True).over(so_far), F.col("held")))
    return rows.select(
        "feed", "dia", "path", "modified_at", F.coalesce("descargas", F.lit(0)).cast("long").alias("descargas"),
        F.when(has_file, F.col("feed_action")).alias("accion"), n_loaded.cast("long").alias("filas_cargadas"),
        F.coalesce("filas_rechazadas", F.lit(0)).cast("long").alias("filas_rechazadas"), total.cast("long").alias("total_tabla"))


def load_folder(spark: SparkSession, folder: str, store: str, tables: str, actions: Mapping[str, str] | None = None) -> DataFrame:
    """``load_feeds`` of the files below ``folder``, at any depth; only the chosen files are read."""
    return load_feeds(read_folder(spark, folder), store, tables, actions, file_list(spark, folder))


def load_log_job(spark: SparkSession, root: str) -> DataFrame:
    """The log of loading all files that landed below ``root`` into new raw tables."""
    return load_feeds(load(spark, root, "landing_files"), work_dir(spark, "landing_load"), f"landing_{uuid.uuid4().hex}")
