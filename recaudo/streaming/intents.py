"""Coop chatbot events as streams: a deduplicated clean event table and daily volumes.

Events land in arrival order; some arrive days or months late and some twice. Each
micro-batch of the clean stream drops redeliveries within the batch and events that
are already stored, however late they come, and writes the rest to a folder of its
own, laid out by event day. Only the stored event days that the batch touches are
read for that. A batch that is replayed after a restart ignores and rewrites its own
folder, so nothing is lost or repeated.

The volume stream reads the clean table as a stream and recounts the days that got
new events from the clean table, replacing just those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recaudo.sources.versions import exists
from recaudo.streaming import run_available

UNKNOWN_INTENT = "UNKNOWN"
CLEAN_COLUMNS = ["id", "id_cliente", "id_intent", "intent", "created_at", "updated_at"]
CLEAN_SCHEMA = ("id string, id_cliente string, id_intent string, intent string, created_at timestamp, "
                "updated_at timestamp, batch long, event_day date")


def with_catalog_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trim client ids and add the catalog intent name (NULL when the id is unknown).

    The catalog is a fixed list of a few dozen intents with unique ids, so it is
    broadcast and the join never multiplies events.
    """
    cat = F.broadcast(catalog.select(F.col("id").cast("string").alias("__cat_id"), F.col("intent")))
    joined = events.join(cat, events["id_intent"] == cat["__cat_id"], "left")
    return joined.select("id", F.trim(F.col("id_cliente")).alias("id_cliente"), "id_intent", "intent",
                         "created_at", "updated_at")


def _on_days_of(rows: DataFrame) -> Column:
    """A filter on the event days found in ``rows``: one value per calendar day, whatever the rows."""
    days = [r[0] for r in rows.select("event_day").distinct().collect()]
    known = F.col("event_day").isin([d for d in days if d is not None])
    return known | F.col("event_day").isNull() if None in days else known


def _stored_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(target)


def _append_new(catalog: DataFrame, target: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Redeliveries are identical: an event keeps its id and its day.
        events = batch.dropDuplicates(["id"]).withColumn("event_day", F.to_date("created_at"))
        if exists(spark, target):
            earlier = _stored_events(spark, target).where((F.col("batch") != batch_id) & _on_days_of(events))
            events = events.join(earlier.select("id"), "id", "left_anti")
        clean = with_catalog_names(events, catalog).withColumn("event_day", F.to_date("created_at"))
        (clean.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day")
         .parquet(f"{target}/batch={batch_id}"))
    return append


def run_clean_stream(spark: SparkSession, landing: str, schema: StructType, catalog: DataFrame,
                     target: str, checkpoint: str) -> None:
    """Append every newly landed event once to the clean event table at ``target``."""
    events = spark.readStream.schema(schema).parquet(landing)
    run_available(events.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(_append_new(catalog, target.rstrip("/"))))


def clean_table(spark: SparkSession, target: str) -> DataFrame:
    return _stored_events(spark, target).select(*CLEAN_COLUMNS)


def daily_volume(events: DataFrame) -> DataFrame:
    """Events and distinct clients per day and intent; events without a time are left out."""
    return (events.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("fecha"),
                     F.coalesce("intent", F.lit(UNKNOWN_INTENT)).alias("intent"))
            .agg(F.count("*").alias("eventos"), F.countDistinct("id_cliente").alias("clientes")))


def _recount_days(clean_path: str, volumes_path: str):
    def recount(batch: DataFrame, batch_id: int) -> None:
        touched = _stored_events(batch.sparkSession, clean_path).where(_on_days_of(batch))
        (daily_volume(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fecha").parquet(volumes_path))
    return recount


def run_volume_stream(spark: SparkSession, clean_path: str, volumes_path: str, checkpoint: str) -> None:
    """Bring the stored daily volumes up to date with the newly appended clean events.

    A clean file that a replayed batch has replaced is skipped: its successor is read instead.
    """
    clean = spark.readStream.schema(CLEAN_SCHEMA).option("ignoreMissingFiles", True).parquet(clean_path)
    run_available(clean.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(_recount_days(clean_path, volumes_path)))


def volume_table(spark: SparkSession, volumes_path: str) -> DataFrame:
    stored = spark.read.schema("intent string, eventos long, clientes long, fecha date").parquet(volumes_path)
    return stored.select("fecha", "intent", "eventos", "clientes")
