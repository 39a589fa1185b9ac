"""Call-detail deliveries through typing and timeline into the calls mart, as they land.

Each micro-batch is joined to the kept campaign rows (a static table), typed and
timed, and merged into the mart: a call id already present keeps the row with the
earlier start.

The mart is stored partitioned by filing day: the call day of an id's first stored
row. An id keeps that day for good, so a later row for it (even one that starts on
another day) replaces the stored row inside the same partition and no partition is
ever left holding a row that lost. A batch rewrites only the day partitions it
touches, found with a join against the two-column key index (``unique_id``,
``filed_day``) of the mart. So a daily delivery costs its own size plus a
column-pruned key scan, not a rewrite of the whole history. The merge keeps the
best row per call id under a fixed total order, so replaying a batch after a
restart (even one that stopped half way through replacing partitions) gives the
same mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recaudo.operators.rows import top_per_key
from recaudo.plans import calls
from recaudo.sources.versions import exists
from recaudo.streaming import run_available

FILED = "filed_day"


def _table(mart_root: str) -> str:
    return f"{mart_root}/table"


def _merge(campaigns: DataFrame, mart_root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_text = F.concat(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
        typed = calls.bronze(calls.ingest(batch, campaigns))
        rows = calls.timeline_rows(typed, load_text=load_text).withColumn(
            FILED, F.to_date(F.col("hora_entrada_llamada")))
        rows = top_per_key(rows, ["unique_id"], calls.timeline_order())
        table = _table(mart_root)
        mart = spark.read.parquet(table) if exists(spark, table) else None
        if mart is not None:
            stored = mart.select(F.col("unique_id").alias("__id"), F.col(FILED).alias("__filed"),
                                 F.lit(True).alias("__hit"))
            # an id already stored keeps its filing day (the mart holds one row per id)
            rows = (rows.join(stored, rows["unique_id"].eqNullSafe(stored["__id"]), "left")
                    .withColumn(FILED, F.when(F.col("__hit"), F.col("__filed")).otherwise(F.col(FILED)))
                    .drop("__id", "__filed", "__hit"))
        rows = rows.checkpoint(eager=True)
        if rows.isEmpty():
            return  # nothing matched: an empty partitioned table could not be read back
        if mart is not None:
            # one value per calendar day: bounded by the days covered, not by the rows
            days = [r[0] for r in rows.select(FILED).distinct().collect()]
            known = [d for d in days if d is not None]
            touched = F.col(FILED).isin(known) if known else F.lit(False)
            if None in days:
                touched = touched | F.col(FILED).isNull()
            rows = top_per_key(mart.where(touched).unionByName(rows), ["unique_id"],
                               calls.timeline_order()).checkpoint(eager=True)
        # rebalance: AQE splits a hot day over several writers and packs small days together
        (rows.hint("rebalance", FILED).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(FILED).parquet(table))
    return merge


def run_calls_stream(spark: SparkSession, landing: str, schema: StructType, campaigns: DataFrame,
                     mart_root: str, checkpoint: str) -> None:
    """Take every newly landed call-detail delivery once into the mart under ``mart_root``."""
    detail = spark.readStream.schema(schema).parquet(landing)
    run_available(detail.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(_merge(campaigns, mart_root.rstrip("/"))))


def mart_table(spark: SparkSession, mart_root: str) -> DataFrame:
    table = _table(mart_root.rstrip("/"))
    if not exists(spark, table):
        raise FileNotFoundError(f"no calls mart stored under {mart_root}")
    return spark.read.parquet(table).select(*calls.TIMELINE_COLUMNS)

