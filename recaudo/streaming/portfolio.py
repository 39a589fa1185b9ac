"""Coop daily deliveries folded into the type-2 history as they land.

The history is stored in two parts. Closed versions never change again, so each
micro-batch appends the versions it closes under ``closed/batch=N``. Open versions
(one per obligation) are rewritten per batch as ``open/v=N``. A batch reads the open
versions of the batch before it, so replaying a batch after a restart rewrites the
same two folders with the same rows: the fold is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recaudo.operators.history import scd2_backfill
from recaudo.plans import coop
from recaudo.streaming import latest_version, run_available, version_path

KEY, TS = "UNIQUE_ID", "TIME_STAMP"
HISTORY_COLUMNS = [*coop.BASE_COLUMNS, "valid_from", "valid_to"]


def fold_delivery_rows(open_versions: DataFrame | None, rows: DataFrame) -> DataFrame:
    """New history versions after applying delivery rows (one per key and delivery) in date order.

    Only rows strictly later than a key's open version change it; older or replayed
    deliveries are ignored. Returns the touched and untouched open versions plus the
    versions this batch closed.
    """
    if open_versions is None:
        return scd2_backfill(rows, KEY, TS).select(*HISTORY_COLUMNS)
    mark = open_versions.select(KEY, F.col("valid_from").alias("__open_from"))
    newer = (rows.join(mark, KEY, "left")
             .where(F.col("__open_from").isNull() | (F.col(TS) > F.col("__open_from"))).drop("__open_from"))
    chain = open_versions.select(*coop.BASE_COLUMNS).unionByName(newer.select(*coop.BASE_COLUMNS))
    return scd2_backfill(chain, KEY, TS).select(*HISTORY_COLUMNS)


def _fold(master: DataFrame, store: str):
    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = coop.snapshot_rows(coop.base(master, batch))
        prev = latest_version(spark, f"{store}/open", before=batch_id)
        open_versions = spark.read.parquet(prev) if prev else None
        versions = fold_delivery_rows(open_versions, rows).checkpoint(eager=True)
        versions.where(F.col("valid_to").isNotNull()).write.mode("overwrite").parquet(
            f"{store}/closed/batch={batch_id:08d}")
        versions.where(F.col("valid_to").isNull()).write.mode("overwrite").parquet(
            version_path(f"{store}/open", batch_id))
    return fold


def run_history_stream(spark: SparkSession, landing: str, schema: StructType, master: DataFrame,
                       store: str, checkpoint: str) -> None:
    """Fold every newly landed coop delivery into the history stored under ``store``."""
    feed = spark.readStream.schema(schema).parquet(landing)
    run_available(feed.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(_fold(master, store.rstrip("/"))))


def history_table(spark: SparkSession, store: str) -> DataFrame:
    """The whole history: every closed version plus the newest open versions."""
    store = store.rstrip("/")
    current = latest_version(spark, f"{store}/open")
    if current is None:
        raise FileNotFoundError(f"no history stored under {store}")
    open_versions = spark.read.parquet(current).select(*HISTORY_COLUMNS)
    # A batch stores its closed versions first: those of an unfinished batch don't count yet.
    last = int(current.rsplit("=", 1)[1])
    closed = spark.read.parquet(f"{store}/closed").where(F.col("batch") <= last)
    return closed.select(*HISTORY_COLUMNS).unionByName(open_versions)
