"""Loaders for the landing tables.

Every landing table is one Parquet dataset under a root folder. Loading is lazy:
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recaudo.session import use_utc

LANDING_TABLES = [
    "call_detail", "call_campaigns", "bank_collection_feed", "bank_agreement_feed", "bank_intents",
    "bank_messages", "coop_daily_feed", "coop_master", "coop_intents", "intent_catalog", "message_tracking",
]


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` below ``root``; sets the session to UTC first."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, root: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path)
