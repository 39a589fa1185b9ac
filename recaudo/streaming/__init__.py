"""Structured Streaming versions of the daily loads.

Every stream reads a landing folder where deliveries arrive as Parquet files,
keeps its progress in a checkpoint folder and writes a stored table, so it can be
stopped and restarted at any point without losing or repeating a delivery.
``run_available`` drives a stream over everything that has landed, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

__all__ = ["read_or_none", "run_available"]


def run_available(writer) -> None:
    """Start a configured ``DataStreamWriter`` on all available input and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_or_none(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None
