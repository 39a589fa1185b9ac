"""Session settings every job relies on and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All instants are computed and rendered in UTC, whatever the cluster default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's stored tables, below the cluster's checkpoint folder.

    The checkpoint folder is shared storage that every executor can reach, so stored
    state survives the loss of an executor. A new sub-folder is taken per call so runs
    never overwrite each other.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")
    return f"{root.rstrip('/')}/recaudo/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, when the session names one.

    A job that feeds one intermediate table into several branches (history and
    current table both read the cleaned base) reads the stored copy instead of
    recomputing the joins and cleaning per branch, and the cut lineage means a lost
    executor costs only the tasks after the stored table. Without a checkpoint
    folder the DataFrame is returned unchanged.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
