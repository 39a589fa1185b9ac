"""Incremental and history operators: high-water filters, upserts, ledgers and SCD2.

Plain Parquet has no MERGE, so each operator returns the next state of a table and
the caller writes it to a new folder (never over the folder it reads).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newer_than_target(batch: DataFrame, target: DataFrame | None, col: str, inclusive: bool = False) -> DataFrame:
    """Rows of ``batch`` past the target's latest ``col``; all rows when the target is empty.

    The target's maximum is a one-row aggregate joined back, so nothing is collected
    to the driver. Rows with NULL ``col`` never pass.
    """
    if target is None:
        return batch.where(F.col(col).isNotNull())
    mark = target.agg(F.max(col).alias("__mark"))
    cond = (F.col(col) >= F.col("__mark")) if inclusive else (F.col(col) > F.col("__mark"))
    return (batch.crossJoin(F.broadcast(mark))
            .where(F.col(col).isNotNull() & (F.col("__mark").isNull() | cond))
            .drop("__mark"))


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], add_new_columns: bool = False) -> DataFrame:
    """Replace target rows whose key is in the batch, add new keys, keep the rest.

    With ``add_new_columns`` columns new in the batch are added to the table (NULL on
    old rows); otherwise the result keeps the target's columns.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
    if add_new_columns:
        return kept.unionByName(batch, allowMissingColumns=True)
    return kept.unionByName(batch.select(*target.columns))


def scd2_backfill(snapshots: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Type-2 history built in one pass from every delivered snapshot row.

    ``snapshots`` holds at most one row per (key, delivery). Each row with a later
    ``updated_at`` than the key's previous row opens a version; the version closes
    when the next one opens. Rows with equal ``updated_at`` to the previous kept row
    change nothing, as the incremental rule ignores them.
    """
    rows = snapshots.where(F.col(updated_at).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(updated_at))
    first = rows.withColumn("__prev", F.lag(updated_at).over(w)).where(
        F.col("__prev").isNull() | (F.col(updated_at) > F.col("__prev"))).drop("__prev")
    return (first.withColumn("valid_from", F.col(updated_at))
            .withColumn("valid_to", F.lead(updated_at).over(w)))


def scd2_apply(history: DataFrame | None, batch: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Apply one delivery (one row per key) to a type-2 history.

    A new key opens a version at ``updated_at``. A strictly later ``updated_at``
    closes the open version at that time and opens a new one, even when nothing else
    changed. An equal or older one is ignored. Keys absent from the batch stay open.
    """
    batch = batch.where(F.col(updated_at).isNotNull())
    if history is None:
        return batch.withColumn("valid_from", F.col(updated_at)).withColumn(
            "valid_to", F.lit(None).cast(batch.schema[updated_at].dataType))
    open_ = history.where(F.col("valid_to").isNull())
    closed = history.where(F.col("valid_to").isNotNull())
    newer = (batch.alias("b").join(open_.select(key, F.col("valid_from").alias("__open_from")), key, "left")
             .where(F.col("__open_from").isNull() | (F.col(updated_at) > F.col("__open_from")))
             .drop("__open_from"))
    closing = newer.select(key, F.col(updated_at).alias("__close_at"))
    reopened = (open_.join(closing, key, "left")
                .withColumn("valid_to", F.col("__close_at")).drop("__close_at"))
    opened = newer.withColumn("valid_from", F.col(updated_at)).withColumn(
        "valid_to", F.lit(None).cast(history.schema["valid_to"].dataType))
    return closed.unionByName(reopened).unionByName(opened.select(*history.columns))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: dict[str, str]) -> DataFrame:
    """Add the previous row's value of each column, per key; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({out: F.lag(src).over(w) for out, src in cols.items()})


def scd2_extend(history: DataFrame | None, snapshots: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Apply any number of deliveries, all later than the history's versions, in one pass.

    The open versions and the new rows of their keys form a history of their own; closed versions stay as they are.
    """
    if history is None:
        return scd2_backfill(snapshots, key, updated_at)
    open_ = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    return history.where("valid_to IS NOT NULL").unionByName(
        scd2_backfill(open_.unionByName(snapshots.select(*open_.columns)), key, updated_at))
