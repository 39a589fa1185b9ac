"""Data-quality assertions that return offending rows; an empty result is a pass.

Each check is one aggregation over the table, grouped by an optional delivery
column, so a check costs one scan and one small shuffle whatever the table size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE_COLUMNS = ["model", "column_name", "check", "delivery_date", "value", "row_count"]


def _delivery(group: str | None) -> Column:
    return (F.col(group) if group else F.lit(None)).cast("date").alias("delivery_date")


def not_null(df: DataFrame, model: str, cols: Sequence[str], group: str | None = None) -> DataFrame:
    """One failure row per (column, delivery) holding NULLs, with their count."""
    keys = [group] if group else []
    counts = df.groupBy(*keys).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(
        *([F.col(group)] if group else []),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("x"))
    return stacked.where("x.n > 0").select(
        F.lit(model).alias("model"), F.col("x.column_name").alias("column_name"), F.lit("not_null").alias("check"),
        _delivery(group), F.lit(None).cast("string").alias("value"), F.col("x.n").cast("long").alias("row_count"))


def unique(df: DataFrame, model: str, col: str, group: str | None = None) -> DataFrame:
    """One failure row per repeated non-NULL value (per delivery), with its count."""
    keys = ([group] if group else []) + [col]
    reps = df.where(F.col(col).isNotNull()).groupBy(*keys).count().where("count > 1")
    return reps.select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("unique").alias("check"),
        _delivery(group), F.col(col).cast("string").alias("value"), F.col("count").cast("long").alias("row_count"))


def accepted_values(df: DataFrame, model: str, col: str, values: Iterable, group: str | None = None) -> DataFrame:
    """One failure row per value outside ``values`` (NULL passes)."""
    keys = ([group] if group else []) + [col]
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(*keys).count()
    return bad.select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit("accepted_values").alias("check"),
        _delivery(group), F.col(col).cast("string").alias("value"), F.col("count").cast("long").alias("row_count"))


def union_failures(parts: Sequence[DataFrame], with_delivery: bool = True) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if with_delivery else out.drop("delivery_date")
