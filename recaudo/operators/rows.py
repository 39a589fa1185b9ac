"""Row selection operators: top row per key and deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_first(cols: Sequence[str]) -> list[Column]:
    """Sort order that puts the row greatest in ``cols`` (taken in order, NULL lowest) first."""
    return [F.col(c).desc_nulls_last() for c in cols]


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial top-1 before the shuffle
    (``WindowGroupLimit``), so a hot key is reduced map-side and never reaches one
    task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
