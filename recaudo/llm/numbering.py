"""Gapless row numbers within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, groups: list[str], key: list[str], out: str, blocks: int = 256) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each group of ``groups``, without gaps.

    Each group is dealt by a hash of ``key`` into ``blocks`` blocks. Rows are numbered within
    their block, and a block starts where the group's earlier blocks end. So a group that holds
    most of the table is still numbered by many tasks. ``key`` must tell rows apart for the
    numbers to be the same on every run. NULL is a group value like any other.
    """
    def own(names):
        return [F.coalesce(F.xxhash64(F.col(n).isNull(), F.col(n)), F.lit(0)) for n in names]

    dealt = rows.withColumn("_group", F.xxhash64(*own(groups))).withColumn(
        "_block", F.pmod(F.xxhash64(*own(key)), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy("_group", "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_block").orderBy(*[F.col(n) for n in key])
    return (dealt.withColumn("_row", F.row_number().over(within)).join(starts, ["_group", "_block"])
            .withColumn(out, (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_group", "_block", "_row", "_start"))
