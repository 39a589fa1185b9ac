"""Shards of near equal size whose documents resemble each other: a K-d tree over document metadata.

Each document is a point, with one coordinate for each metadata column. The tree cuts a cell at
the median of its bytes along the dimension in which the cell is widest, and goes on until a cell
holds no more than the target. A shard is a leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from recaudo.llm.numbering import number_rows
from recaudo.llm.storage import stored

#: Values of each digit of a point's place: its coordinate, a hash of its text, a hash of its id.
DIGIT = 1 << 12
#: A text whose copies hold less than this share of a cell is not cut in two.
WHOLE_TEXT = 0.002


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def coordinate(rows: DataFrame, name: str) -> Column:
    """0 to DIGIT - 1: numbers by magnitude, other values by their checksum; NULL and NaN are 0."""
    value = F.col(name)
    if isinstance(rows.schema[name].dataType, NumericType):
        place = F.least(F.lit(DIGIT - 1), F.floor(F.log2(1 + F.abs(F.nanvl(value.cast("double"), F.lit(0.0)))) * 64))
    else:
        place = F.pmod(F.crc32(value.cast("string")), F.lit(DIGIT))
    return F.coalesce(place, F.lit(0)).cast("int")


def kd_shards(rows: DataFrame, size: str, dimensions: list[str], text: str, key: str, shards: int) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, to ``rows``, with sizes as equal as the rows allow.

    ``size`` holds positive weights. ``text`` and ``key`` order rows with equal coordinates, so that
    copies of a text stay together unless they outweigh ``WHOLE_TEXT`` of their cell, and then are cut
    by ``key``. Each level of the tree reads the rows a few times for small sums and never moves them.
    The driver keeps the tree, one entry a shard. An empty table gives an empty one.
    """
    points = rows.select("*", F.array(*[coordinate(rows, name) for name in dimensions]).alias("_at"), F.array(
        F.pmod(F.xxhash64(text), F.lit(DIGIT)).cast("int"), F.pmod(F.xxhash64(key), F.lit(DIGIT)).cast("int")).alias(
        "_tie"), F.lit(0).alias("shard"))
    cells, whole = {0: shards}, None  # first shard of each cell, and how many it is to give
    while open_cells := {cell: n for cell, n in cells.items() if n > 1}:
        spans = points.where(F.col("shard").isin(list(open_cells))).groupBy("shard").agg(
            F.sum(size).alias("size"),
            F.array(*[F.max(F.get("_at", i)) - F.min(F.get("_at", i)) for i in range(len(dimensions))]).alias("spans")
        ).collect()
        if not spans:
            break
        whole = whole or [max(span, 1) for span in spans[0]["spans"]]
        widest = {row["shard"]: max(range(len(whole)), key=lambda i, row=row: row["spans"][i] / whole[i]) for row in spans}
        totals = {row["shard"]: row["size"] for row in spans}
        cuts = _medians(points, size, widest, {
            cell: total * (open_cells[cell] // 2) / open_cells[cell] for cell, total in totals.items()}, totals)
        session = rows.sparkSession
        table = session.createDataFrame(
            [(cell, widest[cell], cut, open_cells[cell] // 2) for cell, cut in cuts.items()],
            "shard int, _dimension int, _cut array<int>, _left int")
        digits = F.concat(F.array(F.get("_at", "_dimension")), "_tie")
        points = points.join(F.broadcast(table), "shard", "left").withColumn(
            "shard", F.col("shard") + F.when(digits >= F.col("_cut"), F.col("_left")).otherwise(0)).select(*points.columns)
        for cell, n in open_cells.items():
            cells |= {cell: n // 2, cell + n // 2: n - n // 2}
    return points.drop("_at", "_tie")


def _medians(points: DataFrame, size: str, widest: dict[int, int], goals: dict[int, float],
             totals: dict[int, int]) -> dict[int, list[int]]:
    """For each cell, the digits of the place up to which its rows hold ``goals`` of its size.

    The digits are found one after the other. Each needs the sizes by that digit alone, of the rows
    that agree in the digits before it: at most DIGIT sums a cell.
    """
    session = points.sparkSession
    found, left = {cell: [] for cell in goals}, dict(goals)
    for depth in range(3):
        going = {cell: digits for cell, digits in found.items() if len(digits) == depth}
        if not going:
            break
        prefixes = session.createDataFrame([(cell, widest[cell], digits) for cell, digits in going.items()],
                                           "shard int, _dimension int, _prefix array<int>")
        digits = F.concat(F.array(F.get("_at", "_dimension")), "_tie")
        sums = (points.join(F.broadcast(prefixes), "shard").where(F.slice(digits, 1, depth) == F.col("_prefix"))
                .groupBy("shard", F.get(digits, F.lit(depth)).alias("digit")).agg(F.sum(size).alias("size")))
        upto = Window.partitionBy("shard").orderBy("digit")
        goal = F.create_map(*[F.lit(x) for cell in going for x in (cell, float(left[cell]))])[F.col("shard")]
        crossing = (sums.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") >= goal)
                    .groupBy("shard").agg(F.min(F.struct("digit", "size", "upto")).alias("at")).select("shard", "at.*"))
        for row in crossing.collect():
            cell, before = row["shard"], row["upto"] - row["size"]
            left[cell] -= before
            if depth and row["size"] < WHOLE_TEXT * totals[cell] or depth == 2:
                found[cell] = [*found[cell], row["digit"] + (left[cell] > row["size"] / 2)] + [0] * (2 - depth)
            else:
                found[cell] = [*found[cell], row["digit"]]
    return found


def shard_documents(documents: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, 2, ... within the shard) of every document.

    ``dimensions`` may name any columns of ``documents`` and ``size``. Texts are read once; the tree is
    grown over a stored table of sizes and metadata.
    """
    text = F.coalesce("text", F.lit(""))
    own = documents.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
                           *[name for name in dimensions if name not in ("doc_id", "size")])
    placed = kd_shards(stored(own, "sizes"), "size", dimensions, "text_crc32", "doc_id", shards)
    return number_rows(placed.select("doc_id", "size", "text_crc32", "shard"), ["shard"], ["doc_id", "text_crc32"], "slot")
