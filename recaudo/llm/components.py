"""Connected components of a graph of links, computed by Spark jobs over the table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.llm.storage import stored


def _directed(high: str, low: str) -> list[Column]:
    """Links from a larger id to a smaller one, each once."""
    return [F.greatest(high, low).alias("high"), F.least(high, low).alias("low")]


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id in ``links`` (columns a and b, long).

    Large-star and small-star steps take turns until nothing changes: each id hands its smallest
    neighbour to its larger ones, then to its smaller ones. Paths halve with every turn, and in
    the end every id is linked to the smallest of its component alone. The smallest neighbour is
    an aggregate, so an id with very many links needs no task of its own. Ids without a link to
    another id are left out.
    """
    edges = stored(links.where("a <> b").select(*_directed("a", "b")).distinct(), "links")
    seen = None
    while (now := edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()) != seen:
        seen = now
        both = edges.select("high", "low").union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("near")).select(
            "id", F.least("id", "near").alias("near"))
        large = edges.join(least, edges["low"] == least["id"]).select("high", F.col("near").alias("low")).union(
            least.where("near < id").select("id", "near")).distinct()
        below = large.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("near"))
        small = large.join(below, large["high"] == below["id"]).where("low <> near").select(
            *_directed("low", "near")).union(below.select("id", "near"))
        edges = stored(small.distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
