"""A Merkle tree over the rows of a table: one digest vouches for all rows, a short proof for each.

Digests are SHA-256. An inner node is the digest of its children's digests, written as hexadecimal text and
joined. Each value of a grouping column has a tree of its own, and their roots are the leaves of a last
tree. So a change in one group leaves the roots of all others as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.llm.storage import stored

FAN_OUT = 8


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and its text; NULL is ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def joined_digest(digests: Column) -> Column:
    """Digest of an array of binary digests as one hexadecimal text."""
    return F.sha2(F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), ""), 256)


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the lowest level to the root."""
    return joined_digest(F.flatten(F.transform(proof, lambda step: step["siblings"])))


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; another row's digest gives another root."""
    def up(own: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["slot"])
        after = F.slice(step["siblings"], step["slot"] + 1, F.lit(FAN_OUT))
        return F.unhex(joined_digest(F.concat(before, F.array(own), after)))

    return F.lower(F.hex(F.aggregate(proof, F.unhex(digest), up)))


def in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``node`` (0, 1, 2, ... in ascending order within ``group``) and ``width`` (rows of the group).

    Spark sorts the whole table by ranges and stores it. A row's number is its place in its range
    plus the rows of its group in earlier ranges, so no group has to fit into one task.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_at", F.monotonically_increasing_id()), "ordered")
    span = F.shiftright("_at", 33).alias("_range")
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, span).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        group, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("width"))
    return placed.withColumn("_range", span).join(ranges, [group, "_range"]).withColumn(
        "node", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """tree, node, width, digest and ``run``: the digests of the node and its siblings, in order.

    A node's siblings are found by their numbers, which follow from its own: its run starts at the last
    multiple of the fan-out, and its slot is shifted round that run.
    """
    slot = F.col("node") % FAN_OUT
    shifted = F.transform(F.sequence(F.lit(0), F.lit(FAN_OUT - 1)), lambda by: F.col("node") - slot + (slot + by) % FAN_OUT)
    asked = nodes.select("tree", "node", "width", F.explode(shifted).alias("sibling")).where("sibling < width")
    met = asked.join(nodes.select("tree", F.col("node").alias("sibling"), "digest"), ["tree", "sibling"])
    return met.groupBy("tree", "node").agg(
        F.first("width").alias("width"), F.sort_array(F.collect_list(F.struct("sibling", "digest")))["digest"].alias("run"))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of every tree, leaves first. ``leaves`` has tree, node, width and digest (binary).

    The first node of each run stands for its parent on the next level. A tree ends at the level where it
    has one node.
    """
    found, widest = [], leaves.agg(F.max("width")).first()[0] or 0
    nodes = leaves.select("tree", "node", "width", "digest")
    while widest:
        found.append(stored(with_siblings(nodes), "tree-level"))
        nodes = found[-1].where((F.col("node") % FAN_OUT == 0) & (F.col("width") > 1)).select(
            "tree", F.floor(F.col("node") / FAN_OUT).alias("node"), F.ceil(F.col("width") / FAN_OUT).alias("width"),
            F.unhex(joined_digest(F.col("run"))).alias("digest"))
        widest = -(-widest // FAN_OUT) if widest > 1 else 0
    return found


def roots(found: list[DataFrame]) -> DataFrame:
    """tree and digest of the root of every tree."""
    tops = [level.where("width = 1").select("tree", F.col("run")[0].alias("digest")) for level in found]
    return _union(tops)


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.union(other)
    return first


def proofs(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """tree, node, proof and all further columns of ``tops`` for every leaf.

    ``tops`` has one row a tree, with the proof of its root. Going down, each node puts its own siblings in
    front of its parent's proof, so a level is joined with one an eighth of its size.
    """
    extra = [c for c in tops.columns if c not in ("tree", "proof")]
    slot = (F.col("node") % FAN_OUT).cast("int")
    siblings = F.concat(F.slice("run", F.lit(1), slot), F.slice("run", slot + 2, F.lit(FAN_OUT)))
    above = None
    for level in reversed(found):
        ended = level.where("width = 1").join(tops, "tree").select("tree", "node", "proof", *extra)
        if above is not None:
            parents = above.withColumnRenamed("node", "parent")
            step = F.array(F.struct(slot.alias("slot"), siblings.alias("siblings")))
            going = level.where("width > 1").withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(
                parents, ["tree", "parent"]).select("tree", "node", F.concat(step, "proof").alias("proof"), *extra)
            ended = ended.union(going)
        above = ended
    return above


def prove(rows: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """The manifest of a table: each row (struct ``row``) with ``subroot``, ``root`` and ``proof``.

    ``digest`` names the column with the rows' digests (hexadecimal), ``group`` the one whose values get trees of their
    own; the trees follow each other in the order of these values, NULL first. Within a tree, rows ascend by
    ``order``, NULLs first, and rows that are equal there by digest, so every run gives the same tree. Repeated rows are
    leaves like any other. ``proof`` is an array of steps from the leaf to the root, each with the node's slot
    and its siblings' digests; it is empty if the table has one row. An empty table gives an empty manifest.
    """
    keyed = rows.select(F.struct(F.col(group).alias("value")).alias("tree"), F.unhex(digest).alias("digest"),
                        F.struct("*").alias("row"))
    leaves = in_order(keyed, "tree", [*(f"row.{name}" for name in order), "digest"])
    trees = levels(leaves)
    if not trees:
        return leaves.select("row", F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("root"),
                             F.lit(None).cast("array<struct<slot:int,siblings:array<binary>>>").alias("proof"))
    subroots = roots(trees).select(F.lit(0).alias("tree"), F.col("tree").alias("subtree"), "digest")
    ends = in_order(subroots, "tree", ["subtree"])
    last = levels(ends)
    top = roots(last).select("tree", F.array().cast("array<struct<slot:int,siblings:array<binary>>>").alias("proof"),
                             F.lower(F.hex("digest")).alias("root"))
    tops = ends.join(proofs(last, top), ["tree", "node"]).select(
        F.col("subtree").alias("tree"), "proof", F.lower(F.hex("digest")).alias("subroot"), "root")
    return leaves.select("tree", "node", "row").join(proofs(trees, stored(tops, "subroots")), ["tree", "node"]).select(
        "row", "subroot", "root", "proof")
