"""Near-duplicate texts by SimHash fingerprints, found through a Gray-ordered hierarchy of bit patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.components import components
from recaudo.llm.storage import stored

BITS = 64
SEED = 42
FAN_OUT = 8
LEVELS = 3
GROUP_ROWS = 4096
PAIRS_AT_ONCE = 1 << 18


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words of the text in lower case; of all its words if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(len(words) - size + 1, 1)
    return np.array([digest(joined[a:b], SEED) for a, b in
                     zip(starts[:runs].tolist(), ends[min(size, len(words)) - 1:].tolist(), strict=True)], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every whole text.

    Words are runs without ASCII white space, with A-Z in lower case. A text without words, null
    included, has the fingerprint zero.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(shingle_hashes(text.as_py() or "", shingle)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the order in which neighbours differ in one bit."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Fingerprints in Gray order under a hierarchy of the bits they share.

    ``groups`` deals the fingerprints; pairs are sought within a group only. A node of the upper
    levels stands for up to eight neighbours below it and knows the bits that all of them share.
    Two nodes that differ in more than ``distance`` shared bits cannot hold a close pair, so the
    whole block of pairs below them is passed over.
    """

    def __init__(self, groups: np.ndarray, values: np.ndarray, distance: int):
        self.order, self.distance = np.lexsort((gray_rank(values), groups)), distance
        groups, values = groups[self.order], values[self.order]
        self.levels = [(groups, values, np.full(len(values), ~np.uint64(0)), None, None)]
        ones, zeros = values, values
        for _ in range(LEVELS):
            first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
            place = np.arange(len(groups)) - np.repeat(first, np.diff(first, append=len(groups)))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            groups = groups[starts]
            self.levels.append((groups, ones, ~(ones ^ zeros), starts, np.diff(starts, append=len(place))))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every pair at most ``distance`` bits apart, in portions, as positions in the given arrays."""
        groups = self.levels[-1][0]
        nodes, apart = np.arange(len(groups)), 0
        while len(nodes):
            yield from self._below(LEVELS, nodes, nodes + apart)
            apart += 1
            nodes = nodes[nodes + apart < len(groups)]
            nodes = nodes[groups[nodes] == groups[nodes + apart]]

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, bits, shared, starts, counts = self.levels[level]
        close = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= self.distance
        a, b = a[close], b[close]
        if level == 0:
            a, b = a[a < b], b[a < b]
            yield self.order[a], self.order[b]
            return
        for start in range(0, len(a), PAIRS_AT_ONCE // FAN_OUT ** 2):
            x, y = a[start:start + PAIRS_AT_ONCE // FAN_OUT ** 2], b[start:start + PAIRS_AT_ONCE // FAN_OUT ** 2]
            i, j = np.divmod(np.arange(FAN_OUT ** 2), FAN_OUT)
            left, right = starts[x][:, None] + i, starts[y][:, None] + j
            there = (i < counts[x][:, None]) & (j < counts[y][:, None]) & (left <= right)
            yield from self._below(level - 1, left[there], right[there])


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For 0 to n - 1, the smallest number that the pairs connect each with."""
    labels = np.arange(n)
    for a, b in pairs:
        while (apart := labels[a] != labels[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
            while (labels[labels] != labels).any():
                labels = labels[labels]
    return labels


def close_links(points: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints differ in at most ``distance`` bits.

    ``points`` has id and fingerprint, each fingerprint once; it is read several times. The bits are
    cut into ``distance + 1`` stretches. A close pair agrees in one of them at least, so the
    stretches' values are the topmost nodes and are dealt out by Spark. A node with very many
    fingerprints is cut into parts, and every two parts meet in a task of their own. Within a
    task one index answers for all nodes it holds, and links already implied by others are left
    out, so a dense group gives one link for each member and not one for each pair.
    """
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    signed = [((1 << b) - (1 << a)) - (1 << BITS if b == BITS else 0) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    nodes = points.select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("stretch", "bits"))
    large = nodes.groupBy("stretch", "bits").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS).select(
        "stretch", "bits", F.ceil(F.col("n") / (GROUP_ROWS // 2)).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), parts - 1), lambda i: (parts == 1) | (i != own)))
    dealt = nodes.join(large, ["stretch", "bits"], "left").withColumn("other", other).select(
        "id", "fingerprint", F.xxhash64("stretch", "bits", F.least(own, "other"), F.greatest(own, "other")).alias("node"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(rows["id"].unique())
        at = np.searchsorted(ids, rows["id"].to_numpy())
        index = GrayIndex(rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), distance)
        labels = spanning_links(len(ids), ((at[a], at[b]) for a, b in index.pairs()))
        moved = np.flatnonzero(labels != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[moved], "b": ids[labels[moved]]})

    tasks = max(64, points.count() * len(signed) // 50_000)
    return dealt.groupBy(F.pmod("node", F.lit(tasks))).applyInPandas(linked, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id reachable over close fingerprints.

    Documents with equal fingerprints are one point in the search, so any number of copies costs
    no more than one. An empty table gives an empty one. Documents without an id are left out.
    """
    found = stored(fingerprints(documents.where("doc_id IS NOT NULL"), shingle), "fingerprints")
    points = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "points")
    labels = components(close_links(points, distance))
    classes = points.join(labels, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates: the one with the smallest doc_id.

    Rows with an equal doc_id are one document: one of them stays, unless each is a near duplicate of an earlier
    document. Rows without a doc_id all stay. Only the ids of the rows to drop are joined, which are fewer than
    those to keep.
    """
    found = stored(near_duplicates(documents, shingle, distance), "classes")
    dropped = found.groupBy("doc_id").agg(F.every(F.expr("doc_id <> component_id")).alias("copy")).where("copy")
    kept = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*documents.columns).dropDuplicates(["doc_id"]))
