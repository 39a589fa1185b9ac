"""All pairs of similar embeddings: cover trees compared node by node.

Unit vectors have a cosine of at least c exactly if they lie within sqrt(2 - 2c) of each other, so
similar vectors are close points. A cover tree groups points in nested levels whose radii halve. Two
nodes farther apart than their radii and that distance allow hold no close pair, and everything
below them is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.components import components
from recaudo.llm.simhash import spanning_links
from recaudo.llm.storage import stored

#: Vectors that a task holds of each side, unless there are more than MOST_PARTS times as many.
PART_ROWS, MOST_PARTS = 8192, 1024
RADII = [1.0, 0.5, 0.25, 0.125]
#: Cosines near 1 are off by up to some 1e-6 in single precision, and distances by the root of that.
ROUNDING = 2e-3
BLOCK = 1024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Levels of centres from coarse to fine; the points themselves are the last level.

    Every centre is one of the points and stays one on all finer levels. ``nodes[i]`` are the points that
    are centres of level i, ``reach[i]`` how far from each the farthest point below it lies, and
    ``children[i]`` its centres on the next level, as (order, first, count).
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float32)
        self.nodes, owners = [], []
        centres = np.zeros(0, np.int64)
        for radius in RADII:
            centres, owner = self._net(centres, radius)
            self.nodes.append(centres)
            owners.append(owner)
        self.nodes.append(np.arange(len(points)))
        owners.append(np.arange(len(points)))
        self.reach, self.children = [np.zeros(len(points), np.float32)], []
        above = np.arange(len(points))  # of each point, the centre above it, from the finest level up
        for level in range(len(RADII) - 1, -1, -1):
            nodes, below = self.nodes[level], self.nodes[level + 1]
            parent = owners[level]
            self.children.insert(0, self._children(parent[below], len(nodes)))
            place = np.zeros(len(points), np.int64)
            place[below] = parent[below]
            above = place[above]
            apart = np.linalg.norm(points - points[nodes[above]], axis=1)
            reach = np.zeros(len(nodes), np.float32)
            np.maximum.at(reach, above, apart)
            self.reach.insert(0, reach)
            above = nodes[above]

    def _net(self, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """More centres, until every point has one within ``radius``; and the place of each point's centre."""
        owner = np.full(len(self.points), -1)
        owner[centres] = np.arange(len(centres))
        centres = list(centres)
        for start in range(0, len(self.points), BLOCK):
            open_points = start + np.flatnonzero(owner[start:start + BLOCK] < 0)
            for first in range(0, len(centres), 4 * BLOCK):
                if len(open_points):
                    apart = distances(self.points[open_points], self.points[centres[first:first + 4 * BLOCK]])
                    near = apart.argmin(axis=1)
                    covered = apart[np.arange(len(near)), near] <= radius
                    owner[open_points[covered]] = first + near[covered]
                    open_points = open_points[~covered]
            close = distances(self.points[open_points], self.points[open_points]) <= radius
            for i, point in enumerate(open_points):
                if owner[point] < 0:
                    own = open_points[close[i]]
                    owner[own[owner[own] < 0]] = len(centres)
                    owner[point] = len(centres)
                    centres.append(point)
        return np.array(centres, np.int64), owner

    @staticmethod
    def _children(parents: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.bincount(parents, minlength=nodes)
        return np.argsort(parents, kind="stable"), np.cumsum(counts) - counts, counts


def close_pairs(a: CoverTree, b: CoverTree, within: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points of the two trees that may lie ``within`` of each other, in portions.

    None that do is missing. If both are the same tree, each pair comes once, and no point with itself.
    """
    yield from _meet(a, b, 0, np.arange(len(a.nodes[0])), np.arange(len(b.nodes[0])), within, a is b)


def _meet(a: CoverTree, b: CoverTree, level: int, x: np.ndarray, y: np.ndarray, within: float, same: bool):
    """Compare every centre in ``x`` with every one in ``y``; if they are the ``same``, each two once."""
    for i in range(0, len(x), BLOCK):
        for j in range(i if same else 0, len(y), BLOCK):
            own, other = x[i:i + BLOCK], y[j:j + BLOCK]
            apart = distances(a.points[a.nodes[level][own]], b.points[b.nodes[level][other]])
            p, q = np.nonzero(apart <= a.reach[level][own][:, None] + b.reach[level][other] + within + ROUNDING)
            if same:
                p, q = p[i + p <= j + q], q[i + p <= j + q]
            yield from _below(a, b, level, own[p], other[q], within)


def _below(a: CoverTree, b: CoverTree, level: int, x: np.ndarray, y: np.ndarray, within: float):
    """Go on with the centres under each pair (x, y): large blocks one by one, small ones together."""
    if level == len(RADII):
        apart = x != y if a is b else slice(None)
        yield x[apart], y[apart]
        return
    (order_a, first_a, count_a), (order_b, first_b, count_b) = a.children[level], b.children[level]
    sizes = count_a[x] * count_b[y]
    large = sizes > BLOCK
    for u, v in zip(x[large], y[large], strict=True):
        yield from _meet(a, b, level + 1, order_a[first_a[u]:first_a[u] + count_a[u]],
                         order_b[first_b[v]:first_b[v] + count_b[v]], within, a is b and u == v)
    x, y, sizes = x[~large], y[~large], sizes[~large]
    for start in range(0, len(x), BLOCK):
        u, v, n = x[start:start + BLOCK], y[start:start + BLOCK], sizes[start:start + BLOCK]
        pair = np.repeat(np.arange(len(u)), n)
        i, j = np.divmod(np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n), count_b[v[pair]])
        once = (u[pair] != v[pair]) | (i <= j) if a is b else slice(None)
        p, q = order_a[first_a[u[pair]] + i][once], order_b[first_b[v[pair]] + j][once]
        cosine = np.einsum("ij,ij->i", a.points[a.nodes[level + 1][p]], b.points[b.nodes[level + 1][q]])
        near = np.sqrt(np.maximum(2 - 2 * cosine, 0)) <= a.reach[level + 1][p] + b.reach[level + 1][q] + within + ROUNDING
        yield from _below(a, b, level + 1, p[near], q[near], within)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """vec_id, n_links (other vectors with a cosine of at least ``least``, in double precision) and
    component_id (the smallest vec_id reachable over links, itself included) of every vector.

    Null, empty and zero vectors, and those with null or non-finite components, link with nothing, nor
    do vectors of different lengths. Equal vectors are one point with a weight, so copies cost nothing.
    Points are dealt to parts, and every two parts meet in a task of their own, each under a tree.
    ``least`` must be positive and rows need an id; the table is read several times.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        values, lambda v: v != 0)
    keyed = vectors.select(F.col("vec_id").cast("long"), "embedding", F.when(usable, values).alias("point"))
    points = stored(keyed.where("point IS NOT NULL").groupBy("point").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "points")
    parts = max(1, min(MOST_PARTS, -(-points.count() // PART_ROWS)))
    own, other = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = points.select("*", own.alias("own"), other.alias("other")).withColumns(
        {"first": F.least("own", "other"), "second": F.greatest("own", "other")})
    within = float(np.sqrt(2 - 2 * least))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, alike in rows.groupby(rows["point"].map(len)):
            found.append(_links(alike.reset_index(drop=True), within, least))
        return pd.concat(found)

    links = stored(dealt.groupBy("first", "second").applyInPandas(linked, "id long, links long, label long"), "similar")
    labels = components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    classes = points.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(labels, "id", "left").select(
        F.col("point").alias("point"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return keyed.join(classes, "point", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def _links(rows: pd.DataFrame, within: float, least: float) -> pd.DataFrame:
    """For each point of two parts (or one) with a link: linked vectors, and the smallest id it is connected with."""
    rows = rows.sort_values("id", ignore_index=True)
    exact, weight, ids = unit_vectors(rows["point"]), rows["copies"].to_numpy(), rows["id"].to_numpy()
    sides = [np.flatnonzero(rows["own"] == part) for part in sorted({rows["first"][0], rows["second"][0]})]
    trees = [CoverTree(exact[side]) for side in sides]
    links = np.zeros(len(rows), np.int64)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for p, q in close_pairs(trees[0], trees[-1], within):
            p, q = sides[0][p], sides[-1][q]
            close = np.einsum("ij,ij->i", exact[p], exact[q]) >= least
            p, q = p[close], q[close]
            np.add.at(links, p, weight[q])
            np.add.at(links, q, weight[p])
            yield p, q

    labels = spanning_links(len(rows), pairs())
    found = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[found], "links": links[found], "label": ids[labels[found]]})
