"""Ranked lexical search for many queries at once, which share the work on the terms they have in common.

Terms that occur in the same queries are summed once for each document, and sums that several queries
need are built from each other, so a query adds up a few partial scores in place of all its terms. All
scores are whole numbers: the order of adding never changes a result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.llm.storage import stored

#: Queries are answered in blocks of about so many different (query, term) pairs; a task holds one block's plan.
TERMS_AT_ONCE = 50_000
#: Partial scores, of one document each, that a task holds at a time.
SCORES_AT_ONCE = 1 << 23
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class SharedSums(NamedTuple):
    """How the queries' scores are added up.

    ``leaves`` are groups of (term, times) that occur in the same queries. Sums are numbered on from there:
    each of ``sums`` adds two earlier numbers. ``queries`` lists the numbers that make up each query.
    """

    leaves: list[list[tuple[bytes, int]]]
    sums: list[tuple[int, int]]
    queries: dict[int, list[int]]


def share(queries: dict[int, Counter]) -> SharedSums:
    """Find what the queries have in common.

    The numbers of each query are kept in one order, those of most queries first, so shared ones become
    neighbours. Two neighbours found in several queries are replaced by their sum, as long as there are any.
    """
    users = defaultdict(list)
    for query, counted in queries.items():
        for entry in counted.items():
            users[entry].append(query)
    groups = defaultdict(list)
    for entry, own in users.items():
        groups[tuple(own)].append(entry)
    ranked = sorted(groups.items(), key=lambda item: (-len(item[0]), item[0]))
    parts = {query: [] for query in queries}
    for number, (own, _) in enumerate(ranked):
        for query in own:
            parts[query].append(number)
    sums = []
    while True:
        pairs = Counter(pair for own in parts.values() for pair in pairwise(own))
        shared = {pair: len(ranked) + len(sums) + i for i, pair in enumerate(p for p, n in pairs.items() if n > 1)}
        if not shared:
            return SharedSums([entries for _, entries in ranked], sums, parts)
        sums += shared
        for query, own in parts.items():
            parts[query] = joined = []
            at = 0
            while at < len(own):
                both = shared.get(tuple(own[at:at + 2]))
                joined.append(own[at] if both is None else both)
                at += 1 if both is None else 2


def counted_terms(documents: DataFrame, wanted: set[bytes]) -> DataFrame:
    """doc_id, n_terms, and the numbers (in sorted order of ``wanted``) and counts of the wanted terms of every text."""
    numbers = {term: i for i, term in enumerate(sorted(wanted))}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                held = Counter(filter(None.__ne__, map(numbers.get, own)))
                sizes.append(len(own))
                found.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def weights(postings: DataFrame, n_documents: int, size: int) -> np.ndarray:
    """The weight of each of ``size`` terms, higher the fewer documents hold it."""
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    found = np.zeros(size, np.int64)
    for row in held:
        found[row["term"]] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * row["n"] + 1)))
    return found


def _scores(numbers: dict[bytes, int], plan: SharedSums, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(query, score in each document), given each term's part of the score in each document."""
    held = np.zeros((len(plan.leaves) + len(plan.sums), values.shape[1]), np.int64)
    for at, entries in enumerate(plan.leaves):
        for term, times in entries:
            held[at] += times * values[numbers[term]]
    for at, (a, b) in enumerate(plan.sums, len(plan.leaves)):
        np.add(held[a], held[b], out=held[at])
    for query, own in plan.queries.items():
        yield query, held[own].sum(axis=0)


def best(postings: DataFrame, queries: dict[int, Counter], most: int) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for each query of one block."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries.values())))}
    total = postings.where("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    weight, plan = weights(postings, total["n"], len(numbers)), share(queries)
    rows = max(1, SCORES_AT_ONCE // (len(numbers) + len(plan.leaves) + len(plan.sums)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                ids, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                found, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
                row = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
                longer = 75 + 25 * total["n"] * sizes // total["terms"]
                values = np.zeros((len(numbers), len(ids)), np.int64)
                values[found, row] = weight[found] * (1_000_000_000 * counts // (1000 * counts + 12 * longer[row]))
                chosen = []
                for query, score in _scores(numbers, plan, values):
                    hit = np.flatnonzero(score)
                    if len(hit) > most:  # keep ties with the last place; the final ranking settles them
                        hit = hit[score[hit] >= np.partition(score[hit], -most)[-most]]
                        hit = hit[np.lexsort((ids[hit], -score[hit]))][:most]
                    chosen.append((np.full(len(hit), query), ids[hit], score[hit]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*chosen)],
                                                 ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (postings.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n_terms", "terms", "counts")
            .mapInArrow(scored, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item (``item_id``, ``text``) with a score above 0.

    A term counts the more, the fewer documents hold it, and the more often it occurs in the document for
    the document's length. Equal scores rank by ascending doc_id. Texts without terms, null ones included, match
    nothing and don't count as documents; neither do documents without an id appear in a ranking, though their
    terms count. Repeated items are one; different texts under one item_id are searched as one text; items
    without an id are left out. Empty tables give an empty result.

    The texts of each block of items are read to the driver. Each block reads the documents once.
    """
    chosen = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    size = chosen.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    blocks, found = -(-size // TERMS_AT_ONCE) or 1, None
    for block in range(blocks):
        queries = defaultdict(Counter)
        for item, text in chosen.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            queries[item].update(terms(text))
        queries = {item: counted for item, counted in sorted(queries.items()) if counted}
        if queries:
            postings = stored(counted_terms(documents, set().union(*queries.values())), "postings")
            ranked = best(postings, queries, most)
            found = ranked if found is None else found.union(ranked)
    if found is None:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
