"""Token files: the ids of a corpus in document order, packed into 64-bit words.

A token file is a Parquet file with one row per document, in ascending order of doc_id over
the files of a folder:

* ``position`` (long): file number << 33 plus the row's number in the file; ascending in order
* ``doc_id`` (long), ``n_tokens`` (int)
* ``words`` (binary): little-endian 64-bit words. The upper 4 bits of a word select how many ids
  of how many bits its lower 60 bits hold, first id lowest (``PACKINGS``). Selector 0 is an
  escape: the next word is one id of up to 64 bits.
* ``blocks`` (array of int): the word at which each block of ``BLOCK`` ids starts. Blocks start
  on a word of their own, so any of them is decoded without those before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.llm.tokens import encoded
from recaudo.llm.words import map_texts

BLOCK = 512
#: Ids in a word and bits for each, by selector from 1 on.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
            (2, 30), (1, 60)]
WIDEST = PACKINGS[0][0]
SCHEMA = "position long, doc_id long, n_tokens int, words binary, blocks array<int>"


def _in_blocks(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids laid out one block a row, the ids in each block, and the number of blocks of each text."""
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    filled = np.minimum(sizes[text] - number * BLOCK, BLOCK)
    laid = np.zeros((len(text), BLOCK + WIDEST), np.uint64)
    laid[np.arange(BLOCK + WIDEST) < filled[:, None]] = ids
    return laid, filled, blocks


def _most_ids(laid: np.ndarray) -> np.ndarray:
    """For a word that starts at each id, the selector that takes the most ids from there on."""
    bits = np.frexp(laid.astype(np.float64))[1].astype(np.uint8)
    widest = {1: bits}  # the widest id among so many from each position on
    for count in sorted(count for count, _ in PACKINGS if count > 1):
        half = max(n for n in widest if n <= count)
        other = min(n for n in widest if n >= count - half)
        joined = widest[half].copy()
        np.maximum(joined[:, :-(count - other)], widest[other][:, count - other:],
                   out=joined[:, :-(count - other)])
        widest[count] = joined
    selector = np.zeros(bits.shape, np.uint8)
    for s, (count, width) in reversed(list(enumerate(PACKINGS, 1))):
        selector[widest[count] <= width] = s
    return selector


def pack_words(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of several texts, which follow each other in ``ids``.

    Returns all words, the number of words of each block and the number of blocks of each text.
    All blocks advance together, one word a step, so the steps are numpy operations.
    """
    laid, filled, blocks = _in_blocks(ids, sizes)
    selector = _most_ids(laid)
    taken = np.array([1] + [count for count, _ in PACKINGS])
    at, block, rows, starts, order = np.zeros(len(laid), np.int64), np.arange(len(laid)), [], [], []
    slot, n_words = np.zeros(len(laid), np.int64), np.zeros(len(laid), np.int64)
    while len(block):
        rows.append(block)
        starts.append(at)
        order.append(slot)
        chosen = selector[block, at]
        at, slot = at + taken[chosen], slot + 1 + (chosen == 0)
        n_words[block] = slot
        going = at < filled[block]
        at, slot, block = at[going], slot[going], block[going]
    if not rows:
        return np.zeros(0, np.uint64), n_words, blocks
    rows, starts, order = map(np.concatenate, (rows, starts, order))
    words = np.zeros(int(n_words.sum()), np.uint64)
    target, chosen = (np.cumsum(n_words) - n_words)[rows] + order, selector[rows, starts]
    for s, (count, width) in enumerate(PACKINGS, 1):
        own = chosen == s
        first = rows[own] * laid.shape[1] + starts[own]
        words[target[own]] = reduce(np.bitwise_or, (laid.ravel().take(first + i) << np.uint64(i * width)
                                                    for i in range(count)), np.uint64(s << 60))
    escaped = chosen == 0
    words[target[escaped] + 1] = laid[rows[escaped], starts[escaped]]
    return words, n_words, blocks


def unpack_words(words: np.ndarray, n_words: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks with so many words and ids each."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    literal = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):  # a word behind an escape is an id and no selector
        if not literal[at] and at + 1 < len(words):
            literal[at + 1] = True
    taken = np.array([0] + [count for count, _ in PACKINGS])[selector]
    taken[literal] = 1
    before = np.cumsum(taken) - taken
    row = np.repeat(np.arange(len(n_words)), n_words)
    first = (np.cumsum(n_words) - n_words)[row]
    start = before - before[first]
    laid = np.zeros((len(n_words), BLOCK + WIDEST), np.uint64)
    for s, (count, width) in enumerate(PACKINGS, 1):
        own = (selector == s) & ~literal
        shifts, mask = np.arange(count, dtype=np.uint64) * np.uint64(width), np.uint64((1 << width) - 1)
        laid[row[own][:, None], start[own][:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & mask
    laid[row[literal], start[literal]] = words[literal]
    return laid[np.arange(BLOCK + WIDEST) < filled[:, None]]


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode whole texts, close each with ``end_id`` and write them to ``path`` in ascending order of doc_id.

    Spark's own writer makes the files, so a repeated task leaves no second copy. Null texts
    count as empty, documents without an id come first, and rows with an equal id stay apart.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [(row, ids) for row, ids in encoded(batch.column(2), tokenizer)]
            for first in range(0, len(data), 2000):
                part = data[first:first + 2000]
                closed = [np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id)) for _, ids in part]
                sizes = np.array([len(ids) for ids in closed])
                words, n_words, blocks = pack_words(np.concatenate(closed), sizes)
                ends = np.concatenate(([0], np.cumsum(n_words)))
                text_blocks = np.concatenate(([0], np.cumsum(blocks)))
                raw = words.astype("<u8").tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(part)), batch.column(1).slice(first, len(part)),
                    pa.array(sizes, pa.int32()),
                    pa.array([raw[8 * ends[a]:8 * ends[b]] for a, b in zip(text_blocks[:-1], text_blocks[1:])], pa.binary()),
                    pa.array([ends[a:b] - ends[a] for a, b in zip(text_blocks[:-1], text_blocks[1:])], pa.list_(pa.int32())),
                ], ["position", "doc_id", "n_tokens", "words", "blocks"])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id")
    map_texts(ordered.select(F.monotonically_increasing_id().alias("position"), "doc_id", "text"), packed, SCHEMA).write.parquet(
        path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """position, doc_id, n_tokens and ids (binary, little-endian unsigned 32-bit) of every document in ``path``."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                sizes = batch.column(2).to_numpy().astype(np.int64)
                raw = batch.column(3).to_pylist()
                starts = [np.array(x, np.int64) for x in batch.column(4).to_pylist()]
                n_words = np.concatenate([np.diff(x, append=len(w) // 8) for x, w in zip(starts, raw, strict=True)])
                blocks = np.array([len(x) for x in starts])
                number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                filled = np.minimum(np.repeat(sizes, blocks) - number * BLOCK, BLOCK)
                ids = unpack_words(np.frombuffer(b"".join(raw), "<u8"), n_words, filled).astype("<u4").tobytes()
                ends = np.concatenate(([0], 4 * np.cumsum(sizes))).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array([ids[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["position", "doc_id", "n_tokens", "ids"])

    return map_texts(
        spark.read.schema(SCHEMA).parquet(path), unpacked, "position long, doc_id long, n_tokens int, ids binary")


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """position and start of every document in ``path``, from the stored numbers of ids: no ids are decoded."""
    return with_starts(spark.read.schema(SCHEMA).parquet(path).select("position", "n_tokens")).select("position", "start")


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each one in the files.

    Sums run within each file, and a file starts where the files before it end.
    """
    by_file = documents.withColumn("_file", F.shiftright("position", 33))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = by_file.groupBy("_file").agg(F.sum("n_tokens").alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (by_file.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
            .join(files, "_file").withColumn("start", F.col("_before") + F.col("_within"))
            .drop("_file", "_before", "_within"))
