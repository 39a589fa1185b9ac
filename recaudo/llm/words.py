"""Apply a per-word encoder to whole columns of text, each distinct word once per batch.

Word frequencies are so uneven that a batch of text holds far fewer distinct words
than words. Texts are split and their words numbered by Arrow, the encoder sees only
the distinct ones, and the results are spread back over the texts by number.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 << 20
ROWS_AT_ONCE = 2000


class WordCache:
    """Encoded words kept by one Python worker: those of the last ``limit`` to twice as many different words.

    Once ``limit`` words are new, those not used since the last time are forgotten. They are encoded again
    when they come back, so the limit bounds memory and never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 50_000):
        self.encode, self.limit = encode, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(self.encoded(words.to_pylist()), pa.large_binary())

    def encoded(self, words: list[str]) -> list[bytes]:
        found = [self.recent.get(word) or self.older.get(word) for word in words]
        missing = [i for i, value in enumerate(found) if value is None]
        for i, value in zip(missing, self.encode([words[i] for i in missing]), strict=True):
            found[i] = value
        for start in range(0, len(words), self.limit):
            if len(self.recent) >= self.limit:
                self.recent, self.older = {}, self.recent
            self.recent.update(zip(words[start:start + self.limit], found[start:start + self.limit]))
        return found


def release_memory() -> None:
    """Hand memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def map_texts(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` for rows that hold whole texts, in bounded memory.

    Batches are counted in rows, which suits numbers and not texts, so the session's batches are set to at most
    ``ROWS_AT_ONCE``. Spark keeps Python workers for later tasks; each hands its freed memory back to the system
    when a task ends, else an idle one would hold what its largest batch took.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ROWS_AT_ONCE:
        conf.set(name, ROWS_AT_ONCE)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return rows.mapInArrow(task, schema)


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` of about ``most`` bytes each (one longer text makes a slice of its own)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def encode_texts(pieces: pa.ListArray, encode: Callable[[pa.Array], pa.Array]) -> list[memoryview]:
    """For each list of words, the encoded words joined in order; a null list gives no bytes."""
    numbered = pieces.flatten().dictionary_encode()
    joined = encode(numbered.dictionary).take(numbered.indices)
    if not len(joined):
        return [memoryview(b"")] * len(pieces)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    bounds = ends[np.concatenate(([0], np.cumsum(counts)))]
    data = memoryview(joined.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
