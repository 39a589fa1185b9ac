"""Byte-level BPE ids of whole texts, with each distinct word of the corpus encoded once.

A split pattern cuts texts into words, which are encoded on their own. Spark shuffles the distinct words
of the whole corpus by word, so each is encoded in one place, and sends the ids back to where the word occurred.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.storage import shared_folder
from recaudo.llm.words import map_texts, release_memory, text_chunks

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts were split: contractions, then letters, numbers or signs behind a space, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts whose words are numbered together, in bytes. A longer text stands alone.
PART_BYTES = 16 << 20
#: Text that is cut into words at a time, in bytes.
CHUNK_BYTES = 4 << 20
#: Distinct words are dealt to at most so many slots.
MOST_SLOTS = 4096
#: Distinct words whose ids a task holds at a time.
WORDS_AT_ONCE = 500_000
#: Ids that a task decodes at a time, and those of one more text.
IDS_AT_ONCE = 1 << 20
#: A space between two words: what is before it and what follows are cut independently.
LONE_SPACE = re.compile(r"(?<=[A-Za-z0-9])(?= [A-Za-z0-9])")
LETTER, NUMBER, SIGN, SPACE, UNSEEN = range(5)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=_ranks(path), special_tokens={})


class WordSplitter:
    """Cuts many texts at once where the split pattern cuts each of them.

    Every place follows from the kinds of a few neighbouring characters, so the cuts of whole columns of text are
    numpy operations. The encoder itself shows which kind it takes a character for: with a vocabulary of single
    bytes, and of bytes followed by a letter, a number or a sign, only characters of one kind become one id.
    """

    def __init__(self):
        self.kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        ascii_kinds = [LETTER if char.isalpha() else NUMBER if char.isdigit() else SPACE if char in " \t\n\v\f\r" else SIGN
                       for char in map(chr, range(128))]
        self.kinds[:128] = ascii_kinds
        ranks = {bytes([i]): i for i in range(256)}
        for sign in b"a1!":
            ranks |= {bytes([i, sign]): len(ranks) + i for i in range(256)}
        self.probe = tiktoken.Encoding("probe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _learn(self, points: np.ndarray) -> None:
        ids = np.array(self.probe.encode_ordinary("".join(f"{char}a\n{char}1\n{char}!\n" for char in map(chr, points))))
        joined = np.zeros((len(points), 3), bool)
        joined.ravel()[np.cumsum(ids == ord("\n"))[ids >= 256]] = True
        self.kinds[points] = np.where(joined.any(axis=1), joined.argmax(axis=1), SPACE)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts (strings, none of them null), and how many words each text has."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = (texts.buffers()[2] or pa.py_buffer(b""))[int(ends[0]):int(ends[-1])]
        points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)).astype(np.int32)
        kind = self.kinds[points]
        if (kind == UNSEEN).any():
            self._learn(np.unique(points[kind == UNSEEN]))
            kind = self.kinds[points]
        text_starts = np.searchsorted(at, ends - ends[0])
        first = np.zeros(len(at), bool)
        first[text_starts] = True
        cut = first.copy()
        cut[1:-1] |= kind[1:] != kind[:-1]
        # White space before a word: its last character stands apart, and a plain space goes with the word.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
        cut[last] = True
        cut[last[points[last] == ord(" ")] + 1] = False
        self._cut_contractions(points, first, cut)
        starts = np.flatnonzero(cut[:-1])
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(np.append(at[starts], at[-1])), data])
        return words, np.diff(np.searchsorted(starts, text_starts))

    @staticmethod
    def _cut_contractions(points: np.ndarray, first: np.ndarray, cut: np.ndarray) -> None:
        quotes = np.flatnonzero((points == ord("'")) & cut[:-1])
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            found = quotes[quotes + len(ending) < len(points)]
            for i, char in enumerate(ending, 1):
                found = found[(points[found + i] == ord(char)) & ~first[found + i]]
            cut[found + 1] = False
            cut[found + 1 + len(ending)] = True


@lru_cache(maxsize=1)
def splitter() -> WordSplitter:
    return WordSplitter()


def windows(text: str, size: int) -> Iterator[str]:
    """``text`` in stretches of about ``size`` characters that split into the same words as the whole."""
    start = 0
    while start < len(text):
        found = LONE_SPACE.search(text, start + size)
        stop = found.start() if found else len(text)
        yield text[start:stop]
        start = stop


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed by the bytes' weight, as the upper bytes of most are zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def split_texts(documents: DataFrame, slots: int) -> DataFrame:
    """The texts cut into words: rows of two kinds, both with ``part``.

    Texts of about ``PART_BYTES`` make a part, whose distinct words are numbered, frequent ones first. One row of a part
    has its texts: ``doc_ids``, ``sizes`` (words of each text, null for a null text) and ``numbers``, that of the word at
    each position. A row with a ``slot`` holds those of the part's words that a hash deals to this slot, joined, with
    their numbers and sizes in bytes.
    """
    def rows(part: int, ids: list, sizes: list, places: list[np.ndarray], numbers: dict[str, int]) -> pa.RecordBatch:
        places = np.concatenate([np.zeros(0, np.uint32), *places])
        order = np.argsort(-np.bincount(places, minlength=len(numbers)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        words = np.array([word.encode() for word in numbers], object)[order]
        slot = np.fromiter((zlib.crc32(word) % slots for word in words), np.int32, len(words))
        used = np.unique(slot).tolist()
        blocks = [(_pack(own), _pack(np.array([len(word) for word in words[own]])), zstandard.compress(b"".join(words[own])))
                  for own in (np.flatnonzero(slot == i) for i in used)]
        packed, lengths, data = zip(*blocks) if blocks else ((), (), ())
        none, n = [None] * len(used), 1 + len(used)
        return pa.RecordBatch.from_arrays([
            pa.array([part] * n, pa.int64()), pa.array([ids, *none], pa.list_(pa.int64())),
            pa.array([sizes, *none], pa.list_(pa.int32())), pa.array([None, *used], pa.int32()),
            pa.array([_pack(rank[places]), *packed], pa.binary()), pa.array([None, *lengths], pa.binary()),
            pa.array([None, *data], pa.binary())], ["part", "doc_ids", "sizes", "slot", "numbers", "lengths", "words"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, sizes, places, numbers, size = None, [], [], [], {}, 0
        for batch in batches:
            for start, chunk in text_chunks(batch.column(2), CHUNK_BYTES):
                part = batch.column(0)[start].as_py() if part is None else part
                whole = chunk.fill_null("").cast(pa.string())
                spans = [whole] if chunk.nbytes <= 2 * CHUNK_BYTES else (
                    pa.array([span]) for text in whole for span in windows(text.as_py(), CHUNK_BYTES))
                counts = []
                for span in spans:
                    words, n_words = splitter().split(span)
                    found = words.dictionary_encode()
                    known = np.array([numbers.setdefault(word, len(numbers)) for word in found.dictionary.to_pylist()], np.uint32)
                    places.append(known[found.indices.to_numpy()])
                    counts.append(n_words)
                n_words = counts[0] if len(counts) == 1 else [sum(int(n.sum()) for n in counts)]
                ids += batch.column(1).slice(start, len(chunk)).to_pylist()
                sizes += [int(n) if there else None for n, there in zip(n_words, chunk.is_valid().to_pylist(), strict=True)]
                size += chunk.nbytes
                if size >= PART_BYTES:
                    yield rows(part, ids, sizes, places, numbers)
                    part, ids, sizes, places, numbers, size = None, [], [], [], {}, 0
        if ids:
            yield rows(part, ids, sizes, places, numbers)

    texts = documents.select(F.monotonically_increasing_id().alias("at"), F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts, split, "part long, doc_ids array<long>, sizes array<int>, slot int, numbers binary, lengths binary, words binary")


def encode_words(words: DataFrame, path: str | None = None) -> DataFrame:
    """The ids of the parts' words: part, ``numbers`` of the words, ``sizes`` (ids of each word) and all ``ids``.

    Equal words meet in one slot, where they are encoded once. A slot with more than ``WORDS_AT_ONCE`` distinct words
    starts anew, which costs time and no memory.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, now, known = _encoder(_vocabulary(path)).encode_ordinary, None, {}
        for batch in batches:
            for part, slot, numbers, lengths, data in zip(*(column.to_pylist() for column in batch.columns)):
                if slot != now or len(known) > WORDS_AT_ONCE:
                    now, known = slot, {}
                ends, joined = _ends(_unpack(lengths)).tolist(), zstandard.decompress(data)
                own = [joined[a:b] for a, b in pairwise(ends)]
                known.update((word, array("I", encode(word.decode()))) for word in own if word not in known)
                sizes = np.array([len(known[word]) for word in own])
                ids = np.frombuffer(b"".join(known[word] for word in own), np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), *(pa.array([value], pa.binary()) for value in (numbers, _pack(sizes), _pack(ids)))],
                    ["part", "numbers", "sizes", "ids"])

    by_slot = words.select("part", "slot", "numbers", "lengths", "words").repartition("slot").sortWithinPartitions("slot")
    return map_texts(by_slot, encoded, "part long, numbers binary, sizes binary, ids binary")


def _joined(parts: pa.Table, words: pa.Table) -> pa.Table:
    """doc_id and ids of a part's texts, from the numbers of their words and the words' ids."""
    if not len(parts):
        return pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})
    release_memory()  # what the part before took
    numbers, sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *map(_unpack, words.column(name).to_pylist())])
                           for name in ("numbers", "sizes", "ids"))
    known = pa.ListArray.from_arrays(pa.array(_ends(sizes), pa.int32()), pa.array(ids.view(np.int32)))
    row = np.empty(len(numbers), np.int32)
    row[numbers] = np.arange(len(numbers))
    by_word = known.take(pa.array(row[_unpack(parts.column("numbers")[0].as_py())]))
    n_words = parts.column("sizes").combine_chunks().flatten()
    ends = by_word.offsets.to_numpy()[_ends(pc.fill_null(n_words, 0).to_numpy())]
    return pa.table({"doc_id": parts.column("doc_ids").combine_chunks().flatten(),
                     "ids": pa.ListArray.from_arrays(pa.array(ends), by_word.values, mask=pc.is_null(n_words))})


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null for a null text, no ids for an empty one.

    The words' places stay where they were written: that table is bucketed by part, so Spark moves only the ids of
    distinct words to them. Repeated rows are encoded like others.
    """
    spark, name = documents.sparkSession, f"split_texts_{uuid.uuid4().hex}"
    buckets = 2 * (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    (split_texts(documents, min(buckets, MOST_SLOTS)).write.format("parquet").option(
        "path", shared_folder(spark, "split-texts")).bucketBy(min(buckets, 100_000), "part").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; only the catalog's entry goes
    words = encode_words(stored.where("slot IS NOT NULL"), path)
    texts = stored.where("slot IS NULL").select("part", "doc_ids", "sizes", "numbers")
    return texts.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(_joined, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary) to rows with ``doc_id`` and ``ids``; null ids give null.

    Each task joins the ids with the table of the tokens' bytes, in which a token's row number is its id.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(_vocabulary(path))
        by_id = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        for whole in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(whole.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            stops = np.unique(np.append(np.searchsorted(ends, np.arange(IDS_AT_ONCE, ends[-1], IDS_AT_ONCE)), len(ends)))
            for start, stop in pairwise([0, *stops[stops > 0].tolist()]):
                batch = whole.slice(start, stop - start)
                counts = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
                joined = by_id.take(batch.column(1).flatten())
                bounds = np.frombuffer(joined.buffers()[1] or bytes(8), np.int64)[_ends(counts)].tolist()
                data = joined.buffers()[2] or pa.py_buffer(b"")
                texts = [data[a:b].to_pybytes() if there else None
                         for there, (a, b) in zip(pc.is_valid(batch.column(1)).to_pylist(), pairwise(bounds), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return map_texts(encoded.select("doc_id", "ids"), decoded, "doc_id long, ids array<int>, decoded binary")
