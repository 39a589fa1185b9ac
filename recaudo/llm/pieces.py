"""Encode texts as SentencePiece ids and back, with a Viterbi search that keeps a bounded window.

The vocabulary file gives the pieces, most frequent first. A piece's score is the logarithm of its
share under Zipf's law, so the best cut of a text is the most probable one. A letter that no piece
covers becomes its UTF-8 bytes, for which the vocabulary has pieces too; decoding thus gives back
every text exactly.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.language import WORD_START, vocabulary
from recaudo.llm.words import WordCache, encode_texts, map_texts, text_chunks


class PieceVocabulary:
    """Scores and ids of a vocabulary file's pieces."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [i for i in range(size) if model.is_control(i) or model.is_unknown(i)]
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        # A run of spaces is a piece of its own that the file marks as never to be chosen.
        spaces = [i for i in range(size) if re.fullmatch(f"{WORD_START}{{2,}}", names[i])]
        left_out = {*special, *self.bytes.values(), *spaces}
        ranked = sorted((i for i in range(size) if i not in left_out), key=lambda i: -model.get_score(i))
        self.pieces = {names[i]: (-math.log(rank), i) for rank, i in enumerate(ranked, 2)}
        self.longest = max(map(len, self.pieces))
        self.beginnings = {name[:stop]: () for name in self.pieces for stop in range(1, len(name))} | self.pieces
        self.unknown = -math.log(len(ranked)) - 10

    def encode(self, text: str) -> list[int]:
        """The ids of the best cut of ``text``, in which spaces are already written as word starts.

        For each place the search keeps the score of the best way there and where its last piece
        began. Only places within the longest piece can still be built upon. Once the best ways to
        all of them pass through one place, the cut before it is final: its ids are handed out and
        everything before it is forgotten. So memory depends on the vocabulary and not on the text.
        """
        ids, done = [], 0
        score, back = {0: 0.0}, {}
        for start in range(len(text)):
            own = score[start]
            for stop in range(start + 1, len(text) + 1):
                found = self.beginnings.get(text[start:stop])
                if found is None:
                    break  # no piece begins like this
                if found and (stop not in score or own + found[0] > score[stop]):
                    score[stop], back[stop] = own + found[0], (start, found[1])
            stop = start + 1
            if text[start] not in self.pieces and (stop not in score or own + self.unknown > score[stop]):
                score[stop], back[stop] = own + self.unknown, (start, None)
            if stop - done >= 4 * self.longest:
                agreed = self._agreed(back, range(stop - self.longest + 1, stop + 1), done)
                if agreed > done:
                    ids += self._cut(text, back, done, agreed)
                    score = {at: value - score[agreed] for at, value in score.items() if at >= agreed}
                    back = {at: value for at, value in back.items() if at > agreed}
                    done = agreed
        return ids + self._cut(text, back, done, len(text))

    @staticmethod
    def _agreed(back: dict[int, tuple], places: range, done: int) -> int:
        """The last place that the best ways to all of ``places`` have in common."""
        alive = set(places)
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last][0])
        return max(alive.pop(), done)

    def _cut(self, text: str, back: dict[int, tuple], start: int, stop: int) -> list[int]:
        ids = []
        while stop > start:
            before, piece = back[stop]
            ids += [piece] if piece is not None else [self.bytes[byte] for byte in reversed(self.raw(text[before:stop]))]
            stop = before
        return ids[::-1]

    @staticmethod
    def raw(text: str) -> bytes:
        return text.encode("utf-8", "surrogatepass")

    def encode_word(self, word: str) -> bytes:
        """Ids of a space and the word behind it. A word-start sign in the text itself is spelled in bytes."""
        if WORD_START not in word:
            return array("I", self.encode(WORD_START + word)).tobytes()
        first, *rest = word.split(WORD_START)
        ids = self.encode(WORD_START + first)
        for part in rest:
            ids += [self.bytes[byte] for byte in self.raw(WORD_START)] + self.encode(part)
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def loaded(path: str) -> tuple[PieceVocabulary, WordCache]:
    known = PieceVocabulary(path)
    return known, WordCache(lambda words: [known.encode_word(word) for word in words], 100_000)


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """The bytes that each id stands for; decoding needs nothing else of the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def own(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        name = model.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace(WORD_START, " ").encode()

    return pa.array(map(own, range(model.get_piece_size())), pa.large_binary())


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null for a null text.

    No piece holds a space behind its first letter, so the best cut of a text is made of the best
    cuts of its words, and each distinct word is searched once. A text of one endless word is
    searched in the same bounded window. As usual for these vocabularies, a space is put in front.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, cache = loaded(vocabulary(path))
        for batch in batches:
            for start, chunk in text_chunks(batch.column(1)):
                words = encode_texts(pc.split_pattern(chunk, " "), cache)
                ends = np.cumsum([0, *(len(ids) // 4 for ids in words)])
                ids = pa.array(np.frombuffer(b"".join(words), np.int32))
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=pc.is_null(chunk))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(chunk)), found], ["doc_id", "ids"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``text`` to rows with ``doc_id`` and ``ids``; null ids give a null text."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_bytes(vocabulary(path))
        for batch in batches:
            column = batch.column(1)
            joined = known.take(column.flatten())
            sizes = np.concatenate(([0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False))))
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            bounds = sizes[np.concatenate(([0], np.cumsum(counts)))].astype(np.int64).tolist()
            data = b"".join(joined.to_pylist()) if joined.offset or not len(joined) else memoryview(joined.buffers()[2] or b"")
            texts = [None if missing else bytes(data[a:b])[1:] for missing, a, b in
                     zip(pc.is_null(column).to_pylist(), bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), column, pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "ids", "text"])

    return map_texts(encoded.select("doc_id", "ids"), decoded, "doc_id long, ids array<int>, text string")
