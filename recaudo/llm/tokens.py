"""Token ids of whole texts under a public word-level BPE vocabulary, as Spark columns."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recaudo.llm.words import WordCache, encode_texts, map_texts, text_chunks

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
WORD_END = "</w>"


class WordTokenizer:
    """Encodes words of a vocabulary that never joins text across white space.

    New words cost most of the time. Plain words are therefore encoded as one running text and
    told apart by their word-end ids, and punctuation behind a word is encoded on its own, as
    the vocabulary's split pattern does.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True
        self.plain = WordCache(self.encode_plain, 200_000)

    def encode_one(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_plain(self, words: list[str]) -> list[bytes]:
        parts, found = [words[i:i + 256] for i in range(0, len(words), 256)], []
        for part, encoding in zip(parts, self.tokenizer.encode_batch_fast(
                [" ".join(part) for part in parts], add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(part):
                found += map(self.encode_one, part)
                continue
            data, stops = ids.tobytes(), (4 * ends).tolist()
            found += [data[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]
        return found

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        stems = pc.utf8_rtrim(words, string.punctuation)
        numbered = stems.dictionary_encode()
        plain = pc.utf8_is_alpha(numbered.dictionary)
        known = pa.array(self.plain.encoded(numbered.dictionary.filter(plain).to_pylist()), pa.large_binary())
        is_plain = plain.to_numpy(zero_copy_only=False).astype(bool)
        ids = known.take(pa.array(np.cumsum(is_plain) - 1, mask=~is_plain).take(numbered.indices))

        behind = pc.subtract(pc.utf8_length(words), pc.utf8_length(stems)).to_numpy()  # letters behind each stem
        other = pc.is_null(ids).to_numpy(zero_copy_only=False)
        behind = np.where(other, 0, behind)
        rows = [np.flatnonzero(other)]
        ends = [self.encode_distinct(words.take(pa.array(rows[0])))]
        for size in np.unique(behind[behind > 0]).tolist():
            rows.append(np.flatnonzero(behind == size))
            ends.append(self.encode_distinct(pc.utf8_slice_codeunits(words.take(pa.array(rows[-1])), -size)))
        place, found = np.full(len(words), -1), np.concatenate(rows)
        place[found] = np.arange(len(found))
        end = pa.concat_arrays(ends).take(pa.array(place, mask=place < 0))
        nothing = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(ids.fill_null(nothing), end.fill_null(nothing), nothing)

    def encode_distinct(self, texts: pa.Array) -> pa.Array:
        numbered = texts.dictionary_encode()
        return pa.array(map(self.encode_one, numbered.dictionary.to_pylist()), pa.large_binary()).take(numbered.indices)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encoded(texts: pa.Array, tokenizer: str | None) -> Iterator[tuple[int, memoryview]]:
    """(row number, ids) of each text; ``tokenizer`` is the vocabulary's file, else the one in TOKENIZER_DIR."""
    known = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for start, chunk in text_chunks(texts):
        yield from enumerate(encode_texts(pc.ascii_split_whitespace(chunk), known.encode), start)


def token_pieces(documents: DataFrame, size: int, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The ids of every text, closed by ``end_id`` and cut into pieces of at most ``size`` ids.

    Returns doc_id, start (ids of the document before the piece), length, doc_tokens and ids
    (binary, little-endian unsigned 32-bit). A null or empty text has the end id alone. Texts
    may be of any length; other columns of ``documents`` are not read.
    """
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ([], [], [], [], [])
            for row, ids in encoded(batch.column(1), tokenizer):
                total = len(ids) // 4 + 1
                for start in range(0, total, size):
                    stop = min(start + size, total)
                    data = bytes(ids[4 * start:4 * stop]) + (end if stop == total else b"")
                    for column, value in zip(found, (row, start, stop - start, total, data), strict=True):
                        column.append(value)
            rows, *rest = found
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, rest, kinds)],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return map_texts(
        documents.select(F.col("doc_id").cast("long"), "text"), pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")
