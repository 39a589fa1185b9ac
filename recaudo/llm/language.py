"""Language of a text from unigram models over word pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary; each language has its own probabilities for
them. A word's probability is the sum over every way to cut it into pieces, and a text's is the
product over its words. As no piece spans two words, each distinct word is worked out once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from recaudo.llm.storage import stored
from recaudo.llm.words import WordCache, encode_texts, map_texts, text_chunks

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNDETERMINED = "und"
NO_LETTERS = r"[^\pL]+"
#: Cells of the tables that one pass over several words fills.
CELLS_AT_ONCE = 1 << 18


class Model(NamedTuple):
    """``log_p`` has a row for each piece and one more for a letter that no piece covers, a column for each language."""

    languages: list[str]
    log_p: np.ndarray
    log_prior: np.ndarray


class Pieces:
    """The pieces of a vocabulary that can occur in a text, as a tree in which each step down is a letter.

    A node is a beginning of a piece. ``steps`` are its ways down, as node << 21 | code point in ascending order,
    ``nodes`` where they lead, and ``piece`` the number of the piece that ends at a node, or -1.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        nodes, steps, self.piece = {"": 0}, {}, [-1]
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
                continue
            text = model.id_to_piece(i)
            for stop in range(1, len(text) + 1):
                if text[:stop] not in nodes:
                    steps[nodes[text[:stop - 1]] << 21 | ord(text[stop - 1])] = nodes[text[:stop]] = len(nodes)
                    self.piece.append(-1)
            self.piece[nodes[text]] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[step] for step in self.steps.tolist()], np.int64)
        self.piece = np.array(self.piece, np.int64)

    def down(self, nodes: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``nodes`` have a way down by the letter beside them, and where these lead."""
        wanted = nodes << 21 | points
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        there = np.flatnonzero(self.steps[at] == wanted)
        return there, self.nodes[at[there]]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Lattice:
    """Every way to cut each of several words into pieces: edges from one place in a word to a later one.

    A step holds the edges between the same two places, of one word at most each.
    """

    def __init__(self, words: list[str], path: str):
        known, self.steps = pieces(path), []
        self.lengths = np.array([len(word) for word in words], np.int64)
        longest = self.lengths.max(initial=0)
        points = np.zeros((len(words), longest), np.int64)
        points[np.arange(longest) < self.lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        for start in range(longest):
            rows = np.flatnonzero(self.lengths > start)
            single, nodes = rows, np.zeros(len(rows), np.int64)
            for stop in range(start + 1, longest + 1):
                there, nodes = known.down(nodes, points[rows, stop - 1])
                rows = rows[there]
                found = known.piece[nodes]
                whole = found >= 0
                if stop == start + 1:  # a letter that is no piece counts as an unknown one
                    piece = np.full(len(words), -1)
                    piece[rows] = found
                    self.steps.append((stop, start, single, piece[single]))
                elif whole.any():
                    self.steps.append((stop, start, rows[whole], found[whole]))
                if not len(rows):
                    break

    def forward(self, log_p: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all cuts of each word up to each place."""
        upto = np.full((len(self.lengths), self.lengths.max(initial=0) + 1, log_p.shape[1]), -np.inf)
        upto[:, 0] = 0
        for stop, start, row, piece in self.steps:
            upto[row, stop] = np.logaddexp(upto[row, stop], upto[row, start] + log_p[piece])
        return upto

    def totals(self, upto: np.ndarray) -> np.ndarray:
        return upto[np.arange(len(self.lengths)), self.lengths]

    def expected(self, log_p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in words seen ``counts`` times, averaged over their cuts by probability."""
        upto = self.forward(log_p)
        total = self.totals(upto)
        rest = np.full(upto.shape, -np.inf)
        rest[np.arange(len(self.lengths)), self.lengths] = 0
        found = np.zeros(log_p.shape)
        for stop, start, row, piece in reversed(self.steps):
            after = log_p[piece] + rest[row, stop]
            rest[row, start] = np.logaddexp(rest[row, start], after)
            np.add.at(found, piece, counts[row] * np.exp(upto[row, start] + after - total[row]))
        return found


def batches_of(words: list[str]) -> Iterator[list[int]]:
    """Places of words of like length, few enough at a time for a table of all their places."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    while order:
        size = max(1, CELLS_AT_ONCE // (len(words[order[-1]]) + 1))
        yield order[-size:]
        del order[-size:]


def sample(documents: DataFrame, per_language: int) -> tuple[DataFrame, dict[str, int]]:
    """About ``per_language`` labelled texts of each language, chosen by a hash of doc_id, and the number there are."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)), sizes


def train(documents: DataFrame, per_language: int = 500, rounds: int = 3, path: str | None = None) -> Model:
    """Fit the piece probabilities of every language in ``lang`` by expectation maximisation.

    At most about ``per_language`` texts of each language are used. Spark counts their words and, in
    each round, how often every piece is expected in them; the driver receives one row a piece of
    the vocabulary. Rows without text or language are skipped; without any, the model has no language.
    """
    chosen, sizes = sample(documents, per_language)
    languages = sorted(sizes)
    size = sentencepiece.SentencePieceProcessor(model_file=vocabulary(path)).get_piece_size() + 1
    prior = np.log(np.array([sizes[lang] for lang in languages], float) / max(1, sum(sizes.values())))
    log_p = np.full((size, len(languages)), -np.log(size))
    if not languages:
        return Model(languages, log_p, prior)
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word").agg(F.array(*[
        F.count_if(F.col("lang") == lang).cast("double") for lang in languages]).alias("counts")).repartition(64), "word-counts")

    for _ in range(rounds):
        def expected(batches: Iterator[pd.DataFrame], log_p: np.ndarray = log_p) -> Iterator[pd.DataFrame]:
            found = np.zeros(log_p.shape)
            for batch in batches:
                own, seen = [WORD_START + word for word in batch["word"]], np.array(batch["counts"].tolist())
                for part in batches_of(own):
                    found += Lattice([own[i] for i in part], vocabulary(path)).expected(log_p, seen[part])
            used = np.flatnonzero(found.any(axis=1))
            yield pd.DataFrame({"piece": used, "found": list(found[used])})

        summed = counts.mapInPandas(expected, "piece int, found array<double>").groupBy("piece").agg(
            F.array(*[F.sum(F.get("found", i)) for i in range(len(languages))]).alias("found")).collect()
        found = np.full(log_p.shape, 0.01)
        for row in summed:
            found[row["piece"]] += row["found"]
        log_p = np.log(found / found.sum(axis=0))
    return Model(languages, log_p, prior)


def word_scorer(model: Model, path: str) -> WordCache:
    """Encodes a word as its log-probability in each language and the number of its letters."""
    def encode(words: list[str]) -> list[bytes]:
        scores = np.zeros((len(words), len(model.languages) + 1), np.float32)
        for part in batches_of(words):
            lattice = Lattice([WORD_START + words[i] for i in part], path)
            scores[part, :-1] = lattice.totals(lattice.forward(model.log_p))
            scores[part, -1] = lattice.lengths - 1
        scores[[not word for word in words]] = 0  # what a text without a letter at its start or end begins or ends with
        return [row.tobytes() for row in scores]

    return WordCache(encode)


def predict(documents: DataFrame, model: Model, path: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability given the whole text, to ``documents``.

    Columns that already have these names are replaced. A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language. Only the column ``text`` is looked at.
    """
    kept = [name for name in documents.columns if name not in ("lang_pred", "score")]
    found = _predicted(documents.select(F.struct(*kept).alias("row")), model, path)
    return found.select("row.*", "lang_pred", "score")


def _predicted(rows: DataFrame, model: Model, path: str | None) -> DataFrame:
    """Add lang_pred and score to rows of one column ``row``, a struct with a field ``text``."""
    width = len(model.languages) + 1
    cache: list[WordCache] = []

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not cache:
            cache.append(word_scorer(model, vocabulary(path)))
        for batch in batches:
            for start, chunk in text_chunks(pc.struct_field(batch.column(0), "text")):
                names, scores = [], []
                for data in encode_texts(pc.split_pattern_regex(pc.utf8_lower(chunk), NO_LETTERS), cache[0]):
                    sums = np.frombuffer(data, np.float32).reshape(-1, width).sum(axis=0, dtype=np.float64)
                    if width == 1 or not sums[-1]:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    logs = sums[:-1] + model.log_prior
                    names.append(model.languages[int(logs.argmax())])
                    scores.append(float(1 / np.exp(logs - logs.max()).sum()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(chunk)), pa.array(names, pa.string()),
                                                  pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    schema = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_texts(rows, scored, schema)


def held_out() -> Column:
    """One document in five, by the checksum of its id; these are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def keep_certain(documents: DataFrame, model: Model, least: float, path: str | None = None) -> DataFrame:
    """The rows of ``documents`` whose language is known with a probability of at least ``least``, with all columns."""
    found = _predicted(documents.select(F.struct("*").alias("row")), model, path)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")
