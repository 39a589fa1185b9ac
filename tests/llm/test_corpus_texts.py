"""Operators on texts against plain Python versions, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recaudo.llm import language, licenses, packing, pieces, quality, sharding, simhash, token_files, tokens
from recaudo.llm.storage import shared_folder

DOCUMENT = "doc_id long, text string, lang string, words string, score int"


def prose(seed: int, n: int) -> str:
    """Invented words in lines of twelve."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(["ba", "den", "ki", "lo", "mur", "ta", "é"], k=pick.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Null, empty, blank, one endless word, unusual white space, repeated rows, and prose."""
    line = "again and again the same eight words stand here\n"
    odd = [None, "", " \n\t ", "x" * 5000, "a b\x0bc\x1cd ▁ e", "<|endoftext|> Σας don't 'll", line * 5,
           prose(1, 30) + "\n" + line + line, prose(2, 9000), prose(3, 60), prose(3, 60), "#### $$ a | b"]
    return dict(enumerate(odd + [prose(i, 15 * i) for i in range(4, 30)]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    langs = [None, "en", "fr"]
    return spark.createDataFrame([(i, t, langs[i % 3], "clash", 1) for i, t in texts.items()], DOCUMENT).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="module")
def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, tokens.END_ID] for i, t in texts.items()}


def test_token_pieces_hold_every_id_once(documents, expected_ids):
    found = {i: [] for i in expected_ids}
    for row in tokens.token_pieces(documents, 100).orderBy("doc_id", "start").collect():
        assert row["start"] == len(found[row["doc_id"]]) and 0 < row["length"] <= 100
        assert row["doc_tokens"] == len(expected_ids[row["doc_id"]])
        found[row["doc_id"]] += array("I", row["ids"])
    assert found == expected_ids


def test_packing_fills_sequences_without_overlap(spark, documents, empty, expected_ids):
    pieces_found = tokens.token_pieces(documents, 256).cache()
    packed = packing.pack(pieces_found, 256, ["doc_id", "start"]).collect()
    assert sum(row["length"] for row in packed) == sum(map(len, expected_ids.values()))
    ends = Counter()
    for row in sorted(packed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 256 and sorted(ends) == list(range(len(ends)))
    full = packing.sequences(packing.pack(pieces_found, 256, ["doc_id", "start"]), 256, pad_id=7).collect()
    assert len(full) == len(ends) and all(len(row["ids"]) == 1024 for row in full)
    assert packing.pack(tokens.token_pieces(empty, 256), 256, ["doc_id", "start"]).count() == 0


def test_shortest_pack_first_places_every_length():
    pick = random.Random(5)
    histogram = {length: pick.randint(1, 50) for length in range(1, 101)}
    placed = Counter()
    for count, lengths in packing.shortest_pack_first(histogram, 100):
        assert sum(lengths) <= 100
        for length in lengths:
            placed[length] += count
    assert placed == histogram


def test_a_frequent_short_length_fills_its_sequences():
    histogram = {4000: 3, 300: 100_000, 90: 5}
    patterns = packing.shortest_pack_first(histogram, 4096)
    assert sum(count for count, _ in patterns) == 3 + -(-100_000 // 13)
    assert sum(count * lengths.count(300) for count, lengths in patterns) == 100_000


def test_token_files_round_trip(spark, documents, empty, expected_ids):
    path = shared_folder(spark, "tokens")
    token_files.write_token_files(documents, path)
    start = 0
    rows = token_files.with_starts(token_files.read_token_files(spark, path)).orderBy("position").collect()
    assert [row["doc_id"] for row in rows] == sorted(expected_ids)
    for row in rows:
        assert (row["start"], array("I", row["ids"]).tolist()) == (start, expected_ids[row["doc_id"]])
        start += row["n_tokens"]
    token_files.write_token_files(empty, path + "-empty")
    assert token_files.read_token_files(spark, path + "-empty").count() == 0


@pytest.mark.parametrize("most", [2, 300, 49408, 2**32, 2**63])
def test_packed_words_keep_ids_of_any_width(most):
    pick = np.random.default_rng(most % 97)
    sizes = np.array([1, 512, 513, 1024, 77])
    ids = (pick.random(sizes.sum()) ** 3 * most).astype(np.uint64)
    words, n_words, blocks = token_files.pack_words(ids, sizes)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    filled = np.minimum(np.repeat(sizes, blocks) - number * token_files.BLOCK, token_files.BLOCK)
    assert (token_files.unpack_words(words, n_words, filled) == ids).all()


def test_pieces_round_trip(documents, empty, texts):
    rows = pieces.decode(pieces.encode(documents)).collect()
    assert {row["doc_id"]: row["text"] for row in rows} == texts
    assert pieces.decode(pieces.encode(empty)).count() == 0


def test_streaming_search_finds_the_best_cut():
    known = pieces.PieceVocabulary(language.vocabulary(None))
    scores = {i: score for score, i in known.pieces.values()}
    for word in ["▁international", "▁" + prose(8, 80).replace(" ", "").replace("\n", "").replace("é", "e")]:
        best = [0.0] + [-np.inf] * len(word)
        for stop in range(1, len(word) + 1):
            for start in range(stop):
                if word[start:stop] in known.pieces:
                    best[stop] = max(best[stop], best[start] + known.pieces[word[start:stop]][0])
        assert sum(scores[i] for i in known.encode(word)) == pytest.approx(best[-1])


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_ledger_policies_and_ablations(documents, empty, texts):
    entries = quality.ledger(documents).cache()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {row["doc_id"]: row for row in entries.collect()}
    assert {i: tuple(row[name] for name in names) for i, row in rows.items()} == {i: measured(t) for i, t in texts.items()}
    kept = {row["doc_id"] for row in quality.keep(documents).select("doc_id", "words").where("words = 'clash'").collect()}
    bits = quality.mask(quality.STANDARD)
    assert kept == {i for i, row in rows.items() if not row["failed"] & bits} and 2 not in kept and 9 in kept
    worth = {row["rule"]: (row["failed"], row["failed_alone"]) for row in quality.ablations(entries, quality.STANDARD).collect()}
    for i, rule in enumerate(quality.rules()):
        failed = [row["failed"] for row in rows.values() if row["failed"] >> i & 1]
        assert worth[rule.name] == (len(failed), failed.count(1 << i))
    assert quality.keep(empty).count() == 0


def fingerprint(text: str | None, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_of_whole_texts(documents, empty, texts):
    found = {row["doc_id"]: row["fingerprint"] % 2**64 for row in simhash.fingerprints(documents, 4).collect()}
    assert found == {i: fingerprint(text, 4) for i, text in texts.items()}
    classes = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(documents, 4, 4).collect()}
    assert classes[10] == 9 and classes[1] == classes[2] == 0
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_one_of_each_near_duplicate_stays(documents):
    twice = documents.union(documents.where("doc_id = 9"))
    kept = [row["doc_id"] for row in simhash.one_of_each(twice, 4, 4).collect()]
    assert kept.count(9) == 1 and 10 not in kept and 11 in kept


def test_a_text_is_not_lost_with_a_copy_that_shares_its_id(spark):
    one, other = prose(1, 60), prose(2, 60)
    documents = spark.createDataFrame([(1, one), (5, one), (5, other), (6, one)], "doc_id long, text string")
    assert sorted(row["doc_id"] for row in simhash.one_of_each(documents, 4, 4).collect()) == [1, 5]


def test_language_of_held_out_texts(spark, empty):
    """Two invented languages that differ in their syllables."""
    pick = random.Random(3)
    syllables = {"aa": ["the", "ing", "er", "on"], "bb": ["eau", "que", "oi", "ment"]}
    rows = [(i, " ".join("".join(pick.choices(syllables[lang], k=2)) for _ in range(30)), lang, None, None)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    model = language.train(documents.where(~language.held_out()))
    found = language.predict(documents.where(language.held_out()), model).collect()
    assert found[0].asDict().keys() == {*documents.columns, "lang_pred", "score"} and len(found[0]) == len(documents.columns) + 1
    assert found and all(row["lang"] == row["lang_pred"] and 0.5 < row["score"] <= 1 for row in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ## 4"), (4, "theing" * 3000), (5, "½ ² Ⅷ")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict(odd, model).collect()} == {
        1: "und", 2: "und", 3: "und", 4: "aa", 5: "und"}
    nothing = language.train(empty)
    assert {row["lang_pred"] for row in language.predict(odd, nothing).collect()} == {"und"}
    assert language.keep_certain(documents, model, 0.5).columns == documents.columns


def test_all_cuts_of_a_word_are_summed():
    path = language.vocabulary(None)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not model.is_byte(i)}
    log_p = np.log(np.random.default_rng(1).random((max(known.values()) + 2, 2)))

    def total(word: str) -> np.ndarray:
        if not word:
            return np.ones(2)
        return sum((np.exp(log_p[known[word[:i]]]) * total(word[i:]) for i in range(1, len(word) + 1) if word[:i] in known),
                   np.zeros(2))

    lattice = language.Lattice(["▁the", "▁reader"], path)
    assert np.exp(lattice.totals(lattice.forward(log_p))) == pytest.approx(np.array([total("▁the"), total("▁reader")]))


def test_license_notices_are_found_in_long_texts(spark, empty):
    """Notices at every place of a text, each on a line of its own or inside it."""
    rows, expected = [(0, None), (1, ""), (2, prose(1, 500)), (3, "Released under")], set()
    for i, notice in enumerate(licenses.NOTICES * 8, 4):
        before = prose(i, i % 37)
        rows.append((i, f"{before}\n{notice.text}. {prose(i + 1, 40)}"))
        expected.add((i, notice.license))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert expected <= {(row["doc_id"], row["license"]) for row in found}
    assert {row["doc_id"] for row in found} == {i for i, _ in expected}
    assert licenses.find_notices(empty).count() == 0


def test_license_notices_that_open_a_text_are_found(spark):
    """A notice of one shingle has the fewest chances to be found; what follows it decides."""
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Released under the MIT License "), F.concat_ws(" ", *[F.hex(F.hash("id", F.lit(i))) for i in range(9)])).alias("text"))
    assert licenses.find_notices(documents).count() >= 19_990


def test_short_license_notices_are_found_word_for_word(spark):
    rows = [(1, "All rights reserved."), (2, f"{prose(1, 30)}\n(c) Nobody. ALL RIGHTS\nRESERVED"), (3, "all rights are reserved"),
            (4, "overall rights reserved"), (5, None), (6, "Released under the MIT License. All rights reserved.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["containment"]) for r in licenses.find_notices(documents).collect()}
    assert found == {(1, "proprietary", 1.0), (2, "proprietary", 1.0), (6, "MIT", 1.0), (6, "proprietary", 1.0)}
    only = licenses.find_notices(documents, [licenses.Notice("x", "rights reserved")]).collect()
    assert {(r["doc_id"], r["word"]) for r in only} == {(1, 1), (2, 33), (4, 1), (6, 6)}


def test_shards_are_even_and_gapless(spark, documents, empty, texts):
    copies = spark.range(1000, 1600).select(F.col("id").alias("doc_id"), F.lit("the same text again").alias("text"),
                                            F.lit("en").alias("lang"), F.lit("").alias("words"), F.lit(1).alias("score"))
    rows = sharding.shard_documents(copies.union(documents.where("doc_id <> 8 AND doc_id <> 3")), 4, ["lang", "size"]).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        if row["doc_id"] in texts:
            text = (texts[row["doc_id"]] or "").encode()
            assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == 600 + len(texts) - 2 and sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row["size"] for row in rows)
    assert sharding.shard_documents(empty, 4, ["lang", "size"]).count() == 0
