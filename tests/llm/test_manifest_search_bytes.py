"""The Merkle manifest, ranked search and byte-level BPE against plain Python versions, over made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import tempfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from recaudo.llm import byte_pairs, manifest, search

DOCUMENT = "doc_id long, text string, lang string, node int, tree string, score int, part long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def rows():
    """Null, empty and repeated texts, rows without an id or language, rare characters, one endless word, and prose."""
    pick = random.Random(5)
    words = ["alpha", "Beta", "gamma's", "δέλτα", "naïve", "42", "the", "the", "the", "\n\n", "...", "日本語", "x\x85y", "½"]
    texts = [None, "", "  \n ", "THE the The", "THE the The", "a" * 3000, "\U00031350 a࢏1 !౜\x1c b", "only"]
    texts += [" ".join(pick.choices(words, k=pick.randint(1, 300))) for _ in range(90)]
    langs = [None, "en", "en", "en", "fr", "fr", "en", "en"]
    found = [(i, text, langs[i % 8] if i != 11 else "xx", 1, "clash", 2, 3) for i, text in enumerate(texts)]
    return [*found, found[9], (None, "the id is missing", "en", 1, "clash", 2, 3), (None, None, None, 1, "clash", 2, 3)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and the siblings of each leaf, lowest first."""
    below, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            for at in range(start, min(start + 8, len(nodes))):
                for leaf in below[at]:
                    siblings[leaf] += nodes[start:at] + nodes[at + 1:start + 8]
        below = [sum(below[start:start + 8], []) for start in runs]
        nodes = [sha(*nodes[start:start + 8]) for start in runs]
    return nodes[0], siblings


def plain_manifest(rows: list[tuple]) -> Counter:
    trees = {}
    for doc_id, text, lang, *_ in rows:
        leaf = sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, text)))
        trees.setdefault((lang is not None, lang), []).append((doc_id is not None, doc_id or 0, leaf))
    built = [(sorted(trees[lang]), *plain_tree([leaf for *_, leaf in sorted(trees[lang])])) for lang in sorted(trees)]
    root, above = plain_tree([subroot for _, subroot, _ in built])
    return Counter((doc_id if known else None, leaf, subroot, root, sha(*own, *top))
                   for (leaves, subroot, siblings), top in zip(built, above, strict=True)
                   for (known, doc_id, leaf), own in zip(leaves, siblings, strict=True))


def proven(documents):
    digests = documents.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    return manifest.prove(digests, "lang", ["doc_id"], "leaf")


def test_manifest_equals_a_plain_tree(documents, rows):
    found = proven(documents).select("row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")),
                                     manifest.folded(F.col("row.leaf"), F.col("proof"))).collect()
    assert Counter(tuple(row)[:5] for row in found) == plain_manifest(rows)
    assert all(row[5] == row["root"] for row in found)


def test_a_changed_row_leads_to_another_root(documents):
    changed = proven(documents).select("root", manifest.folded(
        manifest.row_digest(F.col("row.doc_id"), F.concat(F.coalesce("row.text", F.lit("")), F.lit("."))), F.col("proof")))
    assert all(root != folded for root, folded in changed.collect())


def test_manifests_of_one_row_and_of_none(documents):
    one = documents.where("doc_id = 7")
    row = proven(one).first()
    assert row["root"] == row["subroot"] == row["row"]["leaf"] and row["proof"] == []
    assert proven(documents.where("false")).collect() == []


def plain_search(documents: list[tuple], items: dict[int, str], most: int) -> set[tuple]:
    held = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in documents]
    n, total = sum(1 for _, own in held if own), sum(sum(own.values()) for _, own in held)
    holding = Counter(term for _, own in held for term in own)
    found = set()
    for item, text in items.items():
        wanted, scores = Counter(TERM.findall(text.translate(LOWER))), []
        for doc_id, own in held:
            longer = 75 + 25 * sum(own.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                        * (10 ** 9 * own[term] // (1000 * own[term] + 12 * longer)) for term, times in wanted.items() if own[term])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return found


ITEMS = {1: "alpha Beta gamma's 42", 2: "Alpha beta gamma 42 naïve", 3: "the the THE only", 4: "δέλτα alpha beta 日本語", 5: "unheard of"}


@pytest.mark.parametrize("at_once", [50_000, 8])
def test_search_equals_scoring_every_document(spark, documents, rows, monkeypatch, at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(search, "SCORES_AT_ONCE", 200)
    items = spark.createDataFrame([*ITEMS.items(), (1, ITEMS[1]), (6, None), (7, " - "), (None, "alpha")], "item_id int, text string")
    found = [tuple(row) for row in search.search(documents, items, 7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search([row[:2] for row in rows], ITEMS, 7)


def test_search_in_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert search.search(documents.where("false"), items).collect() == []
    assert search.search(documents, items.where("false")).collect() == []


def test_shared_sums_add_up_to_every_query():
    queries = {item: Counter(search.terms(text)) for item, text in ITEMS.items()} | {9: Counter(search.terms(ITEMS[2] + " x"))}
    plan = search.share(queries)
    held = [Counter(dict(entries)) for entries in plan.leaves]
    for a, b in plan.sums:
        held.append(held[a] + held[b])
    assert plan.sums
    assert {query: sum((held[i] for i in own), Counter()) for query, own in plan.queries.items()} == queries


def test_byte_pairs_equal_whole_text_encoding_and_decode_exactly(documents, rows, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_BYTES", 5000)
    encode = byte_pairs._encoder(byte_pairs._vocabulary(None)).encode_ordinary
    found = byte_pairs.decode(byte_pairs.encode(documents)).collect()
    assert Counter(map(str, found)) == Counter(str(Row(doc_id=row[0], ids=None, decoded=None) if row[1] is None else Row(
        doc_id=row[0], ids=encode(row[1]), decoded=row[1].encode())) for row in rows)
    assert byte_pairs.decode(byte_pairs.encode(documents.where("false"))).collect() == []


def test_byte_pair_tasks_hand_back_freed_memory(spark, documents, monkeypatch, tmp_path):
    """Spark keeps Python workers after a task, so what they still hold is missing to the next step."""
    folder = str(tmp_path)
    monkeypatch.setattr("recaudo.llm.words.release_memory", lambda: tempfile.mkstemp(dir=folder), raising=False)
    parts = byte_pairs.split_texts(documents, 2)
    parts = spark.createDataFrame(parts.collect(), parts.schema)
    released = [len(os.listdir(folder))]
    for step in (byte_pairs.encode_words(parts.where("slot IS NOT NULL")),
                 byte_pairs.decode(spark.createDataFrame([(1, [5])], "doc_id long, ids array<int>"))):
        step.collect()
        released.append(len(os.listdir(folder)))
    assert 0 < released[0] < released[1] < released[2]


def test_words_split_as_the_encoder_splits_them():
    """Every character next to a letter, a number, a sign and white space, and all orders of difficult ones."""
    encode = byte_pairs._encoder(byte_pairs._vocabulary(None)).encode_ordinary
    pick, points = random.Random(3), [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(chr(i) + pick.choice(["a", "1", "!", " ", ""]) for i in points[start:start + 10_000])
             for start in range(0, len(points), 10_000)]
    difficult = [*"  \n\t''slmdra1½é!", "  ", "re", "ve", "ll", "\x85", "\u3000", "\x1c"]
    texts += ["".join(pick.choices(difficult, k=pick.randint(0, 14))) for _ in range(20_000)]
    words, sizes = byte_pairs.splitter().split(pa.array(texts))
    words, at = words.to_pylist(), 0
    for text, size in zip(texts, sizes, strict=True):
        own, at = words[at:at + size], at + size
        assert "".join(own) == text and [i for word in own for i in encode(word)] == encode(text)


def test_long_texts_split_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", 100)
    text = "it's  a long\n\n text, isn't it? " * 40 + "x" * 900 + " 12 "
    assert "".join(byte_pairs.windows(text, 100)) == text and len(list(byte_pairs.windows(text, 100))) > 5
    found = byte_pairs.encode(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["ids"] == byte_pairs._encoder(byte_pairs._vocabulary(None)).encode_ordinary(text)
