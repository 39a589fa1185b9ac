"""Find licence notices in texts: MinHash bands over overlapping windows, then exact containment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
#: Shingles in a window, and how far the next one starts. Every shingle lies in two windows, so the first one starts before the text.
WINDOW, STEP = 4, 2
#: A notice of one shingle is a window's minimum in a given band with a chance of 0.42, counting both
#: windows, so 20 bands miss it with a chance of 2 in 100,000. Longer notices have more chances.
BANDS = 20


class Notice(NamedTuple):
    license: str
    text: str


#: Common licence notices by SPDX identifier.
NOTICES = [
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Notice("MIT", "Released under the MIT License"),
    Notice("MIT", "Licensed under the MIT License"),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    Notice("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    Notice("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    Notice("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation"),
    Notice("LGPL", "licensed under the GNU Lesser General Public License"),
    Notice("AGPL-3.0", "licensed under the GNU Affero General Public License"),
    Notice("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0"),
    Notice("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    Notice("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    Notice("CC", "This work is licensed under a Creative Commons"),
    Notice("CC0-1.0", "dedicated to the public domain under CC0"),
    Notice("proprietary", "All rights reserved. No part of this publication may be reproduced"),
    Notice("proprietary", "All rights reserved"),
]


def spaced_words(text: Column) -> Column:
    """The words of a text, letters and digits in lower case, with a space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def shingles(text: Column) -> Column:
    """Hashes of each run of five words; words are letters and digits in lower case. Null or short texts have none."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def hashes(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))

    return F.coalesce(F.transform(F.array(words), hashes)[0], F.array().cast("array<bigint>"))


def _band_keys() -> list[int]:
    """One mask a band, spread over the range of hashes; a band orders hashes by their value under its mask."""
    step = (1 << 64) // BANDS
    return [i * step + step // 3 - (1 << 63) for i in range(BANDS)]


def find_phrases(documents: DataFrame, phrases: Sequence[tuple[str, str]]) -> DataFrame:
    """doc_id, license, containment and word of each text that holds a phrase, given as (license, spaced words)."""
    text = F.col("words")
    places = [F.when(text.contains(phrase), F.struct(
        F.lit(license).alias("license"), F.lit(1.0).alias("containment"),
        (F.size(F.split(F.substring_index(text, phrase, 1), " ")) - 1).alias("word"))) for license, phrase in phrases]
    return documents.select("doc_id", spaced_words(F.col("text")).alias("words")).select(
        "doc_id", F.explode(F.array_compact(F.array(*places))).alias("place")).select("doc_id", "place.*")


def find_notices(documents: DataFrame, notices: Sequence[Notice] = NOTICES, contained: float = 0.8) -> DataFrame:
    """doc_id, license, containment and word (where its first window starts) for each licence found in a text.

    A window is a candidate for a notice if they agree in the smallest shingle of a band. The notice
    counts as found where the text around the window holds at least ``contained`` of its shingles, and
    no other notice fits better there (versions of a licence differ in a word or two).
    A notice of fewer than five words is a single shingle, so it is looked up as it stands; it says too
    little to rule out another notice beside it.
    Notices are a parameter, so their table is small by design; they need a word at least.
    ``documents`` may have any other columns; rows with an equal doc_id count as one document.
    """
    session: SparkSession = documents.sparkSession
    rows = session.createDataFrame([(i, *notice) for i, notice in enumerate(notices)],
                                    "notice int, license string, text string").select(
        "notice", "license", shingles(F.col("text")).alias("own"), spaced_words(F.col("text")).alias("words")).collect()
    if empty := [row["license"] for row in rows if not row["words"].strip()]:
        raise ValueError(f"notices without a word: {empty}")
    parts = []
    if short := [(row["license"], row["words"]) for row in rows if not row["own"]]:
        parts.append(find_phrases(documents, short))
    if long := [(row["notice"], row["license"], row["own"]) for row in rows if row["own"]]:
        parts.append(find_passages(documents, long, contained))
    return reduce(DataFrame.unionByName, parts).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("word").alias("word"))


def find_passages(documents: DataFrame, known: Sequence[tuple[int, str, list[int]]], contained: float) -> DataFrame:
    """doc_id, license, containment and word of each window around which a text holds a notice.

    Notices are given as (number, license, shingles).
    """
    session: SparkSession = documents.sparkSession
    minima = [(i, notice, min(h ^ key for h in own)) for notice, _, own in known for i, key in enumerate(_band_keys())]
    templates = session.createDataFrame(list(known), "notice int, license string, own array<bigint>")
    bands = session.createDataFrame(minima, "band int, notice int, least bigint")

    # A window agrees with a notice in a band only if it holds the notice's smallest shingle of that band.
    smallest = F.array(*[F.lit(h) for h in sorted({m ^ _band_keys()[band] for band, _, m in minima})])
    texts = documents.select("doc_id", shingles(F.col("text")).alias("hashes")).where(F.arrays_overlap("hashes", smallest))
    windows = texts.select("doc_id", "hashes", F.explode(F.sequence(F.lit(-STEP), F.size("hashes") - 1, F.lit(STEP))).alias("at"))
    inside = [F.get("hashes", F.col("at") + i) for i in range(WINDOW)]
    least = [F.least(*[h.bitwiseXOR(F.lit(key)) for h in inside]) for key in _band_keys()]
    hit = F.lit(False)
    for i, value in enumerate(least):
        hit = hit | value.isin(sorted({m for band, _, m in minima if band == i}))
    longest = max(len(own) for _, _, own in known)
    start = F.greatest(F.col("at") - longest, F.lit(0))
    candidates = windows.where(hit).select(
        "doc_id", "at", F.slice("hashes", start + 1, 2 * longest + WINDOW).alias("around"),
        F.posexplode(F.array(*least)).alias("band", "least"))
    share = F.size(F.array_intersect("own", "around")) / F.size(F.array_distinct("own"))
    found = (candidates.join(F.broadcast(bands), ["band", "least"]).join(F.broadcast(templates), "notice")
             .withColumn("containment", share).where(F.col("containment") >= contained)
             .groupBy("doc_id", "at", "license").agg(F.max("containment").alias("containment")))
    near = Window.partitionBy("doc_id").orderBy("at").rangeBetween(-WINDOW, WINDOW)
    return found.withColumn("_best", F.max("containment").over(near)).where("containment = _best").select(
        "doc_id", "license", "containment", F.greatest("at", F.lit(0)).alias("word"))
