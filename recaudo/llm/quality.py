"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied to its bits.

``ledger`` stores for each document what was measured and one bit for every rule it fails.
A policy names a version and the rules that count in it, so a new policy, or the question what a
rule is worth, needs the ledger alone and not the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8


class Rule(NamedTuple):
    """``fails`` is a condition on the measured columns; its place in the list is its bit."""

    name: str
    fails: Column


class Policy(NamedTuple):
    version: str
    rules: Sequence[str]


def rules() -> list[Rule]:
    """The rules in bit order. Add new ones at the end: stored bits keep their meaning."""
    words = F.col("n_words")
    return [
        Rule("few_words", words < 20),
        Rule("repeated_passages", 100 * F.col("n_repeat_words") > 30 * words),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule("many_symbols", 100 * F.col("n_symbols") > 5 * F.col("word_chars")),
        Rule("short_words", F.col("word_chars") < 2 * words),
        Rule("long_words", F.col("word_chars") > 15 * words),
        Rule("stuttering", 100 * F.col("n_stutters") > 20 * words),
    ]


BASE = Policy("base", ["few_words", "repeated_passages"])
STANDARD = Policy("1", ["few_words", "repeated_passages", "repeated_lines", "many_symbols", "short_words", "long_words",
                        "stuttering"])


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    def covered(places: Column) -> Column:
        widths = F.transform(places, lambda at, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(places, i + 1) - at, F.lit(REPEAT_WORDS))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeated(ordered: Column) -> Column:
        found = F.filter(ordered, lambda w, i: (F.get(ordered, i + 1)["hash"] == w["hash"])
                         | (F.when(i > 0, F.get(ordered, i - 1)["hash"]) == w["hash"]))
        return _with(F.sort_array(F.transform(found, lambda w: w["at"])), covered)

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(ordered, repeated))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WORDS)]))
    return F.when(F.size(words) > REPEAT_WORDS, _with(hashes, counted)).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, of whole texts; a null text counts as empty.

    * n_words, word_chars: words (runs without white space) and their characters
    * n_symbols: characters among ``# * $ % & | < >``
    * n_lines, n_dup_lines: lines with a word, and those equal to an earlier line
    * n_stutters: words equal to the word before them
    * n_repeat_words: words in eight-word windows that the text holds twice or more
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
                             F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda word, i: F.when(i > 0, F.get("words", i - 1)) == word)).cast("long").alias(
            "n_stutters"),
        _with(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"))


def ledger(documents: DataFrame, checks: Sequence[Rule] | None = None) -> DataFrame:
    """``measure`` with ``failed``: bit i is set where rule i fails (at most 63 rules)."""
    bits = [F.when(rule.fails, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, rule in enumerate(checks or rules())]
    return measure(documents).withColumn("failed", sum(bits[1:], bits[0]))


def mask(policy: Policy, checks: Sequence[Rule] | None = None) -> int:
    """The bits of the rules that count in ``policy``."""
    places = {rule.name: i for i, rule in enumerate(checks or rules())}
    return sum(1 << places[name] for name in policy.rules)


def passes(policy: Policy, checks: Sequence[Rule] | None = None) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, checks))) == 0


def ablations(entries: DataFrame, policy: Policy, checks: Sequence[Rule] | None = None) -> DataFrame:
    """What each rule of ``policy`` is worth: rule, documents that fail it, and documents that fail it alone.

    The latter would be kept if the rule were dropped. Rows with equal bits are counted first, so one
    small row for each pattern of bits is left to compare with the rules.
    """
    all_bits = F.lit(mask(policy, checks))
    patterns = entries.groupBy(F.col("failed").bitwiseAND(all_bits).alias("bits")).agg(F.count("*").alias("n"))
    places = {rule.name: i for i, rule in enumerate(checks or rules())}
    own = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << places[name]).cast("long").alias("bit"))
                              for name in policy.rules]))
    return (patterns.withColumn("own", own).groupBy("own.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("own.bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("own.bit"), F.col("n"))), F.lit(0)).alias("failed_alone")))


def keep(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``documents`` that pass ``policy``, with all their columns.

    Rows travel along as a struct, so texts are neither joined nor moved. The choice is made by an
    ``explode`` of nothing or one row: a filter would be pushed below the measures and repeat them.
    """
    entries = ledger(documents.select(F.struct("*").alias("doc_id"), "text"))
    return entries.select(F.explode(F.when(passes(policy), F.array("doc_id"))).alias("row")).select("row.*")
