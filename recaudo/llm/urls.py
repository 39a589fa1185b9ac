"""URL filter: explicit rules first, then the reputation that a host's own pages have earned.

A host with few judged pages says little about itself. Its share of bad pages is therefore drawn
towards that of its registered domain, the domain's towards its suffix's, and the suffix's towards
that of all pages. How strongly is learned from how much the shares differ at each level.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labels under a two-letter country suffix that belong to the suffix, as in example.co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]

#: Words that name an unwanted kind of page where they stand alone in a host or path: gambling, adult
#: content, medicines sold without prescription, junk and pirated software, advertising servers.
UNWANTED_WORDS = [
    "bet", "bets", "betting", "casino", "casinos", "gambling", "jackpot", "poker", "roulette",
    "adult", "escort", "escorts", "porn", "porno", "sex", "xxx",
    "cialis", "pills", "viagra",
    "cracks", "keygen", "malware", "phishing", "spam", "warez",
    "ads", "adserver", "adservice", "popunder",
]


class Rule(NamedTuple):
    """``pattern`` is a host and the start of a path: ``example.com/ads/``. It holds for subdomains too."""

    verdict: str
    pattern: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null url or one without ``://``."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], string.ascii_uppercase, string.ascii_lowercase), found[1]


def names_unwanted(host: Column, path: Column) -> Column:
    """Whether one of ``UNWANTED_WORDS`` stands in the host or path, between characters that are no letters."""
    return F.concat_ws("/", host, path).rlike(rf"(?i)(?<!\p{{L}})({'|'.join(UNWANTED_WORDS)})(?!\p{{L}})")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of verdict and pattern, or null."""
    fits = F.lit(None).cast("struct<verdict:string,pattern:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.pattern)):
        name, slash, start = rule.pattern.partition("/")
        own = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fits = F.when(own, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(fits)
    return fits


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host. An address in digits is its own domain and suffix."""
    labels = F.split(host, r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2), F.lit("")).isin(
        SECOND_LEVEL)
    deep = F.when(country, 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    digits = host.rlike(r"^[0-9.:\[\]]*$")
    return F.when(digits, host).otherwise(last(deep + 1)), F.when(digits, host).otherwise(last(deep))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Posterior of the share of bad pages in each group: adds ``weight`` (of the prior, in pages) and ``share``.

    ``groups`` has pages, bad and prior, the share expected from the level above. If shares were
    the same all over a level, bad pages would scatter around the prior as in coin tosses. The scatter
    beyond that gives the correlation within a group, and so the weight of a beta prior. A group counts
    in it by its pages and not by their pairs, so one large group does not decide for all others.
    """
    n, spread = F.col("pages"), F.col("prior") * (1 - F.col("prior"))
    scatter = F.pow(F.col("bad") - n * F.col("prior"), 2) / (n * spread)
    excess = F.sum(F.when(n > 0, scatter - 1)) / F.nullif(F.sum(F.when(n > 0, n - 1)), F.lit(0))
    alike = F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(0.001)), F.lit(0.999))
    weight = groups.agg((1 / alike - 1).alias("weight"))
    return groups.crossJoin(F.broadcast(weight)).withColumn(
        "share", (F.col("weight") * F.col("prior") + F.col("bad")) / (F.col("weight") + n))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """For each host: pages, bad, share and deviation of the posterior share of bad pages.

    ``outcomes`` has host and bad (boolean; null for a page that nobody judged). It is summed up to
    one row a host first; everything after works on these rows, and each level above on fewer.
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad")).select(
        "host", "pages", "bad", domain.alias("domain"), suffix.alias("suffix"))
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    overall = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("pages"), F.lit(0)) + 2)).alias("prior"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).crossJoin(F.broadcast(overall)))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums).join(
        suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    own = _shrunk(hosts.join(domains.select("domain", "suffix", F.col("share").alias("prior")), ["domain", "suffix"]))
    share = F.col("share")
    return own.select("host", "pages", "bad", "share",
                      F.sqrt(share * (1 - share) / (F.col("weight") + F.col("pages") + 1)).alias("deviation"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], most_bad: float, certainty: float = 1.645) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every page.

    Where no rule fits, a host is blocked if its share of bad pages exceeds ``most_bad`` even at the
    lower end of what its pages leave possible (``certainty`` deviations down). ``outcomes`` has host
    and bad; a host that it lacks is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    bad = host_reputation(outcomes).select("host", (F.col("share") - certainty * F.col("deviation") > most_bad).alias("bad"))
    earned = F.when(F.coalesce("bad", F.lit(False)), "block").otherwise("allow")
    return parts.join(bad, "host", "left").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("_rule.pattern").alias("rule"),
        F.coalesce("_rule.verdict", earned).alias("verdict"))
