"""Judge web addresses by site rules first and by a weighted vocabulary after that.

Site rules name a host and a path. The longest rule that fits an address decides.
Where none fits, an Aho-Corasick automaton finds all vocabulary terms of the address
in one pass. A term counts only if it stands between characters that are neither
letters nor digits. One strict term, or several different soft terms, block the address.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = 2
SOFT = 1

#: Soft terms that block an address together.
SOFT_LIMIT = 2

#: Terms that mark adult, gambling and spam sites on their own.
STRICT_TERMS = (
    "adult", "bets", "casino", "escort", "escorts", "hentai", "milf", "nude", "nudes", "phishing", "poker", "porn",
    "porno", "roulette", "sex", "slots", "spam", "viagra", "warez", "xxx",
)

#: Terms that also occur in harmless addresses.
SOFT_TERMS = (
    "bet", "bonus", "cam", "cheap", "click", "coupon", "crack", "deal", "dating", "discount", "farm", "free", "girls",
    "hot", "jackpot", "keygen", "loan", "lottery", "pills", "prize", "promo", "torrent", "win", "winner",
)


@dataclass(frozen=True)
class SiteRule:
    """``host`` stands for itself and all its subdomains, ``path`` for every path that starts with it."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    terms = ahocorasick.Automaton()
    for weight, words in ((SOFT, soft), (STRICT, strict)):
        for word in words:
            terms.add_word(word, (word, weight))
    terms.make_automaton()
    return terms


def term_weights(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> dict[str, int]:
    """The vocabulary terms that stand alone in an address, with their weights."""
    found = {}
    text = url.lower()
    for end, (word, weight) in automaton(strict, soft).iter(text):
        start = end - len(word) + 1
        if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
            found[word] = weight
    return found


def blocked_by_terms(url: Column, strict: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    """Whether one strict or ``SOFT_LIMIT`` soft terms speak against an address; false for null."""

    def judge(urls: pa.Array) -> pa.Array:
        out = []
        for text in urls.to_pylist():
            weights = term_weights(text or "", strict, soft).values()
            out.append(STRICT in weights or sum(w == SOFT for w in weights) >= SOFT_LIMIT)
        return pa.array(out, pa.bool_())

    return F.arrow_udf(judge, "boolean")(url)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def filter_urls(
    pages: DataFrame,
    rules: tuple[SiteRule, ...] = SITE_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``; other columns are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    letters A-Z in lower case; the path from there to ``?`` or ``#``. Both are empty
    for a null address or one without ``://``. ``rule`` is null where no rule fits.
    Of fitting rules with equal length the first in ``rules`` decides. Repeated
    pages get a row each, and an empty table gives none.
    """
    known = F.coalesce(F.col("url"), F.lit(""))
    has_host = F.locate("://", known) > 0
    parts = pages.select(
        "page_id",
        "url",
        F.when(has_host, lower_ascii(F.regexp_extract(known, "(?s)^.*?://([^/?#]*)", 1))).otherwise("").alias("host"),
        F.when(has_host, F.regexp_extract(known, "(?s)^.*?://[^/?#]*([^?#]*)", 1)).otherwise("").alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, F.lit(r.name)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    by_terms = F.when(blocked_by_terms(F.col("url"), strict, soft), "block").otherwise("allow")
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"))
