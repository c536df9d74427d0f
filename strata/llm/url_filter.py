"""Judge URLs by host rules and by a weighted vocabulary of unwanted terms.

One Aho-Corasick automaton finds every vocabulary term in a URL in a single
pass. A hit counts only when the characters next to it are not letters, so
``sex`` is found in ``my-sex-site`` and not in ``essex``. One strict term, or
several different soft terms, block the URL. Explicit host rules come first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote_plus

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Terms of which one is enough to block a URL.
STRICT_TERMS = (
    "bdsm", "camgirl", "camgirls", "escort", "escorts", "fetish", "hardcore", "hentai", "milf", "nude", "nudes",
    "porn", "porno", "pornography", "sex", "sexcam", "viagra", "cialis", "warez", "xxx", "spam", "keygen", "cracked",
)
#: Terms that block a URL only together with other soft terms.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "casino", "cash", "cheap", "coupon", "crack", "dating", "discount", "drugs",
    "farm", "free", "gambling", "girls", "hot", "jackpot", "loan", "loans", "meds", "payday", "pharmacy", "pills",
    "poker", "prize", "replica", "slots", "torrent", "win", "winner",
)


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, below a path; written ``host/path``."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as a struct of pattern and verdict; NULL if none fits."""
    out = F.when(F.lit(False), F.struct(F.lit("").alias("pattern"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path)), reverse=True):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = out.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict")))
    return out


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for strong, terms in ((False, soft), (True, strict)):
        for term in terms:
            found.add_word(term, (strong, term))
    found.make_automaton()
    return found


def term_hits(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand in a URL as words of their own."""
    text = unquote_plus(url or "").lower()
    hits = set()
    for end, (strong, term) in _automaton(strict, soft).iter(text):
        begin = end - len(term) + 1
        if not text[max(begin - 1, 0) : begin].isalpha() and not text[end + 1 : end + 2].isalpha():
            hits.add((strong, term))
    strong = sum(x[0] for x in hits)
    return strong, len(hits) - strong


def judge_urls(
    pages: DataFrame,
    rules: Sequence[HostRule] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict, strict_hits and soft_hits.

    The longest fitting rule decides. Without one, a URL is blocked for one
    strict term or for ``soft_limit`` different soft terms. A NULL URL, or one
    without ``://``, has an empty host and path and is judged by its terms
    alone, so NULL is allowed. Repeated rows are judged one by one, and other
    columns of ``pages`` are not read.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            yield pd.DataFrame([term_hits(u, strict, soft) for u in urls], columns=["strict_hits", "soft_hits"])

    url = F.col(url_column)
    judged = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"), hits(url).alias("hits"))
    judged = judged.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("hits.strict_hits") > 0) | (F.col("hits.soft_hits") >= soft_limit), BLOCK).otherwise(ALLOW)
    return judged.select(
        id_column,
        "host",
        "path",
        F.col("fit.pattern").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_terms).alias("verdict"),
        "hits.strict_hits",
        "hits.soft_hits",
    )
