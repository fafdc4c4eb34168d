"""Filtering pages by their addresses.

Path rules decide first.  Other addresses are searched for a weighted
vocabulary with one Aho-Corasick automaton: one strict term rejects a page,
soft terms only if several different ones occur.  Terms count as whole words,
so that a harmless name containing one is not rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PathRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


PATH_RULES = (
    PathRule("allow", "org", "/"),
    PathRule("block", "example.org", "/es/"),
    PathRule("block", "example.org", "/en/1"),
    PathRule("allow", "com", "/fr/"),
    PathRule("block", "com", "/de/"),
)

#: Terms that reject an address on their own.
STRICT_TERMS = ("porn", "porno", "pornhub", "xxx", "hentai", "milf", "camgirls", "sexcam", "spam", "malware", "phishing", "warez", "keygen")
#: Terms of which several different ones reject an address.
SOFT_TERMS = (
    "sex", "sexy", "nude", "adult", "erotic", "escort", "dating", "casino", "poker", "betting", "jackpot", "slots",
    "viagra", "cialis", "pills", "torrent", "crack", "serial", "replica", "cheap", "loans", "payday", "clickbait",
)
SOFT_HITS = 2

RESULT = "page_id long, host string, path string, rule string, verdict string, strict_hits int, soft_hits int"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.encode().lower().decode(), slash + path


def path_rule(host: str, path: str, rules: tuple[PathRule, ...] = PATH_RULES) -> PathRule | None:
    """The longest rule that fits, if any."""
    fits = [x for x in rules if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
    return max(fits, key=lambda x: len(x.name), default=None)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in (*soft, *strict):
        found.add_word(term, (term, term in strict))
    found.make_automaton()
    return found


def term_hits(url: str | None, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> tuple[int, int]:
    """Numbers of different strict and soft terms standing in ``url`` as whole words."""
    text = (url or "").lower()
    hits = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        start = end - len(term) + 1
        if not text[start - 1 : start].isalnum() and not text[end + 1 : end + 2].isalnum():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def judge_urls(
    pages: DataFrame,
    rules: tuple[PathRule, ...] = PATH_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
) -> DataFrame:
    """Host, path, rule and verdict of every page's ``url``.

    Returns one row per row of ``pages``.  The verdict is that of the longest
    path rule that fits; without one, ``block`` on one strict term or on
    ``SOFT_HITS`` different soft ones, else ``allow``.  A null address has an
    empty host and path and is allowed.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = path_rule(host, path, rules)
                n_strict, n_soft = term_hits(url, strict, soft)
                verdict = rule.verdict if rule else "block" if n_strict or n_soft >= SOFT_HITS else "allow"
                rows.append((host, path, rule and rule.name, verdict, n_strict, n_soft))
            columns = [list(x) for x in zip(*rows)] or [[]] * 6
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            arrays = [batch.column(0), *(pa.array(x, kind) for x, kind in zip(columns, kinds))]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(judge, RESULT)


def judge_urls_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
