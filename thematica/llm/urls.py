"""Judges web addresses by host and path rules, then by their vocabulary.

Terms are found with an Aho-Corasick automaton and count only where they stand
between characters that are not letters.  One strict term, or several
different soft ones, reject an address.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that mark an address as unwanted by themselves.
STRICT_TERMS = ("casino", "porn", "porno", "xxx", "viagra", "cialis", "hentai", "escorts", "camgirls", "malware",
                "phishing", "warez", "spam")
# Terms that are harmless alone but telling in combination.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "deals",
              "discount", "farm", "free", "gambling", "jackpot", "loan", "loans", "lottery", "nude", "pharmacy",
              "pills", "poker", "popup", "prize", "replica", "sex", "sexy", "slots", "torrent", "track", "tracker",
              "tracking", "win", "winner")
SOFT_TO_REJECT = 2

# Only A-Z change case in a host.
HOST_CASE = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host with all its subdomains and to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path) of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if mark else ""
    host, slash, path = rest.partition("/")
    return host.translate(HOST_CASE), slash + path


class UrlJudge:
    def __init__(self, rules: tuple[UrlRule, ...] = (), strict: tuple[str, ...] = STRICT_TERMS,
                 soft: tuple[str, ...] = SOFT_TERMS, soft_to_reject: int = SOFT_TO_REJECT):
        self.by_host: dict[str, list[UrlRule]] = {}
        for rule in sorted(rules, key=lambda r: -len(str(r))):
            self.by_host.setdefault(rule.host, []).append(rule)
        self.soft_to_reject = soft_to_reject
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_to_reject, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits."""
        fitting = []
        while host:
            fitting += [r for r in self.by_host.get(host, ()) if path.startswith(r.path)][:1]
            host = host.partition(".")[2]
        return max(fitting, key=lambda r: len(str(r)), default=None)

    def weight(self, url: str) -> int:
        """Summed weight of the different terms in an address; a strict one weighs enough to reject."""
        url = url.lower()
        found = {}
        for last, (term, weight) in self.terms.iter(url):
            first = last - len(term) + 1
            if not url[first - 1:first].isalpha() and not url[last + 1:last + 2].isalpha():
                found[term] = weight
        return sum(found.values())

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        """(host, path, rule, verdict)"""
        host, path = split_url(url)
        if rule := self.rule(host, path):
            return host, path, str(rule), rule.verdict
        return host, path, None, "block" if self.weight(url or "") >= self.soft_to_reject else "allow"


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = ()) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    The longest rule that fits an address decides; the vocabulary decides
    about the others.  A null address has no host and is allowed.
    Repeated rows are judged each.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules)
        for batch in batches:
            rows = [judge.judge(url) for url in batch.column(1).to_pylist()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                ["page_id", "host", "path", "rule", "verdict"])

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return source.mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")
