"""Judge web addresses by rules for hosts and by a weighted vocabulary.

A rule blocks or allows a host with all its subdomains, or a part of it. What
no rule decides is judged by the words of the address. An Aho-Corasick
automaton finds all terms of the vocabulary in one pass; only whole words
count, so "Essex" holds no "sex". A strict term rejects an address alone, soft
ones only if several different ones occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words of pornography, gambling, unlicensed medicine, credit and download traps, and link spam.
#: Any characters but letters and digits may part the words of a phrase.
STRICT_TERMS = (
    "adserver", "buy pills", "camgirls", "casino", "casinos", "cheap meds", "cheap pills", "cialis", "escorts", "free bets",
    "free spins", "hentai", "keygen", "link farm", "online betting", "payday loan", "payday loans", "porn", "porno",
    "pornstars", "sexcam", "sexcams", "spam farm", "sportsbook", "viagra", "warez", "xxx",
)
#: Words that such addresses often hold, and some good ones too.
SOFT_TERMS = (
    "ads", "adult", "banner", "bet", "bets", "betting", "bonus", "cam", "cams", "clicks", "crack", "dating", "erotic", "gambling",
    "girls", "jackpot", "loans", "lottery", "meds", "nude", "pharmacy", "pills", "poker", "popup", "replica", "sex", "sexy",
    "slots", "spam", "torrent", "track", "tracker", "tracking", "webcam", "win", "x",
)

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BETWEEN = re.compile(r"[\W_]+")


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for ``host``, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class Rules:
    """The longest rule that fits an address, found by the host's suffixes."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: len(r.path), reverse=True):
            self.by_host.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        best, size = None, -1
        while host:
            for rule in self.by_host.get(host, ()):
                if path.startswith(rule.path):
                    if len(host) + len(rule.path) > size:
                        best, size = rule, len(host) + len(rule.path)
                    break
            host = host.partition(".")[2]
        return best


class Vocabulary:
    """Counts the different strict and soft terms of a text."""

    def __init__(self, strict: Sequence[str], soft: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in enumerate((soft, strict)):  # a term of both kinds is strict
            for term in terms:
                words = self.words(term)
                if words.strip():
                    self.automaton.add_word(words, (words, kind))
        if len(self.automaton):
            self.automaton.make_automaton()

    @staticmethod
    def words(text: str) -> str:
        """Lower-case words, each between two spaces."""
        return _BETWEEN.sub(" ", f" {text.lower()} ")

    def count(self, text: str) -> tuple[int, int]:
        if not len(self.automaton):
            return 0, 0
        # The spaces around a term are part of it: they are its boundaries.
        found = {value for _, value in self.automaton.iter(self.words(text))}
        strict = sum(kind for _, kind in found)
        return strict, len(found) - strict


def address_parts(url: str | None) -> tuple[str, str]:
    """Host in lower-case ASCII letters, and path; both empty without a "://"."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def judge_addresses(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """page_id, host, path, rule, verdict, strict_terms and soft_terms of every page's ``url``.

    The longest fitting rule gives the verdict; ``rule`` shows it as host and
    path. Where ``rule`` is null, the verdict is "block" if host and path,
    percent-decoded, hold a strict term or at least ``soft_limit`` different
    soft ones, else "allow". The last columns count both kinds. What follows a
    "?" or "#" is left out: it often tells what a reader looked for elsewhere.

    Null addresses and those without "://" have an empty host and path, fit no
    rule, and are allowed; repeated rows come back as often; other columns are ignored; an empty table gives no rows. Rules and
    terms are sent to every task.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocabulary = Rules(rules), Vocabulary(strict, soft)

        def of(url: str | None) -> tuple:
            host, path = address_parts(url)
            rule = known.find(host, path)
            hard, mild = vocabulary.count(unquote(f"{host}{path}"))
            if rule:
                return host, path, rule.host + rule.path, rule.verdict, hard, mild
            return host, path, None, "block" if hard or mild >= soft_limit else "allow", hard, mild

        names = ["host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
        kinds = [pa.string()] * 4 + [pa.int32()] * 2
        for batch in batches:
            judged = list(zip(*map(of, batch.column(1).to_pylist()))) or [()] * len(names)
            columns = [pa.array(c, k) for c, k in zip(judged, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["page_id", *names])

    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"
    )
