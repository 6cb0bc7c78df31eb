"""Verdicts on web addresses. All of them are made up."""

from __future__ import annotations

import pytest

from starloom.llm import addresses, queries
from starloom.llm.addresses import Rule


def verdicts(spark, urls, rules=(), **kwargs):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").coalesce(1)
    return [tuple(r)[1:5] for r in addresses.judge_addresses(pages, rules, **kwargs).orderBy("page_id").collect()]


def test_the_longest_fitting_rule_decides(spark):
    found = verdicts(
        spark,
        [
            "http://a.Example.NET/en/1?x#y", "http://example.net/de/", "https://net/", "http://subnet/en/", "http://example.com/de/a",
            "http://example.com/de", "http://example.org/fr/", "http://casino.org/fr/", "http://a.net", "http://a.net?b/c", None, "", "a.net/en/", "x://y://net/",
        ],
        queries.PAGE_RULES,
    )
    assert found == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/", "net/", "block"),
        ("net", "/", "net/", "block"),
        ("subnet", "/en/", None, "allow"),
        ("example.com", "/de/a", "example.com/de/", "block"),
        ("example.com", "/de", None, "allow"),
        ("example.org", "/fr/", "org/fr/", "allow"),
        ("casino.org", "/fr/", "org/fr/", "allow"),
        ("a.net", "", None, "allow"),
        ("a.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("y:", "//net/", None, "allow"),
    ]


def test_rules_of_several_hosts_and_paths():
    rules = addresses.Rules([Rule("block", "b.c"), Rule("allow", "a.b.c", "/x"), Rule("allow", "c", "/x/long/path/"), Rule("block", "b.c", "/x/y")])
    assert rules.find("a.b.c", "/x") == ("allow", "a.b.c", "/x")
    assert rules.find("z.b.c", "/x/y/z") == ("block", "b.c", "/x/y")
    assert rules.find("a.b.c", "/x/long/path/1") == ("allow", "c", "/x/long/path/")
    assert rules.find("a.b.c", "") is None and rules.find("", "/") is None


@pytest.mark.parametrize(
    ("url", "verdict"),
    [
        ("http://my-casino.example.org/", "block"),
        ("http://casinoville.example.org/", "allow"),  # no whole word
        ("http://a.org/free_%62ets", "block"),
        ("http://a.org/free/and/bets", "allow"),  # one soft term
        ("http://a.org/poker/poker", "allow"),  # the same one twice
        ("http://a.org/poker/slots", "block"),
        ("http://essex.org/sussex/sextant", "allow"),
        ("http://a.org/?q=casino", "allow"),
        ("http://a.org/PORN", "block"),
    ],
)
def test_vocabulary(spark, url, verdict):
    assert verdicts(spark, [url])[0][3] == verdict


def test_terms_against_a_search_for_each():
    strict, soft = ["ab", "b c", "é"], ["a", "c", "bc", "ab", ""]
    vocabulary = addresses.Vocabulary(strict, soft)
    for text in ("ab", "a-b.c", "ab_c", "É/bc/a", "abc", "", "a a a", "b c b c"):
        words = addresses.Vocabulary.words(text)
        hard = sum(f" {t} " in words for t in strict)
        assert vocabulary.count(text) == (hard, sum(f" {t} " in words for t in soft if t and t not in strict))


def test_no_rules_no_terms_no_pages(spark):
    assert verdicts(spark, ["http://casino.org/"], strict=[], soft=[]) == [("casino.org", "/", None, "allow")]
    assert addresses.judge_addresses(spark.createDataFrame([], "page_id string, url string")).count() == 0
