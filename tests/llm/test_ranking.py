"""Ranked documents against a score for every pair, on built rows."""

from __future__ import annotations

import collections
import math
import re

import numpy as np
import pytest

from starloom.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_ranking(docs, items, k):
    held = [(i, t, sum(t.values())) for i, t in ((i, terms(text)) for i, text in docs) if t]
    count, length = len(held), sum(n for *_, n in held)
    holding = collections.Counter(t for _, of, _ in held for t in of)
    rows = []
    for item, text in items:
        scores = []
        for doc, of, n in held:
            norm = 100 - 25 + 25 * n * count // length
            weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) for t in terms(text)}
            scores.append((-sum(m * weights[t] * (10**9 * of[t] // (1000 * of[t] + 12 * norm)) for t, m in terms(text).items()), doc))
        rows += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(rows)


def made_up(seed, count, longest):
    """Texts over a few words, so that terms are shared and scores tie."""
    random = np.random.default_rng(seed)
    pool = ["the", "The", "é", "x1", "don't", "a-b", "ß", "word", "日本", "...", "of", "more", "É"]
    return [" ".join(random.choice(pool, random.integers(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("queries_at_once", [512, 4])
def test_best_documents(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(ranking, "SCORES_AT_ONCE", 400)  # few documents at once
    docs = [*enumerate(made_up(1, 300, 30)), *((i, "the same copy") for i in range(300, 400)), (400, None), (401, ""), (402, "? !")]
    items = [*enumerate(made_up(2, 12, 9)), (20, None), (21, "absent"), (22, "the the copy")]
    docs_table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    items_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranking.rank_documents(docs_table, items_table, 7, queries_at_once)
    assert sorted(tuple(r) for r in found.collect()) == brute_ranking(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranking.rank_documents(docs, items).collect()] == [("i", 1, 1)]
    assert ranking.rank_documents(docs.where("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.where("false")).count() == 0


def test_shared_sums_add_up():
    for seed in range(30):
        random = np.random.default_rng(seed)
        queries = [collections.Counter(random.integers(0, 12, random.integers(0, 15)).tolist()) for _ in range(random.integers(1, 20))]
        of_term = random.integers(0, 1000, (12, 5))
        sums = ranking.SharedSums(queries)
        want = [sum((of_term[t] * n for t, n in q.items()), np.zeros(5, int)) for q in queries]
        assert (sums.scores(of_term) == np.array(want)).all()


def test_what_queries_share_is_added_up_once():
    common = collections.Counter(range(20))
    queries = [common + collections.Counter([20 + i, 30 + i % 2]) for i in range(8)]
    sums = ranking.SharedSums(queries)
    additions = sum(map(len, sums.steps)) + len(sums.parts) - len(queries)
    assert len(sums.terms) == 30 and additions < 20 < sum(map(len, queries))
