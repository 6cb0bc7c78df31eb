"""Runs of repeated words against brute force, on built rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from starloom.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, min_words, min_periods):
    found = set()
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if j > i and length >= max(min_words, min_periods * p) and not smaller:
                found.add((i, length, p))
            i = max(j, i + 1)
    return found


def cases(count):
    for seed in range(count):
        random = np.random.default_rng(seed)
        text = random.integers(0, random.integers(1, 5), random.integers(1, 40))
        again = np.tile(random.integers(0, 3, random.integers(1, 7)), random.integers(1, 7))
        yield np.concatenate([text[:7], again, text[7:]])


def test_longest_lyndon_words():
    for text in cases(200):
        words = text.tolist()
        ends = [next((k for k in range(i + 1, len(words)) if words[k:] < words[i:]), len(words)) for i in range(len(words))]
        assert (periods.lyndon_lengths(text) + np.arange(len(words))).tolist() == ends


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (3, 3), (2, 2)])
def test_runs_of_words(min_words, min_periods):
    for text in cases(300):
        assert periods.runs_of(text, min_words, min_periods) == brute_runs(text.tolist(), min_words, min_periods)


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (4, 2)])
def test_runs_of_documents(spark, monkeypatch, min_words, min_periods):
    rows = [(i, " \n"[i % 2].join(f"w{w}" for w in text), "x") for i, text in enumerate(cases(60))]
    rows += [(60, None, "x"), (61, "", "x"), (62, " \t ", "x"), (62, " \t ", "x"), (63, "one", "x"), (64, "é " * 50_000, "x"), (None, "a b " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(2)
    found = periods.find_runs(docs, min_words, min_periods).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        words = WORD.findall(texts[r.doc_id] or "")
        want = {(0, 50_000, 1)} if r.doc_id == 64 else brute_runs(words, min_words, min_periods)
        assert [tuple(x) for x in r.runs] == sorted(want, key=lambda x: (x[0], x[2])) and r.n_words == len(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts_next_to_each_other_stay_apart(spark):
    docs = spark.createDataFrame([(i, "a b a b") for i in range(8)], "doc_id long, text string").coalesce(1)
    assert all(r.runs == [] and r.collapsed_text == "a b a b" for r in periods.find_runs(docs).collect())
    assert periods.find_runs(docs.where("false")).count() == 0
