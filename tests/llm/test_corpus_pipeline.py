"""Stages of the corpus pipeline on small built rows. All texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
ENGLISH = "the cat and the dog went with this hat to that house, and they were there when it rained on them"
FRENCH = "le chat et les chiens sont dans une maison avec des enfants qui jouent pour la premiere fois"
DUTCH = "het is een mooie dag en wij gaan met de fiets naar zee omdat het weer zo goed is vandaag"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), 0.5) for i, t, lang, s in rows], SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.collect())


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None, "a"), (2, "12 !", None, "a"), (3, None, None, "a"), (4, "γη", None, "a")]
    assert ids(corpus_pipeline.keep_known_languages(spark, table(spark, rows), "")) == [1, 4]


def test_documents_go_for_their_predicted_language(spark):
    rows = [(1, ENGLISH, "en", "a"), (2, FRENCH, "fr", "a"), (3, DUTCH, "nl", "a"), (4, DUTCH[:60], "en", "a"), (5, ENGLISH[:50], None, "a")]
    docs = table(spark, [*rows, (6, "γη και θαλασσα", None, "a"), (7, None, "en", "a"), (8, "12", "fr", "a")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert ids(kept) == [1, 2, 5] and kept.columns == docs.columns and {r.score for r in kept.collect()} == {0.5}
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "", wanted=("nl",))) == [3, 4]


def test_one_of_each_group_of_near_copies_stays(spark):
    words = [f"w{i}" for i in np.random.default_rng(0).integers(0, 500, 5000)]
    near = " ".join([*words[:100], "new", *words[101:]])
    rows = [(5, " ".join(words), "en", "a"), (3, near, "en", "b"), (3, near, "en", "b"), (9, ENGLISH, None, None), (10, None, None, None), (11, "", None, None)]
    docs = table(spark, rows).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert ids(kept) == [3, 9, 10] and kept.columns == docs.columns


def test_identifiers_are_hidden_and_measured_again(spark):
    docs = table(spark, [(1, "mail ann@example.com", "en", "a"), (2, None, "en", "a"), (3, "plain", "en", "a")])
    found = {r.doc_id: r for r in corpus_pipeline.hide_identifiers(spark, docs, "").collect()}
    assert re.fullmatch(r"mail user-\w{16}@example\.invalid", found[1].text) and found[1].n_chars == len(found[1].text)
    assert found[2].text is None and found[3].text == "plain"


def test_mixing_repeats_the_heavier_source(spark):
    docs = table(spark, [(i, "one two three four", "en", "ab"[i % 2]) for i in range(20)] + [(30, None, "en", "a")])
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    words = {s: sum(len(r.text.split()) for r in found if r.source == s) for s in "ab"}
    assert words == {"a": 80, "b": 40} and {r.doc_id for r in found if r.source == "a"} == set(range(0, 20, 2))


def test_all_stages_in_a_row(spark, scratch):
    random = np.random.default_rng(1)
    texts = [" ".join(random.permutation((ENGLISH if i % 2 else FRENCH).split() * 3)) for i in range(30)]
    rows = [(i, t, ("fr", "en")[i % 2], "abc"[i % 3]) for i, t in enumerate(texts)] + [(40, texts[0], "fr", "a"), (41, None, None, None), (42, "12", "en", "a")]
    table(spark, rows).write.parquet(f"{scratch}/pipeline/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{scratch}/pipeline").collect()
    assert {p.doc_id for p in pieces} <= set(range(30)) and len({p.doc_id for p in pieces}) >= 20
    assert all(len(p.tokens) == 4 * p.length for p in pieces)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, stage):
    assert stage[1](spark, spark.createDataFrame([], SCHEMA), "").count() == 0
