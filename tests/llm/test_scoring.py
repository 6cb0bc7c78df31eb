"""Likelihood scores with the settings that are used when none are given."""

from __future__ import annotations

import numpy as np

from starloom.llm import scoring


def test_every_character_has_a_code_of_its_own():
    codes = [bytes(c[c > 0]) for c in scoring.symbol_codes(5000)]
    assert len(set(codes)) == 5000 and max(max(c) for c in codes) < scoring.SYMBOLS
    starts = {c[0] for c in codes if len(c) == 1}
    assert all(c[0] not in starts for c in codes if len(c) > 1)


def test_gibberish_in_a_rare_script_scores_below_text(spark):
    """Made-up texts: most in Latin letters, a few in Greek ones, one of which is shuffled."""
    latin = "the quick brown fox jumps over the lazy dog, while (some) 12 vexed judges: watch; \"it\" - from a quiet box! " * 10
    rare = "".join(chr(c) for c in range(0xE0, 0xFF) if c != 0xF7) * 60
    greek = "καιτοπαιδιειδετηθαλασσακαιτοβουνο" * 25
    shuffled = "".join(np.random.default_rng(0).permutation(list(greek)))
    rows = [(i, latin) for i in range(80)] + [(i, rare) for i in range(80, 120)] + [(i, greek) for i in range(120, 125)] + [(130, shuffled)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = {r.doc_id: r for r in scoring.score_documents(table).collect()}
    assert found[120].n_chars == len(greek)
    assert found[120].mean_log_likelihood > found[130].mean_log_likelihood + 1


def test_the_default_rounds_train_on_every_position():
    import inspect

    given = {k: p.default for k, p in inspect.signature(scoring.score_documents).parameters.items()}
    seen = np.zeros(10_000 + scoring.STRETCH, dtype=int)
    for turn in range(given["rounds"]):
        for start in scoring.training_starts(10_000, turn, given["share"]):
            seen[start : start + scoring.STRETCH] += 1
    assert (seen[scoring.SIDE : 10_000] == 1).all()
