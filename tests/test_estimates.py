"""Estimates against exact figures: sliding weeks from sketches, and effects on stays."""

from __future__ import annotations

import datetime
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from starloom import queries as Q
from starloom.plans import effects, summaries
from starloom.sources import RawTables


def test_sliding_weeks(spark, mid_dir, duck_mid):
    plays = duck_mid.execute("SELECT CAST(epoch_ms(ts) AS DATE), userId, length FROM listen_log WHERE page = 'NextSong'").fetchall()
    found = Q.active_listeners(spark, mid_dir).collect()
    assert {r.day for r in found} == {p[0] for p in plays}
    for r in found:
        week, month = ([p for p in plays if 0 <= (r.day - p[0]).days < n] for n in (7, 30))
        assert r.plays_7d == len(week)
        for estimate, of in ((r.listeners_7d, week), (r.listeners_30d, month)):
            exact = len({p[1] for p in of if p[1]})
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
        lengths = sorted(p[2] for p in week if p[2] is not None)
        assert bisect_left(lengths, r.median_length_7d) <= 0.52 * len(lengths) >= len(lengths) - bisect_right(lengths, r.median_length_7d)


def test_a_file_loaded_again_replaces_its_summaries(spark, scratch):
    rows = [("NextSong", "1", 86_400_000 * 10, None, "a"), ("NextSong", "", 86_400_000 * 11, 5.0, "b"), ("Home", "2", 86_400_000 * 12, None, "b")]
    log = spark.createDataFrame(rows, "page string, userId string, ts bigint, length double, source_file string")
    for part in (log, log.where("source_file = 'b'")):
        summaries.store_daily_summaries(part, f"{scratch}/summaries")
    found = summaries.active_listeners(spark.read.parquet(f"{scratch}/summaries")).orderBy("day").collect()
    day = datetime.date(1970, 1, 11)
    assert [tuple(r) for r in found] == [(day, 1, 1, 1, None), (day + datetime.timedelta(1), 2, 1, 1, 5.0)]


@pytest.mark.parametrize("penalty", [1.0, 30.0])
def test_stay_effects_are_the_minimum(spark, small_dir, penalty):
    arrivals = RawTables(spark, small_dir).arrival_records
    found = {(r.factor, r.value): r for r in effects.stay_effects(arrivals, penalty).collect()}
    known = effects.one_per_traveller(arrivals, effects.STAY_ORDER).where("depdate - arrdate is not null").collect()

    def value(r, f):
        v = r[effects.FACTORS[f]]
        return str(int(v)) if isinstance(v, float) else v

    names = [("base", None), *sorted({(f, value(r, f)) for r in known for f in effects.EFFECT_FACTORS}, key=str)]
    x = np.zeros((len(known), len(names)))
    x[:, 0] = 1
    for i, r in enumerate(known):
        for f in effects.EFFECT_FACTORS:
            x[i, names.index((f, value(r, f)))] = 1
    stay = np.array([r.depdate - r.arrdate for r in known])
    exact = np.linalg.solve(x.T @ x + np.diag([0.0, *[penalty] * (len(names) - 1)]), x.T @ stay)
    assert set(found) == set(names)
    for name, effect, count in zip(names, exact, x.sum(axis=0)):
        assert found[name].effect_days == pytest.approx(effect, abs=0.001) and found[name].travellers == count
    assert effects.stay_effects(arrivals.where("false")).count() == 0
