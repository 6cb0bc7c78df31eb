"""Value changes between consecutive rows, checked against a brute-force count."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from starloom import queries as Q
from starloom.operators.sequences import value_changes
from tests.helpers import plan_text

SCHEMA = T.StructType(
    [
        T.StructField("user", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("level", T.StringType()),
    ]
)
PAIRS = {"upgrades": ("free", "paid"), "downgrades": ("paid", "free")}


def brute_force(rows):
    """Sort each user's rows, drop adjacent repeats, walk the levels."""
    out = {}
    for user in {r[0] for r in rows}:
        seq = sorted({(r[1], r[2], r[3]) for r in rows if r[0] == user}, key=lambda r: (r[0], r[1]))
        levels = [r[2] for r in seq]
        steps = list(zip(levels, levels[1:]))
        out[user] = (
            len(seq),
            sum(a != b for a, b in steps),
            sum((a, b) == ("free", "paid") for a, b in steps),
            sum((a, b) == ("paid", "free") for a, b in steps),
            levels[0],
            levels[-1],
        )
    return out


def build_rows(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # One hot user holds most rows, with level flips and runs of copies.
    level = "free"
    for i in range(400):
        if rng.random() < 0.1:
            level = "paid" if level == "free" else "free"
        row = (1, 1000 + i, i % 5, level)
        rows.extend([row] * rng.choice([1, 1, 1, 4]))
    # Small users, one with a single play, one with a NULL level in the middle.
    for user in range(2, 12):
        for i in range(rng.randint(1, 6)):
            rows.append((user, 5000 + i, 0, rng.choice(["free", "paid"])))
    rows += [(20, 1, 0, "free"), (20, 2, 0, None), (20, 3, 0, None), (20, 4, 0, "paid")]
    rng.shuffle(rows)
    return rows


def run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = value_changes(df, "user", ["ts", "item"], "level", ["ts", "item"], PAIRS)
    return {
        r.user: (r.rows, r.changes, r.upgrades, r.downgrades, r.first_value, r.last_value) for r in got.collect()
    }


def test_matches_brute_force_across_tiny_batches(spark):
    rows = build_rows()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = run(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == brute_force(rows)


def test_matches_brute_force_with_default_batches(spark):
    rows = build_rows(seed=11)
    assert run(spark, rows) == brute_force(rows)


def test_null_levels_count_as_changes_once(spark):
    got = run(spark, [(20, 1, 0, "free"), (20, 2, 0, None), (20, 3, 0, None), (20, 4, 0, "paid")])
    assert got == {20: (4, 2, 0, 0, "free", "paid")}


def test_plan_shuffles_rows_once_by_range(spark, small_dir):
    plan = plan_text(Q.level_change_counts(spark, small_dir))
    assert plan.count("rangepartitioning(") == 1
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "EqualTo(page,NextSong)" in plan


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(0, 6),
            st.integers(0, 1),
            st.sampled_from(["free", "paid", None]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_random_sequences_match_brute_force(spark, drawn):
    # Rows sharing (user, ts, item) are copies, as the log promises.
    level_of = {}
    rows = []
    for user, ts, item, level in drawn:
        rows.append((user, ts, item, level_of.setdefault((user, ts, item), level)))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = run(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == brute_force(rows)


def test_null_keys_and_null_identity_values(spark):
    rows = [(1, 1, None, "free"), (1, 2, 3, "paid"), (1, 3, None, "paid"), (None, 1, 1, "free"), (None, 2, 2, "paid")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = run(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {1: (3, 1, 1, 0, "free", "paid"), None: (2, 1, 1, 0, "free", "paid")}
