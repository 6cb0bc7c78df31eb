"""Column functions, keyed dedup, surrogate keys, load modes and checks on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import keys
from starloom.functions.timeparts import (
    calendar_parts,
    epoch_ms_seconds,
    parse_compact_datetime,
    sas_date,
    stay_duration,
)
from starloom.functions.values import int_or_null, split_token, text_to_bigint, whole_number
from starloom.operators import loads
from starloom.operators.dedup import first_by_key, last_by_key


def test_sas_dates_drop_the_fraction_toward_zero(spark):
    df = spark.createDataFrame([(20545.9,), (-1.5,), (None,)], "d double")
    got = [r[0] for r in df.select(sas_date("d")).collect()]
    assert got == [dt.datetime(2016, 4, 1), dt.datetime(1959, 12, 31), None]


def test_stay_duration_keeps_negatives_and_nulls(spark):
    df = spark.createDataFrame([(20550.0, None), (20550.0, 20548.0)], "arr double, dep double")
    assert [r[0] for r in df.select(stay_duration("dep", "arr")).collect()] == [None, -2.0]


def test_hash_key_of_session_and_second(spark):
    df = spark.createDataFrame(
        [(139, dt.datetime(2018, 11, 1, 21, 1, 46)), (None, dt.datetime(2018, 11, 1, 21, 1, 46))], "s bigint, t timestamp"
    )
    got = [r[0] for r in df.select(keys.hash_key("s", "t")).collect()]
    assert got == ["e30eb65b5ce5534fed9764a7996916ec", None]


def test_whole_number_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(218.5,), (218.49,), (-0.5,), (None,)], "x double")
    got = [None if r[0] is None else int(r[0]) for r in df.select(whole_number("x")).collect()]
    assert got == [219, 218, -1, None]


def test_user_ids_must_be_integers(spark):
    df = spark.createDataFrame([("10",), ("",), ("10.0",), ("x7",), (None,)], "u string")
    assert [r[0] for r in df.select(int_or_null("u")).collect()] == [10, None, None, None, None]


def test_population_text_reads_through_double(spark):
    df = spark.createDataFrame([("1200",), ("1200.0",), ("",), (None,)], "p string")
    assert [r[0] for r in df.select(text_to_bigint("p")).collect()] == [1200, 1200, None, None]


def test_calendar_parts_iso_week_and_weekday_conventions(spark):
    df = spark.createDataFrame([(1541289600500,), (1546214400000,)], "ts long").select(
        epoch_ms_seconds("ts").alias("t")
    )
    sunday = df.select(*calendar_parts("t", "monday0"), F.dayofweek("t").alias("d1"))
    rows = sunday.collect()
    # 2018-11-04 is a Sunday; 2018-12-31 is in ISO week 1 of calendar year 2018.
    assert rows[0]["weekday"] == 6 and rows[0]["d1"] == 1
    assert (rows[1]["week"], rows[1]["year"]) == (1, 2018)
    assert df.select(*calendar_parts("t", "sunday0")).first()["weekday"] == 0
    assert df.select(*calendar_parts("t", "sunday1")).first()["weekday"] == 1


def test_first_and_last_by_key_keep_null_key_group(spark):
    df = spark.createDataFrame(
        [(1, "a", 2), (1, "b", 1), (None, "c", 5), (None, "d", 3)], "k int, v string, o int"
    )
    first = {r.k: r.v for r in first_by_key(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in last_by_key(df, ["k"], ["o"]).collect()}
    assert first == {1: "b", None: "d"}
    assert last == {1: "a", None: "c"}


def _ids(df, order):
    return [tuple(r) for r in keys.serial_key(df, order, "id").orderBy("id").collect()]


def test_serial_key_is_dense_in_order_with_copies_consecutive(spark):
    rows = [("f2", 5, "x"), ("f1", 9, "y"), ("f1", 3, "z"), ("f1", 3, "z"), ("f3", 1, "w")]
    df = spark.createDataFrame(rows, "f string, t int, v string").repartition(3)
    got = _ids(df, ["f", "t"])
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]
    assert [r[1:] for r in got] == [("f1", 3, "z"), ("f1", 3, "z"), ("f1", 9, "y"), ("f2", 5, "x"), ("f3", 1, "w")]


def test_serial_key_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    one = _ids(df.coalesce(1), ["a", "b"])
    many = _ids(df.repartition(7), ["a", "b"])
    assert one == many
    assert [r[0] for r in one] == list(range(1, 501))


def test_serial_key_keeps_a_hot_row_dense_and_spread(spark):
    rows = [("hot", 1)] * 3000 + [("cold", 2), ("cold", 0)]
    df = spark.createDataFrame(rows, "v string, o int").repartition(4)
    # Keep small range partitions apart so the spread is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = keys.serial_key(df, ["o"], "id", start=10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = got.orderBy("id").collect()
    assert [r.id for r in ordered] == list(range(10, 3012))
    assert [r.v for r in ordered] == ["cold"] + ["hot"] * 3000 + ["cold"]
    spread = got.where("v = 'hot'").groupBy(F.spark_partition_id()).count().count()
    assert spread > 1


def test_insert_ignore_and_last_wins(spark):
    stored = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b", 1), (1, "c", 2), (2, "d", 1)], "k int, v string, o int")
    ignored = sorted(tuple(r) for r in loads.insert_ignore(stored, batch, ["k"], ["o"]).collect())
    replaced = sorted(tuple(r) for r in loads.upsert_last_wins(stored, batch, ["k"], ["o"]).collect())
    assert ignored == [(1, "a"), (2, "d")]
    assert replaced == [(1, "c"), (2, "d")]


def test_append_dedup_collapses_stored_duplicates(spark):
    stored = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    assert loads.insert_ignore(stored, empty.withColumn("o", F.lit(1)), ["k"], ["o"]).count() == 2
    assert loads.append_dedup(stored, empty, ["k"]).count() == 1
    batch = spark.createDataFrame([(1, "z"), (None, "n1"), (None, "n2")], "k int, v string")
    merged = loads.append_dedup(stored.limit(1), batch, ["k"]).collect()
    assert sorted((r.k is None, r.v) for r in merged)[0] == (False, "a")
    assert sum(1 for r in merged if r.k is None) == 1


def test_upsert_first_last_matches_one_pass(spark):
    stored = spark.createDataFrame([(7, "Kim", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(7, "Kimberly", "paid", 5), (8, "Lee", "free", 1), (8, "Leo", "paid", 2)], "id int, name string, level string, o int")
    got = sorted(tuple(r) for r in loads.upsert_first_last(stored, batch, ["id"], ["name"], ["level"], ["o"]).collect())
    assert got == [(7, "Kim", "paid"), (8, "Lee", "paid")]


def test_constrained_rows_name_the_first_broken_rule(spark):
    df = spark.createDataFrame([(None, None), ("a", None), ("a", "b")], "x string, y string")
    rules = [("null_x", F.col("x").isNotNull()), ("null_y", F.col("y").isNotNull())]
    assert [r.reason for r in loads.constrained_rows(df, rules).collect()] == ["null_x", "null_y", None]


def test_compact_datetimes_and_tokens(spark):
    df = spark.createDataFrame([("20181101213546", "20181101", "'AAA' = 'CITY, ST'")], "t string, d string, line string")
    row = df.select(
        parse_compact_datetime("t").alias("ts"),
        parse_compact_datetime("d", "yyyyMMdd").alias("day"),
        split_token("line", "'", 4).alias("label"),
    ).first()
    assert row.ts == dt.datetime(2018, 11, 1, 21, 35, 46) and row.day == dt.date(2018, 11, 1)
    assert row.label == "CITY, ST"


def test_serial_ids_are_stored_compressed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "work_dir", lambda _, name: f"{tmp_path}/{name}")
    rows = spark.range(20_000).selectExpr("id AS n", "repeat('the same agent ', 20) AS agent")
    numbered = keys.serial_key(rows, ["n"], "id")
    assert numbered.where("id = n + 1").count() == 20_000
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < stored < 1_000_000  # of 6 MB of text
