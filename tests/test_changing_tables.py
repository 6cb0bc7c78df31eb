"""Stored tables that later deliveries change, on small built rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.jobs import travel as travel_jobs
from starloom.plans import matching, versions
from starloom.sources import json_lines
from starloom.sources.schemas import ARRIVAL_RECORD
from tests.helpers import plan_text

SCHEMA = T.StructType([T.StructField("Id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("size", T.DecimalType(18, 0))])


def test_broken_lines_are_set_aside(spark, scratch):
    # Made-up lines, some deliberately broken.
    good = ['{"size":2.5,"Id":1,"name":" a ","other":9}', '{"name":null}', '{"id":7}']
    bad = ['{"Id":1', '{"Id":"x"}', '{"size":"big"}', "[1]", "text", ""]
    lines = spark.createDataFrame([(v, "f") for v in good + bad], "value string, source_file string")
    at = f"{scratch}/lines"
    loaded = json_lines.load_typed_lines(lines, SCHEMA, f"{at}/staged", f"{at}/bad", max_errors=6)
    assert sorted(map(str, (tuple(r) for r in loaded.collect()))) == sorted(["(1, ' a ', Decimal('3'))", "(None, None, None)", "(None, None, None)"])
    reasons = {r.value: r.reason for r in spark.read.parquet(f"{at}/bad").collect()}
    assert set(reasons) == set(bad) and reasons['{"Id":"x"}'] == "value of Id" and reasons["text"] == "no JSON object"
    with pytest.raises(json_lines.TooManyRejected):
        json_lines.load_typed_lines(lines.where("value != '{\"id\":7}'"), SCHEMA, f"{at}/staged", f"{at}/bad", max_errors=5)
    assert spark.read.parquet(f"{at}/staged").count() == 3


def test_a_line_is_parsed_once_however_many_columns_it_fills(spark):
    lines = spark.range(2).selectExpr("CAST(id AS STRING) AS value", "'f' AS source_file")
    for kept in ("reason is null", "reason is not null"):
        assert plan_text(json_lines.parse_lines(lines, SCHEMA).where(kept), "simple").count("from_json(") == 1


def test_fields_that_change_their_type(spark, scratch):
    rows = [('{"a":1,"b":"x"}', "f1"), ('{"a":"1","b":null}', "f2"), ('{"a":2.5,"A":true}', "f2")]
    lines = spark.createDataFrame(rows, "value string, source_file string")
    report = json_lines.load_inferred_lines(spark, lines, f"{scratch}/inferred/rows", f"{scratch}/inferred/fields")
    found = {tuple(r)[:4] + (r.changed,) for r in report.collect()}
    assert found == {("a", "number", 2, 2, True), ("a", "text", 1, 1, True), ("b", "text", 1, 1, False), ("A", "boolean", 1, 1, False)}
    stored = spark.read.parquet(f"{scratch}/inferred/rows")
    assert {r["a_2"] for r in stored.collect()} == {"1", "2.5"} and "A" in stored.columns


def test_versions_are_kept_and_added_once(spark, scratch):
    day = datetime.date
    first = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    second = spark.createDataFrame([("a", 2), ("b", None), ("d", 4)], "k string, v int")
    base = f"{scratch}/versions"
    for delivery, valid_from in ((first, day(2016, 1, 1)), (second, day(2017, 1, 1)), (second, day(2017, 1, 1)), (first, day(2016, 1, 1))):
        found = versions.load_versions(base, delivery, ["k"], valid_from)
    want = [("a", 1, 2016), ("a", 2, 2017), ("b", None, 2016), ("c", 3, 2016), ("d", 4, 2017)]
    assert sorted((r.k, r.v, r.valid_from.year) for r in found.collect()) == want


def test_the_closest_record_wins(spark):
    plays = spark.createDataFrame([("A", "t ", 218.49), ("a", "T", 10.0), ("a", "T", 10.0)], "artist string, song string, length double")
    records = [("a", " t", 218.5, "s2"), ("a", "t", 218.5, "s1"), ("a", "t", 219.4, "s0"), ("a", "t", 11.0, "s3"), ("a", "t", 8.9, "s4"), ("b", "t", 10.0, "s5")]
    catalog = spark.createDataFrame([(*r, "x") for r in records], "artist_name string, title string, duration double, song_id string, artist_id string")
    found = {r.length: (r.plays, r.song_id, r.gap) for r in matching.nearest_song_match(plays, catalog).collect()}
    assert found == {218.49: (1, "s1", 0.01), 10.0: (2, "s3", 1.0)}
    assert [r.song_id for r in matching.nearest_song_match(plays, catalog, 0.0).collect()] == [None, None]


def test_a_traveller_whose_port_changes_moves_folders(spark, scratch):
    def delivery(*rows):
        known = spark.createDataFrame(rows, "cicid double, i94port string, depdate double")
        return known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVAL_RECORD])

    at = f"{scratch}/arrivals"
    deliveries = [delivery((1.0, "AAA", None), (2.0, "BBB", 5.0), (3.0, "CCC", None)), delivery((1.0, "BBB", 9.0)), delivery((1.0, "BBB", 9.0))]
    untouched = None
    for i, rows in enumerate(deliveries):
        travel_jobs.update_arrivals(rows, at, f"{scratch}/arrivals-work/{i}")
        files = {r[0] for r in spark.read.parquet(at).where("city_code = 'CCC'").select("_metadata.file_path").collect()}
        assert untouched in (None, files)
        untouched = files
    found = travel_jobs.stored_arrivals(spark, at).select("cicid", "i94port", "depdate").collect()
    assert sorted(map(str, map(tuple, found))) == ["(1.0, 'BBB', 9.0)", "(2.0, 'BBB', 5.0)", "(3.0, 'CCC', None)"]


def test_a_busy_port_is_shared_out_over_tasks(spark):
    stored = spark.range(200).select(F.col("id").cast("double").alias("cicid"), F.lit("AAA").alias("i94port"))
    stored = stored.union(spark.createDataFrame([(900.0, "BBB"), (901.0, None)], "cicid double, i94port string"))
    merged = stored.where("cicid < 10").select("cicid")
    ports = spark.createDataFrame([("AAA",), ("",)], "_port string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = travel_jobs.other_travellers(stored, merged, ports).select("cicid", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.cicid for r in found) == [*map(float, range(10, 200)), 901.0]
    assert len({r.task for r in found if r.cicid < 900}) == 4
