"""Raw file formats in, quoted CSV and bucketed tables out, on small files the tests write."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import sinks
from starloom.jobs.travel import travel_star_job
from starloom.plans import travel
from starloom.sources import (
    copy_json_auto,
    copy_json_paths,
    read_csv_inferred,
    read_demographics,
    read_event_csv,
    read_label_lines,
    read_log_events,
    read_parquet_partition,
    read_song_records,
)
from tests.helpers import plan_text


def _fresh(scratch: str) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=scratch)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up song records, log lines and export rows for these tests.
SONG_A = {"num_songs": 1, "artist_id": "ARX1", "artist_latitude": None, "artist_longitude": None,
          "artist_location": "", "artist_name": "Zoë", "song_id": "SOX1", "title": "Ünder ", "duration": 218.5, "year": 0}
SONG_B = dict(SONG_A, song_id="SOX2", title="Other", duration=100.0, artist_location=None)


def test_song_records_one_object_per_file_at_any_depth(spark, scratch):
    root = _fresh(scratch)
    _write(f"{root}/song_data/A/B/C/one.json", json.dumps(SONG_A, indent=2))
    _write(f"{root}/song_data/A/two.json", json.dumps(SONG_B, indent=2))
    rows = {r.song_id: r for r in read_song_records(spark, f"{root}/song_data").collect()}
    assert set(rows) == {"SOX1", "SOX2"}
    assert rows["SOX1"].title == "Ünder " and rows["SOX1"].artist_location == ""
    assert rows["SOX1"].source_file.endswith("song_data/A/B/C/one.json")


def test_log_lines_with_quoted_or_empty_user_ids(spark, scratch):
    root = _fresh(scratch)
    lines = [
        {"ts": 1541105830796, "userId": "39", "page": "NextSong", "sessionId": 38, "itemInSession": 0},
        {"ts": 1541105830797, "userId": "", "page": "Home", "sessionId": 38, "itemInSession": 1},
    ]
    _write(f"{root}/log_data/2018/11/2018-11-01-events.json", "\n".join(json.dumps(x) for x in lines))
    rows = read_log_events(spark, f"{root}/log_data").orderBy("itemInSession").collect()
    assert [r.userId for r in rows] == ["39", ""]
    assert rows[0].sessionId == 38 and rows[0].ts == 1541105830796


def test_copy_json_auto_and_json_paths(spark, scratch):
    root = _fresh(scratch)
    _write(f"{root}/in/a.json", json.dumps({"b": "7", "a": "x"}) + "\n" + json.dumps({"a": "y"}))
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    auto = sorted(tuple(r) for r in copy_json_auto(spark, f"{root}/in", schema).collect())
    assert auto == [("x", 7), ("y", None)]
    by_path = copy_json_paths(spark, f"{root}/in", ["$.a", "$.b"], schema).collect()
    assert sorted(tuple(r) for r in by_path) == [("x", 7), ("y", None)]


EXPORT = (
    "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,"
    "sessionId,song,status,ts,userId\n"
    '"  Spaced  ",Logged In,Ann,F,0,Lee,245.77,free,"Town, ST",PUT,NextSong,1.5253805403E12,338,'
    '"Say ""Hi"", now",200,1541106106796,10\n'
    ",Logged In,Ann,F,1,Lee,,free,\"Town, ST\",GET,Home,1.5253805403E12,338,,200,1541106106797,10\n"
)


def test_event_csv_keeps_spaces_quotes_and_empty_fields(spark, scratch):
    root = _fresh(scratch)
    _write(f"{root}/event_data/day1/2018-11-01-events.csv", EXPORT)
    rows = read_event_csv(spark, f"{root}/event_data").orderBy("itemInSession").collect()
    assert rows[0].artist == "  Spaced  " and rows[0].song == 'Say "Hi", now'
    assert rows[1].artist == "" and rows[1].length == "" and rows[1].song == ""


def test_quoted_csv_round_trip(spark, scratch):
    root = _fresh(scratch)
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([('  say "x", y  ', ""), ("plain", None)], schema)
    sinks.csv_quote_all(df, f"{root}/out")
    text = "".join(open(os.path.join(f"{root}/out", f), encoding="utf-8").read() for f in sorted(os.listdir(f"{root}/out")) if f.endswith(".csv"))
    assert '"  say ""x"", y  "' in text and text.startswith('"a","b"')
    back = sorted(tuple(r) for r in sinks.read_quoted_csv(spark, f"{root}/out", schema).collect())
    assert back == sorted([('  say "x", y  ', ""), ("plain", None)])


def test_quoted_csv_keeps_line_breaks_and_the_null_marker(spark, scratch):
    root = _fresh(scratch)
    rows = [("two\nlines", 1), ("\\N", 2), ("\\\\N", 3), ("", 4), (None, 5), ("\\", 6), ('\n"\\"', None)]
    df = spark.createDataFrame(rows, "a string, b int")
    sinks.csv_quote_all(df, f"{root}/out")
    back = [tuple(r) for r in sinks.read_quoted_csv(spark, f"{root}/out", df.schema).collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)


# Made-up label-file lines: a header, a repeated code, a padded label with no comma.
LABELS = "\n".join(
    ["/* header */"] * 303
    + ["   'AAA' = 'SPRINGFIELD, ZZ  '", "   'BBB'\t=\t'NOCOMMA   '", "   'AAA' = 'LATER, ZZ'", "no quotes here"]
    + ["'CCC' = 'INSIDE, ZZ'"] * 655
    + ["'CCC' = 'OUTSIDE, ZZ'"] * 40
)


def test_label_file_port_section(spark, scratch):
    root = _fresh(scratch)
    _write(f"{root}/labels.txt", LABELS)
    lines = read_label_lines(spark, f"{root}/labels.txt")
    assert lines.where("line_no = 304").first().line == "   'AAA' = 'SPRINGFIELD, ZZ  '"
    got = {r.city_code: r.city_name for r in travel.port_city_labels(lines).collect()}
    assert got["AAA"] == "LATER" and got["BBB"] == "NOCOMMA   "
    # Lines 308..962 are inside the port section; the lines after 962 are not.
    assert got["CCC"] == "INSIDE"


def test_demographics_semicolon_csv(spark, scratch):
    root = _fresh(scratch)
    header = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
    _write(f"{root}/demo.csv", header + "\nSilver Spring;Maryland;33.8;40601;41862;82463;1562;30908;2.6;MD;Hispanic or Latino;25924\n")
    row = read_demographics(spark, f"{root}/demo.csv").first()
    assert (row.city, row.state_code, row.average_household_size) == ("Silver Spring", "MD", "2.6")


def test_travel_job_reads_raw_files_and_checks_keys(spark, scratch, small_dir):
    root = _fresh(scratch)
    _write(f"{root}/labels.txt", LABELS)
    header = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"
    _write(f"{root}/demo.csv", header + "\nSpringfield;Zed;30.0;1;2;3;4;5;2.5;ZZ;White;3\n")
    counts = travel_star_job(
        spark, f"{small_dir}/arrival_records.parquet", f"{root}/labels.txt", f"{root}/demo.csv", f"{root}/out"
    )
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got["dim_location"] == 1 and got["fact_immigration"] > 0
    fact = spark.read.parquet(f"{root}/out/fact_immigration")
    assert "city_code" in fact.columns


def test_bucketed_table_prunes_to_one_bucket(spark, scratch):
    root = _fresh(scratch)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucket_case LOCATION '{root}/ns'")
    df = spark.range(0, 1000).selectExpr("id AS k", "id % 7 AS v")
    table = sinks.bucketed_table(df, "bucket_case.t", f"{root}/t", ["k"], ["v"], 8)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = plan_text(table.where("k = 5"))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in plan
    assert table.where("k = 5").first().v == 5


def test_bucketed_table_splits_a_frequent_key(spark, scratch):
    root = _fresh(scratch)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hot_case LOCATION '{root}/ns'")
    df = spark.range(0, 400_000, 1, 8).selectExpr("if(id % 2 = 0, 1, id) AS k", "uuid() AS v")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        table = sinks.bucketed_table(df, "hot_case.t", f"{root}/t", ["k"], ["v"], 8)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert table.where("k = 1").select(F.input_file_name()).distinct().count() > 1
    assert table.count() == 400_000


def test_inferred_csv_and_one_partition_scan(spark, scratch):
    root = _fresh(scratch)
    _write(f"{root}/sample.csv", "id,score,name\n1,2.5,a\n2,3.0,b\n")
    inferred = read_csv_inferred(spark, f"{root}/sample.csv")
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]
    spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string").write.partitionBy("k").parquet(f"{root}/t")
    one = read_parquet_partition(spark, f"{root}/t", k=2)
    assert [tuple(r) for r in one.collect()] == [("y", 2)]

def test_tiny_folders_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(200).select("id", (F.col("id") % 100).alias("folder"))
    sinks.parquet_partitioned(rows, f"{scratch}/tiny", ["folder"], tiny_folders=True)
    stored = spark.read.parquet(f"{scratch}/tiny")
    tasks = {f.rsplit("/", 1)[1] for f in stored.inputFiles()}
    assert stored.count() == 200 and len(stored.inputFiles()) == 100 and len(tasks) > 8
