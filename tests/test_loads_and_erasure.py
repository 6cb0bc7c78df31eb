"""Strict arrivals load, erasure, backfill gates, JSON-path staging and the hourly stream, on stored tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.jobs import backfill, erasure, travel
from starloom.operators.relational import UnknownCodes
from starloom.plans import batches, trends
from starloom.session import work_dir
from starloom.sources import RawTables
from starloom.sources.schemas import LOG_EVENT, SONG_RECORD, STAGED_EVENT, with_source_file
from starloom.streaming.hourly import streaming_hourly_activity


def test_arrivals_load_only_with_known_ports(spark, small_dir):
    raw, base = RawTables(spark, small_dir), work_dir(spark, "test-strict")
    arrivals = raw.arrival_records
    known = travel.travel.port_city_labels(raw.port_label_lines).select(F.col("city_code").alias("i94port"))
    good = arrivals.join(known, "i94port", "left_semi").select(*arrivals.columns)
    bad = good.unionByName(good.limit(2).withColumn("i94port", F.concat("i94port", F.lit(" "))))

    def load(rows, **options):
        return travel.strict_arrivals_load(rows, raw.port_label_lines, f"{base}/fact", f"{base}/unknown", **options)

    assert load(good).count() == 0
    stored = spark.read.parquet(f"{base}/fact").count()
    assert stored == good.where("cicid is not null").select("cicid").distinct().count() > 0
    assert load(bad.limit(0).unionByName(bad)).agg(F.sum("records")).first()[0] == 2
    assert spark.read.parquet(f"{base}/fact").count() == stored
    with pytest.raises(UnknownCodes):
        load(bad, raise_error=True)


def test_erased_listeners_stay_erased(spark, small_dir):
    base = work_dir(spark, "test-erasure")
    log = RawTables(spark, small_dir).listen_log
    log.write.parquet(f"{base}/listen_log")
    user = int(log.where("userId <> ''").groupBy("userId").count().orderBy(F.desc("count")).first()[0])
    once, twice = (
        erasure.erase_listeners(spark, {"listen_log": f"{base}/listen_log"}, [user], f"{base}/work{i}").first() for i in range(2)
    )
    assert once.rows_removed == log.where(F.col("userId") == str(user)).count() > 0
    assert once.rows_before == log.count() == once.rows_removed + once.rows_after
    assert (twice.rows_before, twice.rows_removed) == (once.rows_after, 0)


def test_backfill_matches_all_dates_with_songs_read_once(spark):
    base, read = work_dir(spark, "test-backfill"), spark.sparkContext.accumulator(0)
    # Made-up plays of one song, two on each of four dates, and its record.
    days = [dt.date(2018, 11, d) for d in range(1, 5)]
    event = {"artist": "a", "song": "t", "length": 1.4, "page": "NextSong", "userId": "7", "sessionId": 1, "ts": 1541030400000}
    rows = [event | {"source_file": batches.render_log_path(d), "length": n} for d in days for n in (1.4, 9.0)]
    log = spark.createDataFrame(rows, with_source_file(LOG_EVENT))
    record = {"song_id": "S", "artist_id": "A", "title": "t", "artist_name": "a", "duration": 1.0}

    def counted(duration):
        read.add(1)
        return duration

    songs = spark.createDataFrame([record], with_source_file(SONG_RECORD)).withColumn("duration", F.udf(counted, "double")("duration"))
    report = backfill.dated_backfill_job(log, songs, base).collect()
    assert [tuple(r) for r in report] == [(d, 2, 2, int(d == days[0]), int(d == days[0])) for d in days]
    plays = spark.read.parquet(f"{base}/songplays").groupBy("run_date", "song_id").count().collect()
    assert sorted((r["run_date"], r["song_id"] or "", r["count"]) for r in plays) == [(d, s, 1) for d in days for s in ("", "S")]
    assert read.value < len(days)


def test_paths_say_which_field_fills_which_column(spark, tmp_path):
    # Made-up log lines.
    rows = [{"artist": ' "É" ', "song": "", "length": 218.5, "userId": "", "ts": 1541022995796}, {"Artist": "x", "userId": "7", "length": -0.5}]
    (tmp_path / "day.json").write_text("\n".join(map(json.dumps, rows)), encoding="utf-8")
    staging = work_dir(spark, "test-staging")
    first, second = batches.stage_events_by_paths(spark, str(tmp_path), staging).orderBy(F.desc_nulls_last("ts")).collect()
    assert (first.artist, first.song, int(first.length), first.userId, first.ts) == (' "É" ', "", 219, None, 1541022995796)
    assert (second.artist, second.userId, int(second.length)) == (None, 7, -1)
    paths = [f"$.{c}" for c in STAGED_EVENT.names]
    a, b = STAGED_EVENT.names.index("artist"), STAGED_EVENT.names.index("song")
    paths[a], paths[b] = paths[b], paths[a]
    swapped = batches.stage_events_by_paths(spark, str(tmp_path), staging, paths).where("ts is not null").collect()
    assert [(r.artist, r.song) for r in swapped] == [("", ' "É" ')]


def test_hourly_stream_counts_repeated_rows_once(spark, small_dir):
    log = RawTables(spark, small_dir).listen_log
    base = work_dir(spark, "test-hourly")
    for _ in range(2):  # the same rows arrive again, and the stream resumes
        log.write.mode("append").parquet(f"{base}/landing")
        hours = streaming_hourly_activity(spark, f"{base}/landing", f"{base}/hours", f"{base}/checkpoint", "parquet")
        assert hours.agg(F.sum("events")).first()[0] == log.select("sessionId", "itemInSession").distinct().count()
    assert hours.count() == hours.select("hour_start").distinct().count()


def test_a_value_that_returns_is_a_new_version(spark):
    hour = 3_600_000
    plays = [(0, "free"), (1, "free"), (hour, "free"), (hour + 1, "paid"), (3 * hour, "free"), (3 * hour, "free")]
    rows = [("5", "NextSong", ts, 1, i, "f", "A", "B", None, level) for i, (ts, level) in enumerate(plays)]
    cols = "userId string, page string, ts long, sessionId long, itemInSession int, source_file string, " \
           "firstName string, lastName string, gender string, level string"
    found = trends.user_history_dimension(spark.createDataFrame(rows, cols)).orderBy("version").collect()
    assert [(r.version, r.level) for r in found] == [(1, "free"), (2, "paid"), (3, "free")]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_chart_adds_up_to_the_matched_plays(spark, small_dir):
    chart = Q.weekly_song_chart(spark, small_dir)
    assert (chart.agg(F.sum("plays")).first()[0] or 0) == Q.matched_songplays(spark, small_dir).count()
