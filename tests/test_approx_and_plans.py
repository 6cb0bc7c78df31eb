"""Listener estimates stay within their error bounds; plans keep work in the JVM and push filters down."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.jobs import music as music_jobs
from starloom.plans import listening, music, travel
from starloom.sources import RawTables
from tests.helpers import plan_text


def test_song_listener_estimates_within_bounds(spark, mid_dir):
    log = RawTables(spark, mid_dir).listen_log
    est = listening.approx_song_listeners(log)
    exact = (
        music.plays(log)
        .where(F.col("song").isNotNull())
        .groupBy("song")
        .agg(F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("e"))
    )
    rows = est.join(exact, "song", "full").collect()
    assert all(r.listeners_estimate is not None and r.e is not None for r in rows)
    err = [abs(r.listeners_estimate - r.e) for r in rows]
    within5 = sum(1 for r, d in zip(rows, err) if d <= max(1, 0.05 * r.e))
    assert within5 >= 0.95 * len(rows)
    assert all(d <= max(1, 0.15 * r.e) for r, d in zip(rows, err))


def test_daily_listener_estimates_within_bounds(spark, mid_dir):
    log = RawTables(spark, mid_dir).listen_log
    est = listening.approx_daily_listeners(log)
    day = F.to_date(F.timestamp_millis("ts"))
    logged_in = F.when((F.col("auth") == "Logged In") & (F.col("userId") != ""), F.col("userId"))
    exact = log.groupBy(day.alias("day")).agg(
        F.count_if(F.col("page") == "NextSong").alias("p"), F.count_distinct(logged_in).alias("e")
    )
    for r in est.join(exact, "day").collect():
        assert r.plays == r.p
        assert abs(r.listeners_estimate - r.e) <= max(1, 0.05 * r.e)


def test_builders_run_without_python_rows_or_cartesian_products(spark, small_dir):
    raw = RawTables(spark, small_dir)
    for df in [
        music.songplays_lake(raw.listen_log, raw.song_catalog),
        music.songplays_hashed(raw.listen_log, raw.song_catalog),
        music.users_latest_level(raw.listen_log),
        travel.fact_immigration(raw.arrival_records, travel.port_city_labels(raw.port_label_lines)),
    ]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(RawTables(spark, small_dir).listen_log.where("source_file = 'x'").select("ts"))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x)]" in plan
    assert "ReadSchema: struct<ts:bigint,source_file:string>" in plan or "ReadSchema: struct<source_file:string,ts:bigint>" in plan


def test_top_k_uses_a_bounded_sort(spark, small_dir):
    plan = plan_text(Q.top_played_songs(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_fact_join_to_labels_is_broadcast(spark, small_dir):
    raw = RawTables(spark, small_dir)
    plan = plan_text(travel.fact_immigration(raw.arrival_records, travel.port_city_labels(raw.port_label_lines)))
    assert "BroadcastHashJoin" in plan


def test_stored_fact_is_partitioned_by_port(spark, small_dir):
    fact = Q.fact_immigration(spark, small_dir)
    assert "PartitionFilters: [isnotnull(city_code" in plan_text(fact.where("city_code = 'XJT'"))


def test_warehouse_songs_and_plays_join_without_a_shuffle(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="wh-", dir=scratch)
    music_jobs.warehouse_star_job(
        spark, f"{small_dir}/song_catalog.parquet", f"{small_dir}/listen_log.parquet", out, fmt="parquet",
        namespace="wh_plan_case",
    )
    songs = spark.table("wh_plan_case.songs").select("song_id", "title")
    plays = spark.table("wh_plan_case.songplays").select("song_id", "start_time")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(plays.join(songs, "song_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
