"""Relational helpers, table contracts and staging on small built rows and files."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import queries
from starloom.__main__ import main
from starloom.contracts import check_key_declared
from starloom.jobs import music as music_jobs
from starloom.operators import loads, relational
from starloom.plans import batches, keyed, trends
from starloom.session import scale_settings
from tests.helpers import plan_text


def test_top_k_breaks_ties_and_puts_null_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7)], "k string, m int")
    assert [r.k for r in relational.top_k(df, "m", 3, ["k"]).collect()] == ["d", "a", "b"]


def test_project_positions_and_union(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, `b c` string, d double")
    got = relational.project_positions(df, [1, 0], ["label", "id"])
    assert got.columns == ["label", "id"]
    assert relational.union_all([got, got]).count() == 2


def test_distinct_count_counts_null_key(spark):
    df = spark.createDataFrame([(1,), (None,), (None,), (2,)], "k int")
    assert df.agg(relational.distinct_count(df, ["k"])).first()[0] == 3


def test_cast_columns_strict_and_lenient(spark):
    df = spark.createDataFrame([("12",), ("x",)], "v string")
    assert [r.v for r in relational.cast_columns(df, {"v": "int"}).collect()] == [12, None]
    with pytest.raises(Exception):
        relational.cast_columns(df, {"v": "int"}, strict=True).collect()


def test_defaults_fill_only_omitted_columns(spark):
    schema = keyed.SCHEMAS["users"]
    df = spark.createDataFrame([(1, None)], "user_id int, level string")
    row = relational.with_defaults(df, {"level": "free", "gender": "U"}, schema).first()
    assert (row.level, row.gender, row.first_name) == (None, "U", None)


def test_code_lookup_lenient_and_strict(spark):
    labels = spark.createDataFrame([("AAA", "SPRINGFIELD")], "code string, city string")
    df = spark.createDataFrame([("AAA",), ("ZZZ",)], "port string")
    got = {r.port: r.city for r in relational.code_label_lookup(df, labels, "port", "city").collect()}
    assert got == {"AAA": "SPRINGFIELD", "ZZZ": None}
    with pytest.raises(relational.UnknownCodes):
        relational.code_label_lookup(df, labels, "port", "city", strict=True)


def test_songs_contract_rules_in_order(spark):
    df = spark.createDataFrame(
        [(None, None, None, None), ("s", None, None, None), ("s", "t", None, None), ("s", "t" * 256, "é" * 257, 1.0), ("s", "t" * 256, "é" * 256, 1.0)],
        "song_id string, title string, artist_id string, duration double",
    )
    reasons = [r.reason for r in loads.constrained_rows(df, batches.song_rules()).collect()]
    assert reasons == ["null_song_id", "null_title", "null_duration", "too_long_artist_id", None]


def test_key_declared_against_stored_schema(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in keyed.SCHEMAS.items()}
    report = check_key_declared(spark, list(keyed.CONTRACTS.values()), tables)
    assert all(r.passed for r in report.collect())


def test_stage_log_file_renders_the_path_and_replaces(spark, scratch):
    root = tempfile.mkdtemp(prefix="stage-", dir=scratch)
    path = os.path.join(root, batches.render_log_path(dt.date(2018, 11, 5)))
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write(json.dumps({"ts": 1, "userId": "1", "page": "Home", "sessionId": 1, "itemInSession": 0}))
    staged = f"{root}/staging"
    assert batches.stage_log_file(spark, root, dt.date(2018, 11, 5), staged).count() == 1
    assert batches.stage_log_file(spark, root, dt.date(2018, 11, 5), staged).count() == 1
    assert batches.stage_log_file(spark, root, dt.date(2018, 11, 6), staged).count() == 0


def test_period_refresh_replaces_only_batch_periods(spark, scratch):
    path = tempfile.mkdtemp(prefix="period-", dir=scratch) + "/t"
    full = spark.createDataFrame([("d1", 1), ("d1", 2), ("d2", 3)], "p string, v int")
    loads.period_refresh(full, path, ["p"])
    loads.period_refresh(spark.createDataFrame([("d1", 9)], "p string, v int"), path, ["p"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("p", "v").collect()) == [("d1", 9), ("d2", 3)]


def test_versioned_state_reads_the_last_published(spark, scratch):
    base = tempfile.mkdtemp(prefix="state-", dir=scratch) + "/t"
    assert loads.read_current(spark, base, keyed.SCHEMAS["users"]) is None
    loads.publish_version(spark.createDataFrame([(1, "a", "b", "F", "free")], keyed.SCHEMAS["users"]), base)
    second = spark.createDataFrame([(2, "c", "d", "M", "paid")], keyed.SCHEMAS["users"])
    assert loads.publish_version(second, base) == f"{base}/v1"
    # A state that was written but never published, as a stopped run leaves it.
    second.limit(0).write.parquet(f"{base}/v2")
    assert loads.current_version(spark, base) == 1
    assert [r.user_id for r in loads.read_current(spark, base, keyed.SCHEMAS["users"]).collect()] == [2]


def test_hourly_refresh_rerun_replaces_and_append_mode_keeps_keys(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="hourly-", dir=scratch)
    songs, log = f"{small_dir}/song_catalog.parquet", f"{small_dir}/listen_log.parquet"
    first = {r.name: r.value for r in music_jobs.scheduled_star_refresh(spark, songs, log, out, fmt="parquet").collect()}
    again = {r.name: r.value for r in music_jobs.scheduled_star_refresh(spark, songs, log, out, fmt="parquet").collect()}
    assert first == again and first["songs_null_song_id"] == 0
    appended = {
        r.name: r.value
        for r in music_jobs.scheduled_star_refresh(spark, songs, log, out, fmt="parquet", append_mode=True).collect()
    }
    assert appended["songplays"] == 2 * first["songplays"]
    users = spark.table("music_hourly.users")
    assert users.count() == users.select("user_id").distinct().count()


def test_reload_keeps_keyed_tables_and_appends_plays(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="reload-", dir=scratch)
    songs, log = f"{small_dir}/song_catalog.parquet", f"{small_dir}/listen_log.parquet"
    music_jobs.reload_noop_check(spark, songs, log, out, "parquet")
    for name, key in keyed.KEYS.items():
        once, twice = (spark.read.schema(keyed.SCHEMAS[name]).parquet(f"{out}/{name}/{v}") for v in ("v1", "v2"))
        assert twice.count() == twice.select(key).distinct().count() == once.count() * (2 if name == "songplays" else 1) > 0
        assert once.exceptAll(twice).count() == 0


def test_refresh_of_a_run_date_stages_one_log_file(spark, scratch):
    root = tempfile.mkdtemp(prefix="dated-", dir=scratch)
    # Made-up song and log records for the test.
    files = {"songs/a.json": {"song_id": "S1", "title": "One", "artist_id": "A1", "artist_name": "Ann", "duration": 9.5, "year": 1}}
    for day, user in ((14, "7"), (15, "8")):
        path = batches.render_log_path(dt.date(2018, 11, day))
        files[f"logs/{path}"] = {"page": "NextSong", "userId": user, "ts": 1542153600000 + day, "song": "One", "sessionId": 1}
    for path, record in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as fh:
            fh.write(json.dumps(record))
    music_jobs.scheduled_star_refresh(
        spark, f"{root}/songs", f"{root}/logs", f"{root}/out", namespace="music_dated", run_date=dt.date(2018, 11, 15)
    )
    assert [r.user_id for r in spark.table("music_dated.users").collect()] == [8]


def test_first_append_run_keeps_one_row_per_key(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="hourly-", dir=scratch)
    songs, log = f"{small_dir}/song_catalog.parquet", f"{small_dir}/listen_log.parquet"
    music_jobs.scheduled_star_refresh(spark, songs, log, out, fmt="parquet", append_mode=True, namespace="music_first")
    for name, key in music_jobs.HASHED_KEYS.items():
        table = spark.table(f"music_first.{name}")
        assert table.count() == table.select(*key).distinct().count() > 0


def test_arrival_tables_read_only_their_columns(spark, mid_dir):
    plan = plan_text(queries.dim_personal(spark, mid_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema") and "cicid" in line)
    assert schema.count(":") - 1 == 11


def test_command_line_runs_a_job(spark, small_dir, scratch, capsys):
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    code = main(["lake", "--songs", f"{small_dir}/song_catalog.parquet", "--logs", f"{small_dir}/listen_log.parquet",
                 "--out", out, "--format", "parquet"])
    assert code == 0 and "songplays" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["level-changes", "weekly-listeners"])
def test_command_line_writes_a_report(spark, small_dir, scratch, name):
    out = tempfile.mkdtemp(prefix="report-", dir=scratch) + "/report"
    code = main(["report", name, "--logs", f"{small_dir}/listen_log.parquet", "--out", out, "--format", "parquet"])
    assert code == 0 and spark.read.parquet(out).count() > 0


def test_command_line_report_over_log_and_songs(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="report-", dir=scratch) + "/report"
    log = f"{small_dir}/listen_log.parquet"
    with pytest.raises(SystemExit):
        main(["report", "unmatched-plays", "--logs", log, "--out", out, "--format", "parquet"])
    code = main(["report", "unmatched-plays", "--logs", log, "--songs", f"{small_dir}/song_catalog.parquet",
                 "--out", out, "--format", "parquet"])
    assert code == 0 and set(spark.read.parquet(out).columns) == {"reason", "plays"}


def test_scale_settings_grow_with_input():
    small = int(scale_settings(10 * 2**20, 8)["spark.sql.shuffle.partitions"])
    large = int(scale_settings(100 * 2**40, 8000)["spark.sql.shuffle.partitions"])
    assert small == 16 and large == 409600


def test_more_song_pairs_make_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(trends, "PAIRS_PER_TASK", 10)
    plays = [(s, "a", f"song {n:02}", "NextSong") for s in (1, 2) for n in range(20)]  # 190 pairs in each session
    log = spark.createDataFrame(plays, "sessionId long, artist string, song string, page string")
    found = trends.songs_heard_together(log, f"{scratch}/pair-names", k=3)
    assert re.search(r"hashpartitioning\(id#\d+L, other#\d+L, 38\)", plan_text(found))
    first = found.where("song = 'song 00'").orderBy("position").collect()
    assert [(r.other_song, r.sessions) for r in first] == [("song 01", 2), ("song 02", 2), ("song 03", 2)]
    assert found.count() == 60
