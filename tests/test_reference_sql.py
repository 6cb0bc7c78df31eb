"""Each deterministic query equals its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from starloom import queries as Q
from starloom.plans import batches, music, sessions, travel
from tests.helpers import assert_same_rows


def test_song_lookup_finds_a_catalog_song(spark, small_dir, duck_small):
    row = duck_small.execute(music.SONGS_FIRST_RECORD_SQL + " ORDER BY song_id LIMIT 1").fetchall()[0]
    artist = duck_small.execute(
        f"SELECT name FROM ({music.ARTISTS_FIRST_RECORD_SQL}) WHERE artist_id = '{row[2]}'"
    ).fetchall()[0][0]
    got = Q.song_lookup(spark, small_dir, title=row[1], artist_name=artist, duration=row[4])
    assert_same_rows(got, duck_small, music.song_lookup_sql(row[1], artist, row[4]))
    assert (row[0], row[2]) in [tuple(r) for r in got.collect()]


def test_stage_run_period_is_one_file(spark, small_dir, duck_small):
    got = Q.stage_run_period(spark, small_dir)
    sql = batches.STAGE_RUN_PERIOD_SQL_TEMPLATE.format(path=batches.render_log_path(Q.SAMPLE_RUN_DATE))
    assert_same_rows(got, duck_small, sql)


JOBS = {
    "travel_star_job",
    "session_tables_job",
    "warehouse_star_job",
    "upsert_star_job",
    "scheduled_star_refresh",
    "star_conformance_report",
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables beside the scale folders")
    return path
