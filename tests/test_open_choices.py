"""Queries whose row choice is open, checked by their laws against brute-force SQL."""

from __future__ import annotations

from starloom import queries as Q
from tests.helpers import normalise

USER_ID = r"CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(userId AS INTEGER) END"


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _keys(rows, width=1):
    return sorted({r[:width] for r in rows}, key=str)


def test_songs_any_record_is_one_whole_record_per_song(spark, mid_dir, duck_mid):
    got = _rows(Q.songs_any_record(spark, mid_dir))
    records = set(normalise(duck_mid.execute("SELECT song_id, title, artist_id, year, duration FROM song_catalog").fetchall()))
    assert len(got) == len({r[0] for r in got}) == duck_mid.execute("SELECT count(DISTINCT song_id) FROM song_catalog").fetchall()[0][0]
    assert set(got) <= records


def test_artists_any_record_is_one_whole_record_per_artist(spark, mid_dir, duck_mid):
    got = _rows(Q.artists_any_record(spark, mid_dir))
    records = set(
        normalise(
            duck_mid.execute(
                "SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog"
            ).fetchall()
        )
    )
    assert len(got) == len({r[0] for r in got}) == duck_mid.execute("SELECT count(DISTINCT artist_id) FROM song_catalog").fetchall()[0][0]
    assert set(got) <= records


def test_users_any_play_is_one_whole_play_per_user(spark, mid_dir, duck_mid):
    got = _rows(Q.users_any_play(spark, mid_dir))
    plays = set(
        normalise(
            duck_mid.execute(
                f"SELECT {USER_ID}, firstName, lastName, gender, level FROM listen_log WHERE page = 'NextSong'"
            ).fetchall()
        )
    )
    ids = duck_mid.execute(f"SELECT DISTINCT {USER_ID} FROM listen_log WHERE page = 'NextSong'").fetchall()
    assert len(got) == len({r[0] for r in got}) == len(ids)
    assert set(got) <= plays


FACT_SQL = {
    "lake": f"""
        SELECT epoch_ms((l.ts // 1000) * 1000), {USER_ID.replace('userId', 'l.userId')}, l.level, c.song_id, c.artist_id,
               l.sessionId, c.artist_location, l.userAgent
        FROM listen_log l LEFT JOIN song_catalog c
          ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration
        WHERE l.page = 'NextSong'""",
    "warehouse": f"""
        SELECT epoch_ms((l.ts // 1000) * 1000), {USER_ID.replace('userId', 'l.userId')}, l.level, c.song_id, c.artist_id,
               l.sessionId, c.artist_location, l.userAgent
        FROM listen_log l JOIN song_catalog c ON l.song = c.title""",
}


def test_unique_id_facts_match_brute_force_apart_from_ids(spark, mid_dir, duck_mid):
    for rules, run in (("lake", Q.songplays_lake), ("warehouse", Q.songplays_warehouse)):
        df = run(spark, mid_dir)
        ids = df.select("songplay_id")
        assert ids.count() == ids.distinct().count()
        got = _rows(df.select("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"))
        assert got == normalise(duck_mid.execute(FACT_SQL[rules]).fetchall())


def test_append_dedup_users_keeps_stored_rows(spark, mid_dir, duck_mid):
    got = _rows(Q.append_dedup_users(spark, mid_dir))
    day = r"CAST(regexp_extract(source_file, '(\d{4})-(\d{2})-(\d{2})', 3) AS INTEGER)"
    base = f"SELECT DISTINCT {USER_ID}, firstName, lastName, gender, level FROM listen_log WHERE page = 'NextSong' AND {day}"
    stored = set(normalise(duck_mid.execute(f"{base} BETWEEN 1 AND 15").fetchall()))
    batch = set(normalise(duck_mid.execute(f"{base} BETWEEN 16 AND 30").fetchall()))
    stored_ids = {r[0] for r in stored}
    assert len(got) == len({r[0] for r in got}) == len(stored_ids | {r[0] for r in batch})
    for r in got:
        assert r in (stored if r[0] in stored_ids else batch)
