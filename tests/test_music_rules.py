"""Eight built rows that separate the four music-star rule sets."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from starloom.plans import music
from starloom.sources import schemas as S

CATALOG = [
    ("so1", "Alpha", "ar1", "Ann", "Oslo", 200.25, "song_data/1.json"),
    ("so2", "Beta", "ar2", "Bob", None, 180.4, "song_data/2.json"),
    ("so3", "Alpha", "ar2", "Bob", "Lima", 99.0, "song_data/3.json"),
    ("so4", "Alpha", "ar1", "Ann", "Oslo", 200.25, "song_data/4.json"),
]
LOG = [
    (1541289600500, "7", "Kim", "free", 1, "NextSong", "Alpha", "Ann", 200.25),
    (1541289600900, "7", "Kimberly", "paid", 1, "NextSong", "Beta", "Bob", 180.1),
    (1546214400000, "8", "Lee", "free", 2, "NextSong", "Gamma", "Cy", 50.0),
    (1546214401000, None, None, "free", 3, "Home", None, None, None),
]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        Row(
            num_songs=1, artist_id=a, artist_latitude=None, artist_longitude=None, artist_location=loc,
            artist_name=name, song_id=s, title=t, duration=d, year=2000, source_file=f,
        )
        for s, t, a, name, loc, d, f in CATALOG
    ]
    return spark.createDataFrame(rows, S.with_source_file(S.SONG_RECORD))


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for i, (ts, uid, first, level, sid, page, song, artist, length) in enumerate(LOG):
        rows.append(
            Row(
                artist=artist, auth="Logged In", firstName=first, gender="F", itemInSession=i, lastName="Doe",
                length=length, level=level, location="Town", method="PUT", page=page, registration=1.0,
                sessionId=sid, song=song, status=200, ts=ts, userAgent="agent", userId=uid,
                source_file="log_data/2018/11/2018-11-04-events.json",
            )
        )
    return spark.createDataFrame(rows, S.with_source_file(S.LOG_EVENT))


EXPECTED = {
    #           plays, with song, ids, users, artists, time, weekday of row 1
    "keyed": (3, 1, 3, 2, 2, 3, 6),
    "warehouse": (4, 4, 4, 4, 3, 2, 0),
    "lake": (4, 2, 4, 2, 2, 2, 1),
    "hashed": (4, 3, 2, 3, 3, 4, 0),
}


@pytest.mark.parametrize("rules", sorted(EXPECTED))
def test_rule_sets_differ_as_designed(spark, catalog, log, rules):
    star = music.build_star(log, catalog, rules)
    fact = star["songplays"]
    time = star["time"]
    got = (
        fact.count(),
        fact.where("song_id IS NOT NULL").count(),
        fact.select("songplay_id").distinct().count(),
        star["users"].count(),
        star["artists"].count(),
        time.count(),
        time.orderBy("start_time").first()["weekday"],
    )
    assert got == EXPECTED[rules]


def test_keyed_users_take_first_names_and_latest_level(spark, log):
    got = {r.user_id: (r.first_name, r.level) for r in music.users_latest_level(log).collect()}
    assert got == {7: ("Kim", "paid"), 8: ("Lee", "free")}


def test_lake_users_take_one_whole_play(spark, log):
    row = [r for r in music.users_any_play(log).collect() if r.user_id == 7][0]
    assert (row.first_name, row.level) in {("Kim", "free"), ("Kimberly", "paid")}


def test_keyed_fact_never_fans_out(spark, catalog, log):
    fact = music.songplays_upsert(log, catalog)
    assert sorted(r.songplay_id for r in fact.collect()) == [1, 2, 3]
    matched = music.matched_songplays(fact).collect()
    assert len(matched) == 1 and matched[0].song_id in {"so1", "so4"}


def test_hashed_join_rounds_both_durations(spark, catalog, log):
    fact = music.songplays_hashed(log, catalog)
    # 180.1 and 180.4 both round to 180, so Beta matches; 218.5 vs 218.49 would not.
    assert {r.song_id for r in fact.collect()} == {"so1", "so4", "so2", None}


def test_time_of_last_day_of_year_is_iso_week_one(spark, log):
    row = music.time_play_seconds(log).orderBy("start_time").collect()[-1]
    assert (row.week, row.year, row.month, row.day) == (1, 2018, 12, 31)
