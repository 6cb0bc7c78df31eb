"""Music-streaming star: songs, artists, users, time and the song-play fact.

The same star is built under four rule sets, which differ in how they pick
dimension rows, how they match a play to a song record and how they key
the fact:

========  =====================  ==========================  ================
rules     dimensions             fact join                   fact key
========  =====================  ==========================  ================
keyed     first record / first   at most one song per play   dense serial ids
          and latest play        (exact title, artist,       in load order
                                 duration)
lake      any record per key     left, exact artist, title,  unique ids
                                 duration; artist location
warehouse distinct rows          inner, title only, every    unique ids
                                 event; artist location
hashed    distinct rows,         left, title, artist and     MD5 of session
          rounded measures       rounded duration            and second
========  =====================  ==========================  ================

A play is a log event whose page is exactly ``NextSong``. The load order of
log rows is (source_file, ts, sessionId, itemInSession); of song records,
source_file.

Scale notes: the log is the large table. Dimension builders reduce it with
partially aggregated ``distinct`` / ``dropDuplicates`` / ``min_by`` plans;
the fact joins shuffle both sides on the match key and leave a hot song to
adaptive skew-join splitting; the keyed rules collapse the song lookup to
one row per match key before joining, so a play can never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import hash_key, serial_key, unique_key
from starloom.functions.timeparts import calendar_parts, epoch_ms_date, epoch_ms_seconds, epoch_ms_timestamp
from starloom.functions.values import int_or_null, whole_number
from starloom.operators.dedup import any_by_key, first_by_key, first_last_by_key

LOG_ORDER = ["source_file", "ts", "sessionId", "itemInSession"]
USER_COLS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLS = ["song_id", "title", "artist_id", "year", "duration"]
FACT_COLS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def plays(log: DataFrame) -> DataFrame:
    """Log events that are song plays (page exactly ``NextSong``).

    A plain equality, so the scan pushes it down to Parquet row groups.
    """
    return log.where(F.col("page") == F.lit("NextSong"))


def _user_rows(events: DataFrame) -> DataFrame:
    return events.select(
        int_or_null("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def _artist_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


# Users


def user_plays(log: DataFrame) -> DataFrame:
    """Plays of listeners whose userId is an integer, with user_id and load order."""
    p = plays(log).withColumn("user_id", int_or_null("userId")).where(F.col("user_id").isNotNull())
    return p.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *LOG_ORDER,
    )


def users_latest_level(log: DataFrame) -> DataFrame:
    """Keyed rules: names and gender from a user's first play, level from the last."""
    return first_last_by_key(
        user_plays(log), ["user_id"], ["first_name", "last_name", "gender"], ["level"], LOG_ORDER
    ).select(*USER_COLS)


def users_any_play(log: DataFrame) -> DataFrame:
    """Lake rules: one row per user id among plays (non-integer ids form one
    NULL group), its four values taken together from any one play."""
    return any_by_key(_user_rows(plays(log)), ["user_id"])


def users_distinct_events(log: DataFrame) -> DataFrame:
    """Warehouse rules: distinct user rows over all events, logged-out included."""
    return _user_rows(log).distinct()


def users_distinct_plays(log: DataFrame) -> DataFrame:
    """Hashed rules: distinct user rows over plays."""
    return _user_rows(plays(log)).distinct()


# Songs


def songs_first_record(catalog: DataFrame) -> DataFrame:
    """Keyed rules: one row per song id from its first record file; records
    missing song_id, title or duration are rejected."""
    valid = catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull())
    return first_by_key(valid, ["song_id"], ["source_file"]).select(*SONG_COLS)


def songs_any_record(catalog: DataFrame) -> DataFrame:
    """Lake rules: one row per song id, from any one of its records."""
    return any_by_key(catalog.select(*SONG_COLS), ["song_id"])


def songs_distinct_rounded(catalog: DataFrame) -> DataFrame:
    """Warehouse and hashed rules: distinct song rows, duration rounded to whole seconds."""
    return catalog.select(
        "song_id", "title", "artist_id", "year", whole_number("duration").alias("duration")
    ).distinct()


# Artists


def artists_first_record(catalog: DataFrame) -> DataFrame:
    """Keyed rules: one row per artist id from its first record file; records
    missing artist_id or artist_name are rejected."""
    valid = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    return _artist_rows(first_by_key(valid, ["artist_id"], ["source_file"]))


def artists_any_record(catalog: DataFrame) -> DataFrame:
    """Lake rules: one row per artist id, from any one of its records."""
    return any_by_key(_artist_rows(catalog), ["artist_id"])


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Warehouse rules: distinct artist rows with exact coordinates."""
    return _artist_rows(catalog).distinct()


def artists_distinct_rounded(catalog: DataFrame) -> DataFrame:
    """Hashed rules: distinct artist rows, coordinates rounded to whole degrees;
    rows without an artist id are rejected."""
    rows = catalog.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        whole_number("artist_latitude").alias("latitude"),
        whole_number("artist_longitude").alias("longitude"),
    )
    return rows.distinct()


# Time


def _time_rows(start_time: DataFrame, weekday: str, hour: bool = True) -> DataFrame:
    return start_time.select("start_time", *calendar_parts("start_time", weekday, hour=hour))


def time_play_seconds(log: DataFrame) -> DataFrame:
    """Lake rules: one row per distinct play second; Sunday = 1 weekdays."""
    seconds = plays(log).select(F.floor(F.col("ts") / 1000).alias("_s")).distinct()
    return _time_rows(seconds.select(F.timestamp_seconds("_s").alias("start_time")), "sunday1")


def time_play_millis(log: DataFrame) -> DataFrame:
    """Keyed rules: one row per distinct play timestamp (milliseconds); Monday = 0."""
    millis = plays(log).select("ts").distinct()
    return _time_rows(millis.select(epoch_ms_timestamp("ts").alias("start_time")), "monday0")


def time_event_dates(log: DataFrame) -> DataFrame:
    """Warehouse rules: one row per UTC date of any event, hour 0; Sunday = 0."""
    dates = log.select(epoch_ms_date("ts").alias("start_time")).distinct()
    return _time_rows(dates, "sunday0", hour=False)


def time_fact_rows(fact: DataFrame) -> DataFrame:
    """Hashed rules: one row per fact row (repeats kept); Sunday = 0."""
    return _time_rows(fact.select("start_time"), "sunday0")


# Song-play fact


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
        F.col("artist_location").alias("_artist_location"),
    )


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake rules: plays left-joined to raw records on exact artist, title and
    duration (repeats on either side multiply); location is the artist's."""
    p = plays(log)
    c = _catalog_side(catalog)
    cond = (p["artist"] == c["_artist"]) & (p["song"] == c["_title"]) & (p["length"] == c["_duration"])
    joined = p.join(c, cond, "left")
    start = epoch_ms_seconds("ts")
    rows = joined.select(
        start.alias("start_time"),
        int_or_null("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("_artist_location").alias("location"),
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
    )
    return unique_key(rows, "songplay_id").select(*FACT_COLS, "year", "month")


def songplays_warehouse(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Warehouse rules: every event inner-joined to raw records on title alone;
    location is the artist's."""
    c = _catalog_side(catalog)
    joined = log.join(c, log["song"] == c["_title"], "inner")
    rows = joined.select(
        epoch_ms_seconds("ts").alias("start_time"),
        int_or_null("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("_artist_location").alias("location"),
        F.col("userAgent").alias("user_agent"),
    )
    return unique_key(rows, "songplay_id").select(*FACT_COLS)


def songplays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hashed rules: plays left-joined on title, artist and duration rounded
    to whole seconds; keyed by MD5 of session and second (keys can repeat)."""
    return hashed_fact(log, hashed_songs(catalog))


#: The columns of ``hashed_songs`` that a play must equal.
HASHED_MATCH = ["_title", "_artist", "_dur"]


def hashed_songs(catalog: DataFrame) -> DataFrame:
    """The catalog's side of ``songplays_hashed``: the ids of every record under its ``HASHED_MATCH``."""
    return _catalog_side(catalog).select("_title", "_artist", whole_number("_duration").alias("_dur"), "song_id", "artist_id")


def hashed_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """``songplays_hashed`` with the catalog's side given, so that several loads can share it."""
    p = plays(log).withColumn("_len", whole_number("length"))
    cond = (p["song"] == songs["_title"]) & (p["artist"] == songs["_artist"]) & (p["_len"] == songs["_dur"])
    joined = p.join(songs, cond, "left")
    start = epoch_ms_seconds("ts")
    return joined.select(
        hash_key("sessionId", start).alias("songplay_id"),
        start.alias("start_time"),
        int_or_null("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def song_match_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(title, duration, artist name) to one (song_id, artist_id).

    Joins keyed songs to keyed artists, then keeps one song per match key
    (the smallest song id, so reruns agree), so a play joined to it can never
    yield two rows.
    """
    pairs = songs.join(artists.select("artist_id", "name"), "artist_id").select(
        F.col("title").alias("_title"), F.col("duration").alias("_duration"), F.col("name").alias("_artist"), "song_id", "artist_id"
    )
    one = pairs.groupBy("_title", "_duration", "_artist").agg(F.min(F.struct("song_id", "artist_id")).alias("_s"))
    return one.select("_title", "_duration", "_artist", "_s.song_id", "_s.artist_id")


def keyed_play_rows(log: DataFrame) -> DataFrame:
    """Plays with an integer user id, as the keyed fact loads them."""
    p = plays(log).withColumn("user_id", int_or_null("userId")).where(F.col("user_id").isNotNull())
    return p.select(
        *LOG_ORDER,
        "user_id",
        "level",
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
    )


def keyed_fact(play_rows: DataFrame, lookup: DataFrame, start: int = 1) -> DataFrame:
    """Number ``keyed_play_rows`` densely from ``start`` in load order and
    resolve at most one song for each."""
    numbered = serial_key(play_rows, LOG_ORDER, "songplay_id", start=start)
    cond = (
        (numbered["song"] == lookup["_title"])
        & (numbered["length"] == lookup["_duration"])
        & (numbered["artist"] == lookup["_artist"])
    )
    joined = numbered.join(lookup, cond, "left")
    return joined.select(
        "songplay_id",
        epoch_ms_timestamp("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        "user_agent",
    )


def songplays_upsert(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keyed rules: one row per play with an integer user id, ids 1..N in load
    order, and at most one song resolved on exact title, duration and artist."""
    lookup = song_match_lookup(songs_first_record(catalog), artists_first_record(catalog))
    return keyed_fact(keyed_play_rows(log), lookup)


def matched_songplays(fact: DataFrame) -> DataFrame:
    """Plays whose song and artist were both resolved."""
    return fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def song_lookup(catalog: DataFrame, title: str, artist_name: str, duration: float) -> DataFrame:
    """Song and artist ids for an exact title, artist name and duration."""
    songs = songs_first_record(catalog)
    artists = artists_first_record(catalog)
    found = songs.where((F.col("title") == F.lit(title)) & (F.col("duration") == F.lit(duration)))
    named = artists.where(F.col("name") == F.lit(artist_name)).select("artist_id")
    return found.join(named, "artist_id").select("song_id", "artist_id")


def songplays_star_view(star: dict[str, DataFrame]) -> DataFrame:
    """The keyed fact with its dimensions' attributes, one row per fact row.

    Plain joins: adaptive execution broadcasts a dimension only below its
    measured size in bytes and splits skewed partitions otherwise.
    """
    fact = star["songplays"].select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"
    )
    time = star["time"].select("start_time", "hour", "weekday")
    users = star["users"].select("user_id", "first_name", "last_name")
    songs = star["songs"].select("song_id", "title")
    artists = star["artists"].select("artist_id", F.col("name").alias("artist_name"))
    view = fact.join(time, "start_time", "left")
    view = view.join(users, "user_id", "left")
    view = view.join(songs, "song_id", "left")
    view = view.join(artists, "artist_id", "left")
    return view.select(
        "songplay_id", "start_time", "hour", "weekday", "user_id", "first_name", "last_name", "level",
        "song_id", "title", "artist_id", "artist_name", "session_id",
    )


def build_star(log: DataFrame, catalog: DataFrame, rules: str) -> dict[str, DataFrame]:
    """The five star tables (songs, artists, users, time, songplays) under ``rules``."""
    if rules == "keyed":
        fact = songplays_upsert(log, catalog)
        return {
            "songs": songs_first_record(catalog),
            "artists": artists_first_record(catalog),
            "users": users_latest_level(log),
            "time": time_play_millis(log),
            "songplays": fact,
        }
    if rules == "lake":
        return {
            "songs": songs_any_record(catalog),
            "artists": artists_any_record(catalog),
            "users": users_any_play(log),
            "time": time_play_seconds(log),
            "songplays": songplays_lake(log, catalog),
        }
    if rules == "warehouse":
        return {
            "songs": songs_distinct_rounded(catalog),
            "artists": artists_distinct(catalog),
            "users": users_distinct_events(log),
            "time": time_event_dates(log),
            "songplays": songplays_warehouse(log, catalog),
        }
    if rules == "hashed":
        fact = songplays_hashed(log, catalog)
        return {
            "songs": songs_distinct_rounded(catalog),
            "artists": artists_distinct_rounded(catalog),
            "users": users_distinct_plays(log),
            "time": time_fact_rows(fact),
            "songplays": fact,
        }
    raise ValueError(f"unknown rules {rules!r}")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as
# an independent statement of what the deterministic builders return.

USER_ID_SQL = r"CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(userId AS INTEGER) END"
START_SECOND_SQL = "epoch_ms((ts // 1000) * 1000)"

USERS_LATEST_LEVEL_SQL = f"""
WITH p AS (
  SELECT {USER_ID_SQL} AS user_id, firstName, lastName, gender, level, source_file, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong'
), q AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY source_file, ts, sessionId, itemInSession) AS rf,
    row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, ts DESC, sessionId DESC, itemInSession DESC) AS rl
  FROM p WHERE user_id IS NOT NULL
)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM q f JOIN q l ON f.user_id = l.user_id AND l.rl = 1 WHERE f.rf = 1
"""

USERS_DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
"""

USERS_DISTINCT_PLAYS_SQL = f"""
SELECT DISTINCT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""

SONGS_FIRST_RECORD_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file) AS rn FROM song_catalog
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1
"""

SONGS_DISTINCT_ROUNDED_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration FROM song_catalog
"""

ARTISTS_FIRST_RECORD_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file) AS rn FROM song_catalog
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
) WHERE rn = 1
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_catalog
"""

ARTISTS_DISTINCT_ROUNDED_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude, CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""


def _time_parts_sql(source: str, weekday: str, hour: str = "CAST(hour(start_time) AS INTEGER)") -> str:
    return f"""
SELECT start_time, {hour} AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST({weekday} AS INTEGER) AS weekday
FROM ({source})
"""


TIME_PLAY_SECONDS_SQL = _time_parts_sql(
    f"SELECT DISTINCT {START_SECOND_SQL} AS start_time FROM listen_log WHERE page = 'NextSong'",
    "dayofweek(start_time) + 1",
)

TIME_PLAY_MILLIS_SQL = _time_parts_sql(
    "SELECT epoch_ms(ts) AS start_time FROM (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong')",
    "isodow(start_time) - 1",
)

TIME_EVENT_DATES_SQL = _time_parts_sql(
    "SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS start_time FROM listen_log",
    "dayofweek(start_time)",
    hour="0",
)

SONGPLAYS_HASHED_SQL = f"""
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime(epoch_ms((l.ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms((l.ts // 1000) * 1000) AS start_time,
       CASE WHEN regexp_full_match(l.userId, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(l.userId AS INTEGER) END AS user_id,
       l.level, c.song_id, c.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM listen_log l LEFT JOIN song_catalog c
  ON l.song = c.title AND l.artist = c.artist_name
 AND CAST(l.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
WHERE l.page = 'NextSong'
"""

TIME_FACT_ROWS_SQL = _time_parts_sql(f"SELECT start_time FROM ({SONGPLAYS_HASHED_SQL})", "dayofweek(start_time)")

def song_lookup_sql(title: str, artist_name: str, duration: float) -> str:
    """Reference SQL for ``song_lookup`` with its parameters inlined as literals."""
    t = title.replace("'", "''")
    a = artist_name.replace("'", "''")
    return f"""
SELECT s.song_id, s.artist_id FROM ({SONGS_FIRST_RECORD_SQL}) s JOIN ({ARTISTS_FIRST_RECORD_SQL}) a
  ON s.artist_id = a.artist_id
WHERE s.title = '{t}' AND a.name = '{a}' AND s.duration = CAST({float(duration)!r} AS DOUBLE)
"""

SONGPLAYS_UPSERT_SQL = f"""
WITH p AS (
  SELECT *, {USER_ID_SQL} AS uid,
         row_number() OVER (ORDER BY source_file, ts, sessionId, itemInSession) AS songplay_id
  FROM listen_log WHERE page = 'NextSong' AND ({USER_ID_SQL}) IS NOT NULL
), q AS (
  SELECT s.title, s.duration, a.name, min(struct_pack(song_id := s.song_id, artist_id := s.artist_id)) AS pick
  FROM ({SONGS_FIRST_RECORD_SQL}) s JOIN ({ARTISTS_FIRST_RECORD_SQL}) a ON s.artist_id = a.artist_id
  GROUP BY s.title, s.duration, a.name
)
SELECT p.songplay_id, epoch_ms(p.ts) AS start_time, p.uid AS user_id, p.level,
       q.pick.song_id AS song_id, q.pick.artist_id AS artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN q ON q.title = p.song AND q.duration = p.length AND q.name = p.artist
"""

MATCHED_SONGPLAYS_SQL = f"SELECT * FROM ({SONGPLAYS_UPSERT_SQL}) WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"

SONGPLAYS_STAR_VIEW_SQL = f"""
SELECT f.songplay_id, f.start_time, t.hour, t.weekday, f.user_id, u.first_name, u.last_name, f.level,
       f.song_id, s.title, f.artist_id, a.name AS artist_name, f.session_id
FROM ({SONGPLAYS_UPSERT_SQL}) f
LEFT JOIN ({TIME_PLAY_MILLIS_SQL}) t ON f.start_time = t.start_time
LEFT JOIN ({USERS_LATEST_LEVEL_SQL}) u ON f.user_id = u.user_id
LEFT JOIN ({SONGS_FIRST_RECORD_SQL}) s ON f.song_id = s.song_id
LEFT JOIN ({ARTISTS_FIRST_RECORD_SQL}) a ON f.artist_id = a.artist_id
"""
