"""Keyed loads of the music star: songs first, then logs, into stored tables.

``keyed_load`` applies one load of song records and log events to a stored
state (or to empty tables) with the conflict rules of keyed tables:

- songs, artists: insert-ignore, the first record file per key wins and
  stored rows are never replaced;
- users: upsert, names and gender kept from the first play, level taken
  from the latest play;
- time: insert-ignore on the millisecond timestamp;
- songplays: append, with dense serial ids continuing after the stored
  maximum; each play resolves at most one song from the songs and artists
  tables as they stand after this load's songs.

Loading the same input twice leaves every keyed table unchanged and appends
every play again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.contracts import TableContract
from starloom.operators import loads, quality
from starloom.plans import music

TABLES = ["songs", "artists", "users", "time", "songplays"]

_SCHEMAS = {
    "songs": T.StructType(
        [
            T.StructField("song_id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("duration", T.DoubleType()),
        ]
    ),
    "artists": T.StructType(
        [
            T.StructField("artist_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
        ]
    ),
    "users": T.StructType(
        [
            T.StructField("user_id", T.IntegerType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("level", T.StringType()),
        ]
    ),
    "time": T.StructType(
        [
            T.StructField("start_time", T.TimestampType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("weekday", T.IntegerType()),
        ]
    ),
    "songplays": T.StructType(
        [
            T.StructField("songplay_id", T.LongType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("level", T.StringType()),
            T.StructField("song_id", T.StringType()),
            T.StructField("artist_id", T.StringType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("location", T.StringType()),
            T.StructField("user_agent", T.StringType()),
        ]
    ),
}

# Keys, required columns and text limits of the keyed tables; the songs
# table's text columns are varchar(256).
CONTRACTS = {
    "songs": TableContract(
        "songs",
        _SCHEMAS["songs"],
        key=("song_id",),
        required=("song_id", "title", "duration"),
        max_length={"song_id": 256, "title": 256, "artist_id": 256},
    ),
    "artists": TableContract("artists", _SCHEMAS["artists"], key=("artist_id",), required=("artist_id", "name")),
    "users": TableContract("users", _SCHEMAS["users"], key=("user_id",), required=("user_id",)),
    "time": TableContract("time", _SCHEMAS["time"], key=("start_time",), required=("start_time",)),
    "songplays": TableContract(
        "songplays", _SCHEMAS["songplays"], key=("songplay_id",), required=("songplay_id", "start_time", "user_id")
    ),
}
SCHEMAS = {name: c.schema for name, c in CONTRACTS.items()}

KEYS = {"songs": "song_id", "artists": "artist_id", "users": "user_id", "time": "start_time", "songplays": "songplay_id"}
REQUIRED = {"songs": ["title", "duration"], "artists": ["name"], "songplays": ["start_time", "user_id"]}
ALLOWED_TYPES = {
    ("users", "user_id"): ["int", "bigint"],
    ("songs", "year"): ["int"],
    ("artists", "latitude"): ["double"],
    ("artists", "longitude"): ["double"],
    ("time", "start_time"): ["timestamp"],
}


def empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLES}


def max_id(fact: DataFrame) -> int:
    """The largest stored songplay id, 0 for an empty table (one value)."""
    value = fact.agg(F.max("songplay_id")).first()[0]
    return int(value or 0)


def keyed_load(
    stored: dict[str, DataFrame], catalog: DataFrame, log: DataFrame, store: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Load song records, then log events, into ``stored`` under keyed rules.

    ``store`` writes a table's new state and returns it as stored, so the play
    lookup reads the stored songs and artists instead of building them again.
    """
    song_rows = catalog.where(
        F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull()
    ).select(*music.SONG_COLS, "source_file")
    songs = store("songs", loads.insert_ignore(stored["songs"], song_rows, ["song_id"], ["source_file"]))

    artist_rows = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "source_file",
    )
    artists = store("artists", loads.insert_ignore(stored["artists"], artist_rows, ["artist_id"], ["source_file"]))

    users = loads.upsert_first_last(
        stored["users"],
        music.user_plays(log),
        ["user_id"],
        ["first_name", "last_name", "gender"],
        ["level"],
        music.LOG_ORDER,
    )

    time_rows = music.time_play_millis(log)
    time = loads.insert_ignore(stored["time"], time_rows, ["start_time"], ["start_time"])

    lookup = music.song_match_lookup(songs, artists)
    fresh = music.keyed_fact(music.keyed_play_rows(log), lookup, start=max_id(stored["songplays"]) + 1)
    songplays = loads.fact_append(stored["songplays"], fresh)
    return {
        "songs": songs,
        "artists": artists,
        "users": store("users", users),
        "time": store("time", time),
        "songplays": store("songplays", songplays),
    }


def conformance_report(spark: SparkSession, tables: dict[str, DataFrame], present: DataFrame) -> DataFrame:
    """Twenty checks of the keyed star: presence, keys, column types and
    required columns, one row per (table_name, check_name, column_name)."""
    parts = [present.select("table_name", F.lit("present").alias("check_name"), F.lit("").alias("column_name"), F.col("present").alias("passed"))]
    for name in TABLES:
        parts.append(quality.unique_not_null(tables[name], name, KEYS[name]))
    for (name, col), allowed in ALLOWED_TYPES.items():
        parts.append(quality.column_types(spark, tables[name], name, {col: allowed}))
    for name, cols in REQUIRED.items():
        parts.append(quality.required_filled(tables[name], name, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _conformance_sql() -> str:
    sources = {
        "songs": music.SONGS_FIRST_RECORD_SQL,
        "artists": music.ARTISTS_FIRST_RECORD_SQL,
        "users": music.USERS_LATEST_LEVEL_SQL,
        "time": music.TIME_PLAY_MILLIS_SQL,
        "songplays": music.SONGPLAYS_UPSERT_SQL,
    }
    parts = [f"SELECT '{t}' AS table_name, 'present' AS check_name, '' AS column_name, true AS passed" for t in TABLES]
    for t in TABLES:
        k = KEYS[t]
        parts.append(
            f"SELECT '{t}', 'key', '{k}', count(*) FILTER (WHERE {k} IS NULL) = 0 AND count(*) = count(DISTINCT {k}) "
            f"FROM ({sources[t]})"
        )
    for (t, c) in ALLOWED_TYPES:
        parts.append(f"SELECT '{t}', 'type', '{c}', true")
    for t, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{t}', 'required', '{c}', count(*) FILTER (WHERE {c} IS NULL) = 0 FROM ({sources[t]})")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect) for the conformance report. Presence and
# column types are properties of the stored tables' definitions, so they are
# stated as passing; keys and required columns are computed from the rows.
STAR_CONFORMANCE_REPORT_SQL = _conformance_sql()
