"""Session tables: query-first lookup tables from the event CSV export.

The export is consolidated into one eleven-column extract of the events
that name an artist. Three tables are built from it, each keyed for one
lookup and laid out by its partition key (bucketed) and clustering columns
(sorted within each bucket file):

- ``song_by_session``: which song was played at a session and item position;
- ``song_user_by_session``: the songs and listener of a user's session, in order;
- ``user_by_song``: every user who listened to a song.

A key seen on several rows keeps its last row, as a keyed insert would:
order is source_file, then ts as a number, then session and item. The
extract keeps source_file and ts as lineage for that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import bigint_or_null, int_or_null, non_empty, text_to_float
from starloom.operators.dedup import last_by_key

EXTRACT_COLS = [
    "artist",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "sessionId",
    "song",
    "userId",
]
LINEAGE_COLS = ["source_file", "ts"]


def extract_rows(events: DataFrame) -> DataFrame:
    """Events that name an artist (a field of spaces counts), with lineage."""
    return events.where(non_empty("artist")).select(*EXTRACT_COLS, *LINEAGE_COLS)


def event_extract(events: DataFrame) -> DataFrame:
    """The eleven-column extract, text exactly as stored, repeats kept."""
    return extract_rows(events).select(*EXTRACT_COLS)


def typed_rows(rows: DataFrame) -> DataFrame:
    """Extract rows with keys read as integers, length as float and ts as a number."""
    return rows.select(
        bigint_or_null("sessionId").alias("sessionId"),
        int_or_null("itemInSession").alias("itemInSession"),
        int_or_null("userId").alias("userId"),
        "artist",
        "song",
        "firstName",
        "lastName",
        text_to_float("length").alias("length"),
        "source_file",
        bigint_or_null("ts").alias("_ts"),
    )


def song_by_session(rows: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession): artist, song and length (float)."""
    t = typed_rows(rows).where(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    last = last_by_key(t, ["sessionId", "itemInSession"], ["source_file", "_ts", "sessionId", "itemInSession"])
    return last.select("sessionId", "itemInSession", "artist", "song", "length")


def song_user_by_session(rows: DataFrame) -> DataFrame:
    """One row per (userId, sessionId, itemInSession) of listeners with an
    integer id: artist, song and the listener's names."""
    t = typed_rows(rows).where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    )
    last = last_by_key(t, ["userId", "sessionId", "itemInSession"], ["source_file", "_ts"])
    return last.select("userId", "sessionId", "itemInSession", "artist", "song", "firstName", "lastName")


def user_by_song(rows: DataFrame) -> DataFrame:
    """One row per (song, userId): the listener's names from their last row."""
    t = typed_rows(rows).where(F.col("userId").isNotNull())
    last = last_by_key(t, ["song", "userId"], ["source_file", "_ts", "sessionId", "itemInSession"])
    return last.select("song", "userId", "firstName", "lastName")


# Layout of each table: (bucket columns, sort columns).
LAYOUTS = {
    "song_by_session": (["sessionId"], ["itemInSession"]),
    "song_user_by_session": (["userId", "sessionId"], ["itemInSession"]),
    "user_by_song": (["song"], ["userId"]),
}


def song_at_session_item(table: DataFrame, session_id: int = 338, item: int = 4) -> DataFrame:
    """Artist, song and length played at one session and item position."""
    return table.where((F.col("sessionId") == F.lit(session_id)) & (F.col("itemInSession") == F.lit(item))).select(
        "sessionId", "itemInSession", "artist", "song", "length"
    )


def session_playlist(table: DataFrame, user_id: int = 10, session_id: int = 182) -> DataFrame:
    """Songs and listener name of one user's session, in item order."""
    return (
        table.where((F.col("userId") == F.lit(user_id)) & (F.col("sessionId") == F.lit(session_id)))
        .select("itemInSession", "artist", "song", "firstName", "lastName")
        .orderBy("itemInSession")
    )


def most_heard_song(table: DataFrame) -> DataFrame:
    """The song with the most listeners in ``user_by_song`` (ties: smallest text)."""
    per_song = table.groupBy("song").agg(F.count(F.lit(1)).alias("_n"))
    return per_song.orderBy(F.desc("_n"), F.asc("song")).limit(1).select("song")


def song_listeners(table: DataFrame, song: str | None = None) -> DataFrame:
    """Every user who listened to ``song`` (exact text), ordered by userId.

    Without a song, the most-heard song of the table is looked up.
    """
    if song is None:
        hits = table.join(most_heard_song(table), "song", "left_semi")
    else:
        hits = table.where(F.col("song") == F.lit(song))
    return hits.select("userId", "firstName", "lastName").orderBy("userId")


# Reference SQL (DuckDB dialect) over the raw export.

_EXTRACT_SQL = "SELECT * FROM event_csv WHERE artist IS NOT NULL AND artist <> ''"
_INT_SQL = r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({c} AS {t}) END"


def _typed_sql() -> str:
    return f"""
SELECT {_INT_SQL.format(c='sessionId', t='BIGINT')} AS sid, {_INT_SQL.format(c='itemInSession', t='INTEGER')} AS item,
       {_INT_SQL.format(c='userId', t='INTEGER')} AS uid, artist, song, firstName, lastName,
       TRY_CAST(length AS FLOAT) AS length, source_file, {_INT_SQL.format(c='ts', t='BIGINT')} AS tsn
FROM ({_EXTRACT_SQL})
"""


EVENT_EXTRACT_SQL = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM ({_EXTRACT_SQL})
"""

SONG_BY_SESSION_SQL = f"""
SELECT sid AS sessionId, item AS itemInSession, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY sid, item ORDER BY source_file DESC, tsn DESC) AS rn
  FROM ({_typed_sql()}) WHERE sid IS NOT NULL AND item IS NOT NULL
) WHERE rn = 1
"""

SONG_USER_BY_SESSION_SQL = f"""
SELECT uid AS userId, sid AS sessionId, item AS itemInSession, artist, song, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, sid, item ORDER BY source_file DESC, tsn DESC) AS rn
  FROM ({_typed_sql()}) WHERE uid IS NOT NULL AND sid IS NOT NULL AND item IS NOT NULL
) WHERE rn = 1
"""

USER_BY_SONG_SQL = f"""
SELECT song, uid AS userId, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY song, uid ORDER BY source_file DESC, tsn DESC, sid DESC, item DESC) AS rn
  FROM ({_typed_sql()}) WHERE uid IS NOT NULL
) WHERE rn = 1
"""

SONG_AT_SESSION_ITEM_SQL = f"SELECT * FROM ({SONG_BY_SESSION_SQL}) WHERE sessionId = 338 AND itemInSession = 4"

SESSION_PLAYLIST_SQL = f"""
SELECT itemInSession, artist, song, firstName, lastName FROM ({SONG_USER_BY_SESSION_SQL})
WHERE userId = 10 AND sessionId = 182 ORDER BY itemInSession
"""

SONG_LISTENERS_SQL = f"""
WITH t AS ({USER_BY_SONG_SQL}),
top AS (SELECT song FROM t GROUP BY song ORDER BY count(*) DESC, song ASC LIMIT 1)
SELECT userId, firstName, lastName FROM t WHERE song IN (SELECT song FROM top) ORDER BY userId
"""
