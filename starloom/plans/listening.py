"""Listening reports over the activity log and the song-play fact.

Every report is one grouped aggregation that Spark combines partially on
the map side, so a hot song, user or file is reduced before the shuffle.
Distinct-listener estimates use HyperLogLog++ sketches
(``approx_count_distinct``), which merge across partitions in bounded
memory; exact distinct counts are used where a report promises exactness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_ms_date, epoch_ms_timestamp
from starloom.operators.sequences import value_changes
from starloom.plans.music import LOG_ORDER, SONGPLAYS_HASHED_SQL, USER_ID_SQL, plays, user_plays

# Relative standard deviation of the listener sketches. Per-song sketches
# use 2^12 registers (about 3 KB per song in the aggregation buffer), so
# millions of songs stay affordable; a 5% error is three deviations. Daily
# sketches are few and held to a tighter bound, so they use 2^14 registers.
SONG_LISTENER_RSD = 0.02
DAILY_LISTENER_RSD = 0.01


def _listener(col: str = "userId"):
    return F.when(F.col(col) != F.lit(""), F.col(col))


def log_file_counts(log: DataFrame) -> DataFrame:
    """Rows per log file, repeated rows included."""
    return log.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


def top_played_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (artist, song) pairs as logged, with distinct listeners.

    Ties go by artist, then song, ascending with NULL first.
    """
    per_song = plays(log).groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners")
    )
    return per_song.orderBy(F.desc("plays"), F.asc_nulls_first("artist"), F.asc_nulls_first("song")).limit(k)


def approx_song_listeners(log: DataFrame, rsd: float = SONG_LISTENER_RSD) -> DataFrame:
    """Estimated distinct listeners (non-empty userId) per song title played."""
    p = plays(log).where(F.col("song").isNotNull())
    return p.groupBy("song").agg(F.approx_count_distinct(_listener(), rsd).alias("listeners_estimate"))


def approx_daily_listeners(log: DataFrame, rsd: float = DAILY_LISTENER_RSD) -> DataFrame:
    """Per UTC date of ts: exact plays and estimated distinct logged-in listeners."""
    logged_in = F.when((F.col("auth") == F.lit("Logged In")) & (F.col("userId") != F.lit("")), F.col("userId"))
    return log.groupBy(epoch_ms_date("ts").alias("day")).agg(
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
        F.approx_count_distinct(logged_in, rsd).alias("listeners_estimate"),
    )


def plays_by_hour_and_level(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Star join of a lake fact to its time dimension, summarised by hour and level."""
    joined = fact.join(time_dim.select("start_time", "hour"), "start_time")
    return joined.groupBy("hour", "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("song_id").alias("matched_plays"),
        F.count_distinct("user_id").alias("users"),
    )


def fact_key_repeats(fact: DataFrame) -> DataFrame:
    """Hash keys carried by more than one fact row, with the number of rows and
    of distinct (session, second, user, song) plays among them."""
    per_key = fact.groupBy("songplay_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("session_id", "start_time", "user_id", "song_id")).alias("distinct_plays"),
    )
    return per_key.where(F.col("rows") > 1)


def late_log_rows(log: DataFrame) -> DataFrame:
    """Per log file: its rows, the rows whose UTC event date is earlier than
    the day the file is named for (late deliveries), and the earliest such date.

    Late rows are why a period refresh must replace whole dates rather than
    whole files.
    """
    event_date = epoch_ms_date("ts")
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1))
    late = event_date < file_date
    return log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, event_date)).alias("earliest_late_date"),
    )


def session_activity(log: DataFrame) -> DataFrame:
    """Per session: events, plays, distinct songs played, and the session's
    first and last event times with the minutes between them."""
    first = F.min("ts")
    last = F.max("ts")
    per_session = log.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("plays"),
        F.count_distinct(F.when(F.col("page") == F.lit("NextSong"), F.col("song"))).alias("songs"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return per_session.select(
        "session_id",
        "events",
        "plays",
        "songs",
        F.timestamp_millis("_first").alias("started"),
        F.timestamp_millis("_last").alias("ended"),
        ((F.col("_last") - F.col("_first")) / F.lit(60000.0)).alias("minutes"),
    )


def level_change_counts(log: DataFrame) -> DataFrame:
    """Per listener: plays, how often the subscription level changed between
    consecutive plays in load order (split into free-to-paid upgrades and
    paid-to-free downgrades), and the first and latest level.

    Repeated copies of a play count once. The latest level is the one the
    keyed user table keeps, so this report explains how it got there.
    """
    changes = value_changes(
        user_plays(log),
        key="user_id",
        order=LOG_ORDER,
        value="level",
        identity=["sessionId", "itemInSession"],
        pairs={"upgrades": ("free", "paid"), "downgrades": ("paid", "free")},
    )
    return changes.select(
        "user_id",
        F.col("rows").alias("plays"),
        F.col("changes").alias("level_changes"),
        "upgrades",
        "downgrades",
        F.col("first_value").alias("first_level"),
        F.col("last_value").alias("latest_level"),
    )


def _listener_weeks(log: DataFrame) -> DataFrame:
    """Distinct (user_id, week_start) pairs of plays, with the user's first
    week as ``_first_week``."""
    pairs = (
        user_plays(log)
        .select("user_id", F.to_date(F.date_trunc("week", epoch_ms_timestamp("ts"))).alias("week_start"))
        .distinct()
    )
    return pairs.withColumn("_first_week", F.min("week_start").over(Window.partitionBy("user_id")))


def weekly_listeners(log: DataFrame) -> DataFrame:
    """Per UTC week (Monday start): listeners with at least one play, and how
    many of them played for the first time in the whole log that week.

    Plays are first reduced to distinct (listener, week) pairs, partially on
    the map side, so a listener's first week is a window over at most one row
    per week however many plays the listener has.
    """
    return (
        _listener_weeks(log)
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("listeners"),
            F.count_if(F.col("week_start") == F.col("_first_week")).alias("new_listeners"),
        )
    )


def listener_cohort_retention(log: DataFrame) -> DataFrame:
    """Per cohort (listeners whose first play fell in ``cohort_week``) and
    each week from then on with any of them playing: how many of the cohort
    played that week, the weeks since the cohort week, and the cohort size.

    Built on the same distinct (listener, week) pairs as ``weekly_listeners``;
    the cohort-size window runs over one row per (cohort, week).
    """
    per_week = _listener_weeks(log).groupBy(F.col("_first_week").alias("cohort_week"), "week_start").agg(
        F.count(F.lit(1)).alias("listeners")
    )
    size = F.max(F.when(F.col("week_start") == F.col("cohort_week"), F.col("listeners")))
    return per_week.select(
        "cohort_week",
        "week_start",
        (F.datediff("week_start", "cohort_week") / F.lit(7)).cast("int").alias("weeks_since"),
        "listeners",
        size.over(Window.partitionBy("cohort_week")).alias("cohort_size"),
    )


# A logged length counts as a rounded catalog duration when it is within
# half a hundredth of a second of it.
ROUNDED_LENGTH_TOLERANCE = 0.005 + 1e-9


def unmatched_play_reasons(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why plays find no catalog record under the exact lake match.

    Each unmatched play gets the first reason that holds: the artist differs
    only in case; the title differs only in trailing spaces and the length is
    the duration rounded to hundredths; the title exists under another artist
    or duration; or the title is absent. One row per reason present, with the
    number of plays. Plays are counted per (artist, title, length) first, and
    each test joins these counts to distinct catalog keys, so none fans out.
    """
    p = plays(log).groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = catalog.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")
    ).distinct()
    unmatched = p.join(exact, ["artist", "song", "length"], "left_anti").select("artist", "song", "length", "plays")
    by_case = catalog.select(
        F.upper("artist_name").alias("_a"), F.col("title").alias("song"), F.col("duration").alias("length")
    ).distinct().withColumn("_case", F.lit(True))
    by_trim = catalog.select(
        F.col("artist_name").alias("artist"), F.rtrim("title").alias("_t"), F.col("duration").alias("_d")
    ).distinct()
    by_title = catalog.select(F.col("title").alias("song")).distinct().withColumn("_title", F.lit(True))

    u = unmatched.withColumn("_a", F.upper("artist")).withColumn("_t", F.rtrim("song"))
    # The rounded-length test is decided once per distinct (artist, title, length).
    trimmed = (
        u.select("artist", "_t", "length")
        .distinct()
        .join(by_trim, ["artist", "_t"])
        .where(F.abs(F.col("_d") - F.col("length")) <= F.lit(ROUNDED_LENGTH_TOLERANCE))
        .select("artist", "_t", "length")
        .distinct()
        .withColumn("_trim", F.lit(True))
    )
    u = (
        u.join(by_case, ["_a", "song", "length"], "left")
        .join(trimmed, ["artist", "_t", "length"], "left")
        .join(by_title, "song", "left")
    )
    reason = (
        F.when(F.col("_case"), F.lit("artist_case"))
        .when(F.col("_trim"), F.lit("trimmed_title_rounded_length"))
        .when(F.col("_title"), F.lit("title_only"))
        .otherwise(F.lit("not_in_catalog"))
    )
    return u.groupBy(reason.alias("reason")).agg(F.sum("plays").alias("plays"))


# Reference SQL (DuckDB dialect) for the exact reports.

LOG_FILE_COUNTS_SQL = "SELECT source_file, count(*) AS row_count FROM listen_log GROUP BY source_file"

TOP_PLAYED_SONGS_SQL = """
SELECT artist, song, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM listen_log WHERE page = 'NextSong' GROUP BY artist, song
ORDER BY plays DESC, artist ASC NULLS FIRST, song ASC NULLS FIRST LIMIT 10
"""

PLAYS_BY_HOUR_AND_LEVEL_SQL = r"""
WITH f AS (
  SELECT epoch_ms((l.ts // 1000) * 1000) AS start_time,
         CASE WHEN regexp_full_match(l.userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(l.userId AS INTEGER) END AS user_id,
         l.level, c.song_id
  FROM listen_log l LEFT JOIN song_catalog c
    ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration
  WHERE l.page = 'NextSong'
), t AS (
  SELECT DISTINCT epoch_ms((ts // 1000) * 1000) AS start_time FROM listen_log WHERE page = 'NextSong'
)
SELECT CAST(hour(f.start_time) AS INTEGER) AS hour, f.level, count(*) AS plays,
       count(f.song_id) AS matched_plays, count(DISTINCT f.user_id) AS users
FROM f JOIN t ON f.start_time = t.start_time GROUP BY 1, 2
"""


FACT_KEY_REPEATS_SQL = f"""
SELECT songplay_id, count(*) AS rows,
       count(DISTINCT struct_pack(session_id, start_time, user_id, song_id)) AS distinct_plays
FROM ({SONGPLAYS_HASHED_SQL}) GROUP BY songplay_id HAVING count(*) > 1
"""

LATE_LOG_ROWS_SQL = r"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) < CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS late_rows,
       min(CASE WHEN CAST(epoch_ms(ts) AS DATE) < CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)
                THEN CAST(epoch_ms(ts) AS DATE) END) AS earliest_late_date
FROM listen_log GROUP BY source_file
"""

SESSION_ACTIVITY_SQL = """
SELECT sessionId AS session_id, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS songs,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, (max(ts) - min(ts)) / 60000.0 AS minutes
FROM listen_log GROUP BY sessionId
"""

UNMATCHED_PLAY_REASONS_SQL = """
WITH u AS (
  SELECT l.artist, l.song, l.length FROM listen_log l
  WHERE l.page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalog c WHERE c.artist_name = l.artist AND c.title = l.song AND c.duration = l.length)
)
SELECT CASE
  WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE upper(c.artist_name) = upper(u.artist) AND c.title = u.song AND c.duration = u.length)
    THEN 'artist_case'
  WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = u.artist AND rtrim(c.title) = rtrim(u.song)
                 AND abs(c.duration - u.length) <= 0.005 + 1e-9)
    THEN 'trimmed_title_rounded_length'
  WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = u.song) THEN 'title_only'
  ELSE 'not_in_catalog' END AS reason,
  count(*) AS plays
FROM u GROUP BY 1
"""

LEVEL_CHANGE_COUNTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {USER_ID_SQL} AS user_id, level, source_file, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong'
), s AS (
  SELECT *,
    lag(level) OVER (PARTITION BY user_id ORDER BY source_file, ts, sessionId, itemInSession) AS prev_level,
    row_number() OVER (PARTITION BY user_id ORDER BY source_file, ts, sessionId, itemInSession) AS rf,
    row_number() OVER (PARTITION BY user_id ORDER BY source_file DESC, ts DESC, sessionId DESC, itemInSession DESC) AS rl
  FROM p WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS plays,
  count(*) FILTER (WHERE rf > 1 AND prev_level IS DISTINCT FROM level) AS level_changes,
  count(*) FILTER (WHERE prev_level = 'free' AND level = 'paid') AS upgrades,
  count(*) FILTER (WHERE prev_level = 'paid' AND level = 'free') AS downgrades,
  max(level) FILTER (WHERE rf = 1) AS first_level,
  max(level) FILTER (WHERE rl = 1) AS latest_level
FROM s GROUP BY user_id
"""

WEEKLY_LISTENERS_SQL = f"""
WITH uw AS (
  SELECT DISTINCT {USER_ID_SQL} AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start
  FROM listen_log WHERE page = 'NextSong'
), f AS (
  SELECT user_id, min(week_start) AS first_week FROM uw WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT uw.week_start, count(*) AS listeners, count(*) FILTER (WHERE uw.week_start = f.first_week) AS new_listeners
FROM uw JOIN f ON uw.user_id = f.user_id GROUP BY uw.week_start
"""

LISTENER_COHORT_RETENTION_SQL = f"""
WITH uw AS (
  SELECT DISTINCT {USER_ID_SQL} AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start
  FROM listen_log WHERE page = 'NextSong'
), f AS (
  SELECT user_id, min(week_start) AS first_week FROM uw WHERE user_id IS NOT NULL GROUP BY user_id
), c AS (
  SELECT f.first_week AS cohort_week, uw.week_start, count(*) AS listeners
  FROM uw JOIN f ON uw.user_id = f.user_id GROUP BY 1, 2
)
SELECT cohort_week, week_start, CAST(date_diff('day', cohort_week, week_start) // 7 AS INTEGER) AS weeks_since,
       listeners, max(CASE WHEN week_start = cohort_week THEN listeners END) OVER (PARTITION BY cohort_week) AS cohort_size
FROM c
"""
