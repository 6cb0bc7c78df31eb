"""What listeners play together, what they play each week, and who they were when.

All three reports reduce the log before they rank or compare anything:

- song pairs are counted on numbers instead of names, each pair once;
- a week's positions follow from how many entries have each number of plays,
  so no task ranks all entries of a week;
- a listener's plays are first reduced to runs within an hour, so a listener
  with very many plays is spread over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_ms_timestamp
from starloom.plans.music import ARTISTS_FIRST_RECORD_SQL, MATCHED_SONGPLAYS_SQL, SONGS_FIRST_RECORD_SQL, USER_ID_SQL
from starloom.plans.music import plays, user_plays


# Pairs of songs that one task counts or ranks; more pairs make more tasks, not larger ones.
PAIRS_PER_TASK = 2_000_000


def _pair_tasks(heard: DataFrame) -> int:
    """Tasks for the pairs of songs within the sessions of ``heard``, at least the session's default."""
    n = F.count(F.lit(1))
    pairs = heard.groupBy("sessionId").agg((n * (n - 1) / 2).alias("_pairs")).agg(F.sum("_pairs")).first()[0] or 0
    return max(int(heard.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), math.ceil(pairs / PAIRS_PER_TASK))


def songs_heard_together(log: DataFrame, names_path: str, k: int = 10) -> DataFrame:
    """For every played song, the ``k`` songs that share most sessions with it.

    A song is an exact (artist, song) pair. Ties go by artist, then song. The
    played songs are stored at ``names_path`` with a number each, which
    follows the order of their names.
    """
    played = plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    heard = played.select("sessionId", "artist", "song").distinct()
    numbered = heard.select("artist", "song").distinct().orderBy("artist", "song")
    numbered.withColumn("id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(names_path)
    names = log.sparkSession.read.parquet(names_path)

    ids = heard.join(names, ["artist", "song"]).select("sessionId", "id")
    # A pair has at most a row per session, and a song at most one per other song, so no task gets too many.
    tasks = _pair_tasks(heard)
    pairs = (
        ids.join(ids.withColumnRenamed("id", "other"), "sessionId").where("id < other")
        .repartition(tasks, "id", "other").groupBy("id", "other").agg(F.count(F.lit(1)).alias("sessions"))
    )
    both = pairs.select(
        F.inline(F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))), "sessions"
    ).repartition(tasks, "id")
    order = Window.partitionBy("id").orderBy(F.desc("sessions"), "other")
    best = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    others = names.select(F.col("artist").alias("other_artist"), F.col("song").alias("other_song"), F.col("id").alias("other"))
    return best.join(names, "id").join(others, "other").select(
        "artist", "song", "position", "other_artist", "other_song", "sessions"
    )


def weekly_song_chart(fact: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays and position of every (artist, title) per week, and its position the week before.

    ``fact`` holds plays with a resolved song and artist. Weeks start on
    Monday, UTC. Entries with as many plays share a position.
    """
    week = F.to_date(F.date_trunc("week", "start_time")).alias("week_start")
    per_song = fact.groupBy("song_id", "artist_id", week).agg(F.count(F.lit(1)).alias("plays"))
    entries = (
        per_song.join(songs.select("song_id", "title"), "song_id")
        .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
        .groupBy("week_start", "artist_name", "title").agg(F.sum("plays").alias("plays"))
    )
    sizes = entries.groupBy("week_start", "plays").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    positions = sizes.select("week_start", "plays", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("position"))
    weeks = Window.partitionBy("artist_name", "title").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return entries.join(positions, ["week_start", "plays"]).select(
        "week_start", "artist_name", "title", "plays", "position",
        F.when(follows, F.lag("position").over(weeks)).alias("previous_position"),
    )


def user_history_dimension(log: DataFrame) -> DataFrame:
    """Every version of a listener's name, gender and level, with its period.

    A version starts at a play that differs from the listener's play before
    it by ts, sessionId and itemInSession. The latest has no valid_to.
    """
    order = ["ts", "sessionId", "itemInSession"]
    values = F.struct("first_name", "last_name", "gender", "level")

    def starts(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag("_values").over(Window.partitionBy(*within).orderBy(*order, "_values"))
        return rows.withColumn("_new", ~F.col("_values").eqNullSafe(before)).where("_new").drop("_new")

    rows = user_plays(log).select("user_id", values.alias("_values"), *order, F.floor(F.col("ts") / 3_600_000).alias("_hour"))
    versions = starts(starts(rows, "user_id", "_hour"), "user_id")
    of_user = Window.partitionBy("user_id").orderBy(*order, "_values")
    return versions.select(
        "user_id",
        F.row_number().over(of_user).alias("version"),
        "_values.*",
        epoch_ms_timestamp("ts").alias("valid_from"),
        epoch_ms_timestamp(F.lead("ts").over(of_user)).alias("valid_to"),
    )


# Reference SQL (DuckDB dialect).

SONGS_HEARD_TOGETHER_SQL = """
WITH h AS (
  SELECT DISTINCT sessionId, artist, song FROM listen_log
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
), p AS (
  SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
  FROM h a JOIN h b ON a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song) GROUP BY ALL
)
SELECT artist, song, CAST(row_number() OVER (
         PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS INTEGER) AS position,
       other_artist, other_song, sessions
FROM p QUALIFY position <= 10
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH e AS (
  SELECT CAST(date_trunc('week', f.start_time) AS DATE) AS week_start, a.name AS artist_name, s.title, count(*) AS plays
  FROM ({MATCHED_SONGPLAYS_SQL}) f JOIN ({SONGS_FIRST_RECORD_SQL}) s ON f.song_id = s.song_id
  JOIN ({ARTISTS_FIRST_RECORD_SQL}) a ON f.artist_id = a.artist_id GROUP BY ALL
), r AS (
  SELECT *, rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS position FROM e
)
SELECT r.*, p.position AS previous_position
FROM r LEFT JOIN r p ON p.week_start = r.week_start - 7 AND p.artist_name = r.artist_name AND p.title = r.title
"""

USER_HISTORY_DIMENSION_SQL = f"""
WITH p AS (
  SELECT DISTINCT {USER_ID_SQL} AS user_id, ts, sessionId, itemInSession,
         row(firstName, lastName, gender, level) AS v, firstName, lastName, gender, level
  FROM listen_log WHERE page = 'NextSong' AND ({USER_ID_SQL}) IS NOT NULL
), c AS (
  SELECT *, lag(v) OVER w IS DISTINCT FROM v OR row_number() OVER w = 1 AS new
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, v)
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, firstName AS first_name, lastName AS last_name,
       gender, level, epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER w) AS valid_to
FROM c WHERE new WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, v)
"""
