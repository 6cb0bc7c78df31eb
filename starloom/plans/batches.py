"""Loading a later batch into a stored table, and other load scenarios.

Each scenario is written as (stored state, incoming batch) -> new state, and
the state a later batch meets is a table read back from storage, never an
in-memory shortcut. Batches split the activity log by the day named in each
file's path, which is how a scheduled load receives it.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.contracts import TableContract
from starloom.functions.timeparts import epoch_ms_seconds
from starloom.functions.values import bigint_or_null, file_day, int_or_null
from starloom.operators import loads
from starloom.operators.relational import with_defaults
from starloom.plans import keyed, music
from starloom.sources import read_log_events
from starloom.sources.readers import copy_json_paths
from starloom.sources.schemas import LOG_EVENT, STAGED_EVENT, with_source_file

# The activity log's path for one day's file, relative to the log root.
LOG_PATH_TEMPLATE = "log_data/{year:04d}/{month:02d}/{year:04d}-{month:02d}-{day:02d}-events.json"

def song_rules() -> list:
    """The songs table's constraints, in the order they are checked: song_id,
    title and duration filled, then song_id, title and artist_id within 256
    characters."""
    return keyed.CONTRACTS["songs"].rules()


def log_days(log: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Log rows from the files of days ``first_day`` .. ``last_day``."""
    return log.where(file_day("source_file").between(first_day, last_day))


def append_dedup_users(stored: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Append the batch's distinct user rows, then keep one row per user,
    stored rows winning."""
    return loads.append_dedup(stored, music.users_distinct_plays(batch_log), ["user_id"])


def users_upsert(stored: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Upsert the batch's plays into a stored user table: new users from their
    first play, known users keep names and take their last play's level."""
    return loads.upsert_first_last(
        stored, music.user_plays(batch_log), ["user_id"], ["first_name", "last_name", "gender"], ["level"], music.LOG_ORDER
    )


def songplays_append_serial(stored: DataFrame, batch_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the batch's plays to a stored keyed fact, ids continuing after
    the stored maximum without gaps, in load order."""
    lookup = music.song_match_lookup(music.songs_first_record(catalog), music.artists_first_record(catalog))
    fresh = music.keyed_fact(music.keyed_play_rows(batch_log), lookup, start=keyed.max_id(stored) + 1)
    return loads.fact_append(stored, fresh)


def song_constraint_rows(catalog: DataFrame) -> DataFrame:
    """Song rows tagged with the first broken constraint (``reason``), or NULL."""
    rows = catalog.select("source_file", *music.SONG_COLS)
    return loads.constrained_rows(rows, song_rules())


def constrained_songs_load(catalog: DataFrame, songs_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted song rows to ``songs_path`` and rejected ones, with
    reasons, to ``quarantine_path``; return the quarantined rows.

    All rules are evaluated on every row before anything is written, so each
    record lands in exactly one of the two tables.
    """
    tagged = song_constraint_rows(catalog)
    tagged.where(F.col("reason").isNull()).select(*music.SONG_COLS).write.mode("overwrite").parquet(songs_path)
    tagged.where(F.col("reason").isNotNull()).select("source_file", "song_id", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return tagged.sparkSession.read.parquet(quarantine_path)


PLAY_DATE_COLS = ["play_date", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def plays_by_date(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake-rule plays with their UTC play date, for date-partitioned storage."""
    fact = music.songplays_lake(log, catalog)
    return fact.withColumn("play_date", F.to_date("start_time")).select(*PLAY_DATE_COLS)


def period_refresh_load(log: DataFrame, batch_log: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Load all plays partitioned by play date, then reload ``batch_log``,
    replacing only the dates it holds; return the final table."""
    loads.period_refresh(plays_by_date(log, catalog), path, ["play_date"])
    loads.period_refresh(plays_by_date(batch_log, catalog), path, ["play_date"])
    return log.sparkSession.read.parquet(path).select(*PLAY_DATE_COLS)


def render_log_path(run_date: _dt.date) -> str:
    """The log file of one run date, relative to the log root."""
    return LOG_PATH_TEMPLATE.format(year=run_date.year, month=run_date.month, day=run_date.day)


def stage_log_file(spark: SparkSession, log_root: str, run_date: _dt.date, staging_path: str, fmt: str = "json") -> DataFrame:
    """Replace the staging table with the raw log file of one run date, read
    from the path rendered under ``log_root``; a missing file stages nothing."""
    try:
        staged = read_log_events(spark, f"{log_root.rstrip('/')}/{render_log_path(run_date)}", fmt)
        staged.write.mode("overwrite").parquet(staging_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], with_source_file(LOG_EVENT)).write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(with_source_file(LOG_EVENT)).parquet(staging_path)


def stage_run_period(log: DataFrame, run_date: _dt.date, staging_path: str) -> DataFrame:
    """Replace the staging table with the rows of the run date's log file.

    Rows of other dates in that file stay (late rows); rows of the run date
    in later files do not. Staging twice leaves the same rows.
    """
    staged = log.where(F.col("source_file") == F.lit(render_log_path(run_date)))
    staged.write.mode("overwrite").parquet(staging_path)
    return log.sparkSession.read.schema(log.schema).parquet(staging_path)


def stage_events_by_paths(spark: SparkSession, log_dir: str, staging_path: str, paths: Sequence[str] | None = None) -> DataFrame:
    """Replace the staging table with the JSON log lines under ``log_dir``.

    The n-th of ``paths`` fills the n-th column of ``STAGED_EVENT``; by
    default each column has the key of its own name.
    """
    paths = [f"$.{c}" for c in STAGED_EVENT.names] if paths is None else paths
    copy_json_paths(spark, log_dir, paths, STAGED_EVENT).write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(STAGED_EVENT).parquet(staging_path)


# Reference SQL (DuckDB dialect).

CONSTRAINED_SONGS_LOAD_SQL = """
SELECT source_file, song_id, CASE
  WHEN song_id IS NULL THEN 'null_song_id'
  WHEN title IS NULL THEN 'null_title'
  WHEN duration IS NULL THEN 'null_duration'
  WHEN length(song_id) > 256 THEN 'too_long_song_id'
  WHEN length(title) > 256 THEN 'too_long_title'
  WHEN length(artist_id) > 256 THEN 'too_long_artist_id'
END AS reason
FROM song_catalog
WHERE song_id IS NULL OR title IS NULL OR duration IS NULL
   OR length(song_id) > 256 OR length(title) > 256 OR length(artist_id) > 256
"""

STAGE_RUN_PERIOD_SQL_TEMPLATE = "SELECT * FROM listen_log WHERE source_file = '{path}'"

PERIOD_REFRESH_LOAD_SQL = r"""
WITH p AS (
  SELECT l.*, c.song_id, c.artist_id, c.artist_location,
         epoch_ms((l.ts // 1000) * 1000) AS start_second,
         CAST(regexp_extract(l.source_file, '(\d{4})-(\d{2})-(\d{2})', 3) AS INTEGER) AS file_day
  FROM listen_log l LEFT JOIN song_catalog c
    ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration
  WHERE l.page = 'NextSong'
), batch_dates AS (
  SELECT DISTINCT CAST(start_second AS DATE) AS d FROM p WHERE file_day BETWEEN 28 AND 30
)
SELECT CAST(start_second AS DATE) AS play_date, start_second AS start_time,
       CASE WHEN regexp_full_match(userId, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
       level, song_id, artist_id, sessionId AS session_id, artist_location AS location, userAgent AS user_agent
FROM p
WHERE CAST(start_second AS DATE) NOT IN (SELECT d FROM batch_dates) OR file_day BETWEEN 28 AND 30
"""


#: The warehouse fact as deliveries fill it: required columns, and the default of a column that a delivery lacks.
EXPORTED_PLAYS = TableContract(
    "songplays",
    T.StructType(
        [
            T.StructField("start_time", T.TimestampType()), T.StructField("user_id", T.IntegerType()), T.StructField("level", T.StringType()),
            T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()), T.StructField("session_id", T.LongType()),
            T.StructField("location", T.StringType()), T.StructField("user_agent", T.StringType()),
        ]
    ),
    required=("start_time", "user_id"),
    defaults={"user_id": 0},
)


def delivered_plays(delivery: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the warehouse fact from log events whose numbers may be text, with the columns that were delivered."""
    sources = {
        "start_time": ("ts", epoch_ms_seconds(bigint_or_null("ts"))), "user_id": ("userId", int_or_null("userId")), "level": ("level", F.col("level")),
        "session_id": ("sessionId", bigint_or_null("sessionId")), "user_agent": ("userAgent", F.col("userAgent")),
    }
    events = delivery.select("song", *[value.alias(name) for name, (source, value) in sources.items() if source in delivery.columns])
    songs = catalog.select(F.col("title").alias("song"), "song_id", "artist_id", F.col("artist_location").alias("location"))
    return events.join(songs, "song").drop("song")


def export_plays_load(deliveries: Sequence[DataFrame], catalog: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Load the warehouse fact from deliveries with different columns; return it.

    A default fills a column that a whole delivery lacks, never a NULL in one
    that was delivered. Rows that break a rule are stored with its name under
    ``quarantine_path``.
    """
    c = EXPORTED_PLAYS
    rows = functools.reduce(DataFrame.unionByName, (with_defaults(delivered_plays(d, catalog), c.defaults, c.schema) for d in deliveries))
    tagged = loads.constrained_rows(rows, c.rules())
    tagged.where("reason is not null").write.mode("overwrite").parquet(quarantine_path)
    tagged.where("reason is null").drop("reason").write.mode("overwrite").parquet(fact_path)
    return catalog.sparkSession.read.schema(c.schema).parquet(fact_path)


def _exported_sql(table: str, user: str, agent: str) -> str:
    session = r"CASE WHEN regexp_full_match(CAST(sessionId AS VARCHAR), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(sessionId AS BIGINT) END"
    ts = r"CASE WHEN regexp_full_match(CAST(ts AS VARCHAR), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(ts AS BIGINT) END"
    return f"""SELECT epoch_ms(({ts} // 1000) * 1000) AS start_time, {user} AS user_id, level, song_id, artist_id, {session} AS session_id,
       artist_location AS location, {agent} AS user_agent FROM {table} JOIN song_catalog ON song = title"""


EXPORT_PLAYS_LOAD_SQL = f"""
SELECT * FROM ({_exported_sql("listen_log", music.USER_ID_SQL, "userAgent")} UNION ALL {_exported_sql("event_csv", "0", "NULL")})
WHERE start_time IS NOT NULL AND user_id IS NOT NULL
"""
