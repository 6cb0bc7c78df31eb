"""Named queries over the raw inputs landed as Parquet in one folder.

Each function takes a SparkSession and the folder holding the landed inputs
(``song_catalog``, ``listen_log``, ``event_csv``, ``arrival_records``,
``city_demographics``, ``port_label_lines``, each ``<name>.parquet``) and
returns a DataFrame. Builders that must store a table first (query-first
session tables, loads into a stored table, end-to-end jobs) write under a
fresh folder in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom import sinks
from starloom.jobs import backfill, erasure
from starloom.jobs import music as music_jobs
from starloom.jobs import sessions as session_jobs
from starloom.jobs import travel as travel_jobs
from starloom.plans import batches, effects, listening, matching, music, sessions, stays, summaries, travel, trends
from starloom.session import ensure_utc, work_dir
from starloom.sources import RawTables
from starloom.sources.schemas import ARRIVAL_RECORD

EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in sessions.EXTRACT_COLS])


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    ensure_utc(spark)
    return RawTables(spark, source_dir)


# Travel star


def port_city_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.port_city_labels(_raw(spark, source_dir).port_label_lines)


def fact_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact, stored partitioned by city_code and read back."""
    raw = _raw(spark, source_dir)
    fact = travel.fact_immigration(raw.arrival_records, travel.port_city_labels(raw.port_label_lines))
    path = f"{work_dir(spark, 'fact-immigration')}/fact_immigration"
    sinks.parquet_partitioned(fact, path, ["city_code"])
    # The built schema keeps partition values as text ('007' stays '007').
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def dim_arrival_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.dim_arrival_date(_raw(spark, source_dir).arrival_records)


def dim_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.dim_visa(_raw(spark, source_dir).arrival_records)


def dim_personal(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.dim_personal(_raw(spark, source_dir).arrival_records)


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.dim_airline(_raw(spark, source_dir).arrival_records)


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel.dim_location(_raw(spark, source_dir).city_demographics)


def top_airlines(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    raw = _raw(spark, source_dir)
    arrivals = raw.arrival_records
    fact = travel.fact_immigration(arrivals, travel.port_city_labels(raw.port_label_lines))
    return travel.top_airlines(fact, travel.dim_airline(arrivals), k)


def top_cities_by_stay(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    raw = _raw(spark, source_dir)
    fact = travel.fact_immigration(raw.arrival_records, travel.port_city_labels(raw.port_label_lines))
    return travel.top_cities_by_stay(fact, travel.dim_location(raw.city_demographics), k)


def top_arrival_days(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    raw = _raw(spark, source_dir)
    arrivals = raw.arrival_records
    fact = travel.fact_immigration(arrivals, travel.port_city_labels(raw.port_label_lines))
    return travel.top_arrival_days(fact, travel.dim_arrival_date(arrivals), k)


def visitors_present_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.visitors_present_by_port(_raw(spark, source_dir).arrival_records)


def stay_factor_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return travel_jobs.stay_factor_job(_raw(spark, source_dir).arrival_records, f"{work_dir(spark, 'stay-factors')}/groups")


def strict_arrivals_load(spark: SparkSession, source_dir: str, raise_error: bool = False) -> DataFrame:
    raw, base = _raw(spark, source_dir), work_dir(spark, "strict-arrivals")
    return travel_jobs.strict_arrivals_load(
        raw.arrival_records, raw.port_label_lines, f"{base}/fact_immigration", f"{base}/unknown_codes", raise_error
    )


# Music star


def _log_and_catalog(spark: SparkSession, source_dir: str):
    raw = _raw(spark, source_dir)
    return raw.listen_log, raw.song_catalog


def users_latest_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.users_latest_level(_raw(spark, source_dir).listen_log)


def users_any_play(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.users_any_play(_raw(spark, source_dir).listen_log)


def users_distinct_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.users_distinct_events(_raw(spark, source_dir).listen_log)


def users_distinct_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.users_distinct_plays(_raw(spark, source_dir).listen_log)


def songs_first_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songs_first_record(_raw(spark, source_dir).song_catalog)


def songs_any_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songs_any_record(_raw(spark, source_dir).song_catalog)


def songs_distinct_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songs_distinct_rounded(_raw(spark, source_dir).song_catalog)


def artists_first_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.artists_first_record(_raw(spark, source_dir).song_catalog)


def artists_any_record(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.artists_any_record(_raw(spark, source_dir).song_catalog)


def artists_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.artists_distinct(_raw(spark, source_dir).song_catalog)


def artists_distinct_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.artists_distinct_rounded(_raw(spark, source_dir).song_catalog)


def time_play_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.time_play_seconds(_raw(spark, source_dir).listen_log)


def time_play_millis(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.time_play_millis(_raw(spark, source_dir).listen_log)


def time_event_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.time_event_dates(_raw(spark, source_dir).listen_log)


def time_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.time_fact_rows(music.songplays_hashed(*_log_and_catalog(spark, source_dir)))


def songplays_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songplays_lake(*_log_and_catalog(spark, source_dir))


def songplays_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songplays_warehouse(*_log_and_catalog(spark, source_dir))


def songplays_hashed(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songplays_hashed(*_log_and_catalog(spark, source_dir))


def songplays_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songplays_upsert(*_log_and_catalog(spark, source_dir))


def songplays_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.songplays_star_view(music.build_star(*_log_and_catalog(spark, source_dir), "keyed"))


def matched_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.matched_songplays(music.songplays_upsert(*_log_and_catalog(spark, source_dir)))


def fact_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.fact_key_repeats(music.songplays_hashed(*_log_and_catalog(spark, source_dir)))


# A sample lookup: an exact title, artist name and duration.
SAMPLE_SONG_LOOKUP = {"title": "Setanta matins", "artist_name": "Elena", "duration": 269.58834}


def song_lookup(
    spark: SparkSession,
    source_dir: str,
    title: str = SAMPLE_SONG_LOOKUP["title"],
    artist_name: str = SAMPLE_SONG_LOOKUP["artist_name"],
    duration: float = SAMPLE_SONG_LOOKUP["duration"],
) -> DataFrame:
    return music.song_lookup(_raw(spark, source_dir).song_catalog, title, artist_name, duration)


def log_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.log_file_counts(_raw(spark, source_dir).listen_log)


def top_played_songs(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return listening.top_played_songs(_raw(spark, source_dir).listen_log, k)


def late_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.late_log_rows(_raw(spark, source_dir).listen_log)


def session_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.session_activity(_raw(spark, source_dir).listen_log)


def level_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.level_change_counts(_raw(spark, source_dir).listen_log)


def weekly_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.weekly_listeners(_raw(spark, source_dir).listen_log)


def listener_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.listener_cohort_retention(_raw(spark, source_dir).listen_log)


def songs_heard_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return trends.songs_heard_together(_raw(spark, source_dir).listen_log, f"{work_dir(spark, 'song-pairs')}/names", k)


def user_history_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.user_history_dimension(_raw(spark, source_dir).listen_log)


def weekly_song_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return music_jobs.weekly_song_chart(*_log_and_catalog(spark, source_dir), work_dir(spark, "song-chart"))


def unmatched_play_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.unmatched_play_reasons(*_log_and_catalog(spark, source_dir))


def approx_song_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.approx_song_listeners(_raw(spark, source_dir).listen_log)


def approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.approx_daily_listeners(_raw(spark, source_dir).listen_log)


def plays_by_hour_and_level(spark: SparkSession, source_dir: str) -> DataFrame:
    log, catalog = _log_and_catalog(spark, source_dir)
    return listening.plays_by_hour_and_level(music.songplays_lake(log, catalog), music.time_play_seconds(log))


# Session tables

SESSION_NAMESPACE = "session_tables"


def _extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.extract_rows(_raw(spark, source_dir).event_csv)


def event_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract, written as quoted CSV with a header and read back."""
    path = f"{work_dir(spark, 'event-extract')}/extract"
    sinks.csv_quote_all(sessions.event_extract(_raw(spark, source_dir).event_csv), path)
    return sinks.read_quoted_csv(spark, path, EXTRACT_SCHEMA)


def song_at_session_item(spark: SparkSession, source_dir: str, session_id: int = 338, item: int = 4) -> DataFrame:
    # The key filter moves below the deduplication, so only its rows are shuffled and nothing is stored.
    return sessions.song_at_session_item(sessions.song_by_session(_extract(spark, source_dir)), session_id, item)


def session_playlist(spark: SparkSession, source_dir: str, user_id: int = 10, session_id: int = 182) -> DataFrame:
    return sessions.session_playlist(sessions.song_user_by_session(_extract(spark, source_dir)), user_id, session_id)


# Loads into stored tables

# A sample scheduled run date for staging one day's log file.
SAMPLE_RUN_DATE = datetime.date(2018, 11, 15)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the stored state at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_dedup_users(spark: SparkSession, source_dir: str) -> DataFrame:
    log = _raw(spark, source_dir).listen_log
    base = work_dir(spark, "append-dedup-users")
    stored = _stored(music.users_distinct_plays(batches.log_days(log, 1, 15)), f"{base}/stored")
    return batches.append_dedup_users(stored, batches.log_days(log, 16, 30))


def users_two_batch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    log = _raw(spark, source_dir).listen_log
    base = work_dir(spark, "users-upsert")
    stored = _stored(music.users_latest_level(batches.log_days(log, 1, 15)), f"{base}/stored")
    return batches.users_upsert(stored, batches.log_days(log, 16, 30))


def songplays_serial_two_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    log, catalog = _log_and_catalog(spark, source_dir)
    base = work_dir(spark, "songplays-serial")
    stored = _stored(music.songplays_upsert(batches.log_days(log, 1, 15), catalog), f"{base}/stored")
    return batches.songplays_append_serial(stored, batches.log_days(log, 16, 30), catalog)


def constrained_songs_load(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "constrained-songs")
    return batches.constrained_songs_load(_raw(spark, source_dir).song_catalog, f"{base}/songs", f"{base}/quarantine")


def period_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    log, catalog = _log_and_catalog(spark, source_dir)
    path = f"{work_dir(spark, 'period-refresh')}/songplays"
    return batches.period_refresh_load(log, batches.log_days(log, 28, 30), catalog, path)


def stage_run_period(spark: SparkSession, source_dir: str, run_date: datetime.date = SAMPLE_RUN_DATE) -> DataFrame:
    path = f"{work_dir(spark, 'staging')}/staging_events"
    return batches.stage_run_period(_raw(spark, source_dir).listen_log, run_date, path)


def dated_backfill_job(
    spark: SparkSession, source_dir: str, checks: Sequence[tuple[str, object]] = (backfill.NO_NULL_SONG_ID,)
) -> DataFrame:
    return backfill.dated_backfill_job(*_log_and_catalog(spark, source_dir), work_dir(spark, "backfill"), checks)


def listener_erasure_job(spark: SparkSession, source_dir: str, user_ids: Sequence[int] = (77,)) -> DataFrame:
    """Erase listeners from stored copies of the log and the lake-rule tables."""
    log, catalog_df = _log_and_catalog(spark, source_dir)
    base, groups = work_dir(spark, "erasure"), sinks.default_buckets(spark)
    tables = {"listen_log": log, "users": music.users_any_play(log), "songplays": music.songplays_lake(log, catalog_df)}
    for name, df in tables.items():
        erasure.store_by_listener(df, name, f"{base}/{name}", groups)
    return erasure.erase_listeners(spark, {name: f"{base}/{name}" for name in tables}, user_ids, f"{base}/remaining", groups)


def session_tables_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the session tables of the files of days 1 to 15, then merge those of days 15 to 30 into them."""
    events = _raw(spark, source_dir).event_csv
    base = work_dir(spark, "session-updates")
    session_jobs.update_session_tables(batches.log_days(events, 1, 15), base)
    return session_jobs.update_session_tables(batches.log_days(events, 15, 30), base)


def export_plays_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse fact from the log and from the event export, which names no user."""
    raw = _raw(spark, source_dir)
    base = work_dir(spark, "export-plays")
    return batches.export_plays_load([raw.listen_log, raw.event_csv.drop("userId")], raw.song_catalog, f"{base}/songplays", f"{base}/rejected")


def nearest_song_match(spark: SparkSession, source_dir: str, max_gap: float = 1.0) -> DataFrame:
    log, catalog_df = _log_and_catalog(spark, source_dir)
    return matching.nearest_song_match(music.plays(log), catalog_df, max_gap)


def overstay_report(spark: SparkSession, source_dir: str, as_of: datetime.date | None = None) -> DataFrame:
    return stays.overstay_report(_raw(spark, source_dir).arrival_records, as_of)


def active_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly and monthly listeners per day: the files of the month but the last are summarised first, then that one."""
    log = _raw(spark, source_dir).listen_log
    path = f"{work_dir(spark, 'daily-summaries')}/days"
    for first, last in ((1, 29), (30, 31)):
        summaries.store_daily_summaries(batches.log_days(log, first, last), path)
    return summaries.active_listeners(spark.read.parquet(path))


def stay_effects(spark: SparkSession, source_dir: str, penalty: float = 1.0) -> DataFrame:
    return effects.stay_effects(_raw(spark, source_dir).arrival_records, penalty)


# Profiles and checks


#: Tables stored in folders: the column that names the folder, and the key.
FOLDERS = {"song_catalog": ("year", "song_id"), "arrival_records": ("i94port", "cicid")}


PARTITION_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""(WITH k AS (SELECT CAST({folder} AS VARCHAR) AS folder, {key} AS key, count(*) AS n FROM {name} GROUP BY ALL),
s AS (SELECT key FROM k WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1),
f AS (SELECT folder, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE k.key IS NULL), 0)::BIGINT AS nulls, count(k.key) AS keys,
             count(*) AS distinct_keys, count(s.key) AS elsewhere FROM k LEFT JOIN s ON k.key = s.key GROUP BY folder)
SELECT '{name}' AS table_name, folder, rows, nulls, rows - nulls - keys, elsewhere,
       CASE WHEN rows > distinct_keys THEN 'unique_key' WHEN nulls > 0 THEN 'key_not_null' ELSE 'none' END FROM f)"""
    for name, (folder, key) in FOLDERS.items()
)

# The natural key of each raw input.
SOURCE_KEYS = {
    "song_catalog": ["song_id"],
    "listen_log": ["sessionId", "itemInSession"],
    "event_csv": ["sessionId", "itemInSession"],
    "arrival_records": ["cicid"],
    "city_demographics": ["city", "state", "race"],
    "port_label_lines": ["line_no"],
}


def _key_profile_sql(table: str, key: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT row({', '.join(key)})) AS distinct_keys, "
        f"count(*) FILTER (WHERE {any_null}) AS null_keys, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows FROM {table}"
    )


SOURCE_KEY_PROFILE_SQL = "\nUNION ALL\n".join(_key_profile_sql(t, k) for t, k in SOURCE_KEYS.items())


# End-to-end jobs over the landed inputs

# An embedded in-memory database that only this process sees.
EMBEDDED_DATABASE_URL = "jdbc:derby:memory:starloom_publish;create=true"


def _paths(source_dir: str) -> tuple[str, str]:
    root = source_dir.rstrip("/")
    return f"{root}/song_catalog.parquet", f"{root}/listen_log.parquet"


def lake_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    songs, log = _paths(source_dir)
    return music_jobs.lake_star_job(spark, songs, log, work_dir(spark, "lake-star"), fmt="parquet")


def warehouse_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    songs, log = _paths(source_dir)
    return music_jobs.warehouse_star_job(spark, songs, log, work_dir(spark, "warehouse-star"), fmt="parquet")


def upsert_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    songs, log = _paths(source_dir)
    counts, _ = music_jobs.keyed_star_job(spark, songs, log, work_dir(spark, "keyed-star"), fmt="parquet")
    return counts


def star_conformance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    songs, log = _paths(source_dir)
    namespace = "music_keyed_checked"
    _, tables = music_jobs.keyed_star_job(
        spark, songs, log, work_dir(spark, "keyed-star"), fmt="parquet", namespace=namespace
    )
    return music_jobs.star_conformance_report(spark, namespace, tables)


def reload_noop_check(spark: SparkSession, source_dir: str) -> DataFrame:
    songs, log = _paths(source_dir)
    return music_jobs.reload_noop_check(spark, songs, log, work_dir(spark, "reload-check"), fmt="parquet")


def scheduled_star_refresh(spark: SparkSession, source_dir: str, append_mode: bool = False) -> DataFrame:
    songs, log = _paths(source_dir)
    return music_jobs.scheduled_star_refresh(
        spark, songs, log, work_dir(spark, "hourly-star"), fmt="parquet", append_mode=append_mode
    )


def publish_star_to_database(spark: SparkSession, source_dir: str, jdbc_url: str = EMBEDDED_DATABASE_URL) -> DataFrame:
    songs, log = _paths(source_dir)
    return music_jobs.publish_star_to_database(spark, songs, log, jdbc_url, fmt="parquet")


def session_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/event_csv.parquet"
    return session_jobs.session_tables_job(spark, path, work_dir(spark, "session-tables"), fmt="parquet")


def travel_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = source_dir.rstrip("/")
    return travel_jobs.travel_star_job(
        spark,
        f"{root}/arrival_records.parquet",
        f"{root}/port_label_lines.parquet",
        f"{root}/city_demographics.parquet",
        work_dir(spark, "travel-star"),
        label_fmt="parquet",
        demographics_fmt="parquet",
    )


def _column_profile_sql(table: str, schema: T.StructType, max_null_share: float = 0.5) -> str:
    parts = []
    for f in schema.fields:
        filled = f"{f.name} IS NOT NULL"
        if isinstance(f.dataType, T.DoubleType):
            filled += f" AND NOT isnan({f.name})"
        parts.append(
            f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) FILTER (WHERE {filled}) AS non_null, "
            f"(count(*) - count(*) FILTER (WHERE {filled})) / count(*) AS null_share, "
            f"(count(*) - count(*) FILTER (WHERE {filled})) / count(*) > {max_null_share} AS drop_candidate FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


ARRIVAL_COLUMN_PROFILE_SQL = _column_profile_sql("arrival_records", ARRIVAL_RECORD)
