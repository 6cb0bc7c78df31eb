"""Backfill the hashed-rule star one log date at a time.

A run only adds what its date brings: the fact keeps one folder per run date,
and a dimension gets the keys it doesn't hold yet, so stored rows are neither
read back whole nor written again. The song records that plays are matched with
are dealt out once and kept, not once for each date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import catalog, sinks
from starloom.operators import quality
from starloom.operators.dedup import any_by_key
from starloom.operators.loads import read_if_stored
from starloom.plans import batches, music
from starloom.session import ensure_utc
from starloom.sources import read_parquet_partition

#: A query on the stored tables and the value that it must return.
NO_NULL_SONG_ID = ("SELECT count(*) FROM songs WHERE song_id IS NULL", 0)
KEYS = {"users": "user_id", "time": "start_time", "songs": "song_id", "artists": "artist_id"}


def run_dates(log: DataFrame) -> list[dt.date]:
    """The dates whose log file, as ``render_log_path`` names it, holds rows."""
    day = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})-events\.json$", 1).try_cast("date").alias("day")
    named = log.select("source_file", day).where("day is not null").distinct().collect()  # one row per file
    return sorted(r["day"] for r in named if r["source_file"] == batches.render_log_path(r["day"]))


def _append_new_keys(stored_path: str, batch: DataFrame, key: str) -> int:
    """Append one row for each key (NULL is one) that the stored table lacks; returns their number."""
    stored = read_if_stored(batch.sparkSession, stored_path, batch.schema)
    fresh = any_by_key(batch, [key])
    if stored is not None:
        fresh = fresh.join(stored.select(F.col(key).alias("_stored")), F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
    return sinks.write_counted(fresh, lambda d: d.write.mode("append").parquet(stored_path))


def dated_backfill_job(
    log: DataFrame, song_catalog: DataFrame, out: str, checks: Sequence[tuple[str, object]] = (NO_NULL_SONG_ID,)
) -> DataFrame:
    """Load every log date into empty tables under ``out``, oldest first.

    Each run stages its date's file, stores its plays, adds new keys to the
    four dimensions and then runs ``checks`` on songplays, users, songs,
    artists and time. The first value that differs raises
    ``QualityCheckFailed``, and later dates don't run. Song records are the
    same in every run, so the first one loads them.

    Returns per run_date: staged_rows and the fact_rows, new_users and
    new_times it added.
    """
    spark = log.sparkSession
    ensure_utc(spark)
    # One pass over the log puts each date's rows in a folder of its own, which is all that date's run reads.
    # Every task writes the dates it meets: whole log rows are several times as large in a shuffle as in the files.
    days = run_dates(log)
    files = spark.createDataFrame([(batches.render_log_path(d), d) for d in days], "source_file string, run_date date")
    log.join(F.broadcast(files), "source_file").write.mode("overwrite").partitionBy("run_date").parquet(f"{out}/staging_events")
    songs = music.hashed_songs(song_catalog).repartition(spark.sparkContext.defaultParallelism, *music.HASHED_MATCH).persist()
    try:
        return _load_dates(days, log, song_catalog, songs, out, checks)
    finally:
        songs.unpersist()


def _load_dates(
    days: Sequence[dt.date], log: DataFrame, song_catalog: DataFrame, songs: DataFrame, out: str, checks: Sequence[tuple[str, object]]
) -> DataFrame:
    """The runs of ``dated_backfill_job`` over staged dates; ``songs`` are the ``hashed_songs`` of the catalog."""
    spark = log.sparkSession
    report, schemas = [], {}
    for day in days:
        staged = read_parquet_partition(spark, f"{out}/staging_events", log.schema, run_date=day).select(*log.columns)
        fact_path = f"{out}/songplays/run_date={day}"
        fact = music.hashed_fact(staged, songs)
        fact_rows = sinks.write_counted(fact, lambda d, p=fact_path: sinks.parquet_overwrite(d, p))
        incoming = {
            "users": music.users_distinct_plays(staged),
            "time": music.time_fact_rows(spark.read.schema(fact.schema).parquet(fact_path)),
        }
        if not report:
            incoming["songs"] = music.songs_distinct_rounded(song_catalog)
            incoming["artists"] = music.artists_distinct_rounded(song_catalog)
        added = {name: _append_new_keys(f"{out}/{name}", rows, KEYS[name]) for name, rows in incoming.items()}
        schemas |= {"songplays": fact.schema} | {name: rows.schema for name, rows in incoming.items()}
        stored = {name: spark.read.schema(schema).parquet(f"{out}/{name}") for name, schema in schemas.items()}
        for query, expected in checks:
            observed = catalog.sql_over_views(spark, stored, query).first()
            catalog.drop_views(spark, stored)
            if observed is None or observed[0] != expected:
                raise quality.QualityCheckFailed(str(day), query, observed and observed[0], expected)
        report.append((day, staged.count(), fact_rows, added["users"], added["time"]))
    return spark.createDataFrame(
        report, "run_date date, staged_rows bigint, fact_rows bigint, new_users bigint, new_times bigint"
    )


# Reference SQL (DuckDB dialect).

DATED_BACKFILL_JOB_SQL = rf"""
WITH l AS (
  SELECT *, TRY_CAST(regexp_extract(source_file, '(\d{{4}}-\d{{2}}-\d{{2}})-events', 1) AS DATE) AS run_date FROM listen_log
), f AS (
  SELECT run_date, {music.START_SECOND_SQL} AS start_time, {music.USER_ID_SQL} AS user_id, c.song_id
  FROM l LEFT JOIN song_catalog c ON l.song = c.title AND l.artist = c.artist_name
   AND CAST(l.length AS DECIMAL(18,0)) = CAST(c.duration AS DECIMAL(18,0))
  WHERE page = 'NextSong'
), u AS (SELECT user_id, min(run_date) AS run_date FROM f GROUP BY user_id),
t AS (SELECT start_time, min(run_date) AS run_date FROM f GROUP BY start_time)
SELECT run_date, count(*) AS staged_rows,
       (SELECT count(*) FROM f WHERE f.run_date = l.run_date) AS fact_rows,
       (SELECT count(*) FROM u WHERE u.run_date = l.run_date) AS new_users,
       (SELECT count(*) FROM t WHERE t.run_date = l.run_date) AS new_times
FROM l WHERE run_date IS NOT NULL GROUP BY run_date
"""
