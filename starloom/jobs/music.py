"""End-to-end music-star jobs: files in, stored tables out, counts returned.

Each job reads its sources with explicit schemas, builds the star under one
rule set and writes every table under ``out``; it returns one row per table
with the rows stored, counted from the written table. Outputs are replaced
on rerun, never appended.

- ``lake_star_job``: partitioned Parquet folders, lake rules;
- ``warehouse_star_job``: typed staging tables, then five tables filled from
  staging; songs and songplays are bucketed on song_id so that joining them
  needs no shuffle, and the small dimensions are plain files a join can
  broadcast;
- ``keyed_star_job``: keyed tables in a namespace, loaded songs first and
  then logs with insert-ignore / upsert / append rules;
- ``scheduled_star_refresh``: the hourly hashed-rule refresh with its
  quality gate;
- ``publish_star_to_database``: the lake star copied into a relational
  database over JDBC and read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import catalog, sinks
from starloom.functions.values import int_or_null, whole_number
from starloom.operators import loads, quality
from starloom.plans import batches, keyed, music, trends
from starloom.session import ensure_checkpoint_dir, ensure_utc
from starloom.sources import read_log_events, read_song_records

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]

LAKE_LAYOUT = {
    "songs": ["year", "artist_id"],
    "artists": [],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}
# Tables whose folders hold an artist's songs of one year: very many, of a row or two.
TINY_FOLDERS = {"songs"}


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _write(df: DataFrame, path: str, partition_by: list[str], tiny_folders: bool = False) -> int:
    """Replace the table at ``path`` and return the rows written."""
    if partition_by:
        return sinks.write_counted(df, lambda d: sinks.parquet_partitioned(d, path, partition_by, tiny_folders))
    return sinks.write_counted(df, lambda d: sinks.parquet_overwrite(d, path))


def lake_star_job(
    spark: SparkSession, song_path: str, log_path: str, out: str, fmt: str = "json"
) -> DataFrame:
    """Build the lake-rule star and write it as partitioned Parquet under ``out``."""
    ensure_utc(spark)
    catalog_df = read_song_records(spark, song_path, fmt)
    log = read_log_events(spark, log_path, fmt)
    tables = music.build_star(log, catalog_df, "lake")
    counts = [(name, _write(tables[name], f"{out}/{name}", LAKE_LAYOUT[name], name in TINY_FOLDERS)) for name in STAR_TABLES]
    return _counts(spark, counts)


def stage_song_records(catalog_df: DataFrame) -> DataFrame:
    """Song staging: the record as loaded, duration rounded to whole seconds."""
    return catalog_df.select(
        "num_songs",
        "artist_id",
        "artist_latitude",
        "artist_longitude",
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        whole_number("duration").alias("duration"),
        "year",
    )


def stage_log_events(log: DataFrame) -> DataFrame:
    """Event staging: every event, userId typed as int (non-integers NULL)."""
    return log.withColumn("userId", int_or_null("userId"))


# Tables bucketed on song_id, with the columns their files are sorted by, so
# that filters on time or year skip row groups.
WAREHOUSE_SORT = {"songs": ["year"], "songplays": ["start_time"]}


def warehouse_star_job(
    spark: SparkSession,
    song_path: str,
    log_path: str,
    out: str,
    fmt: str = "json",
    namespace: str = "music_warehouse",
    buckets: int | None = None,
) -> DataFrame:
    """Stage both sources into typed tables, then fill five warehouse-rule tables.

    songs and songplays are bucketed on song_id into ``buckets`` buckets
    (the session default when not given), so they join without a shuffle.
    Tables are recreated on every run, so counts do not change on rerun.
    """
    ensure_utc(spark)
    catalog.namespace_setup(spark, namespace, f"{out}/_namespace", reset=True)
    stage_song_records(read_song_records(spark, song_path, fmt)).write.mode("overwrite").parquet(f"{out}/staging_songs")
    stage_log_events(read_log_events(spark, log_path, fmt)).write.mode("overwrite").parquet(f"{out}/staging_events")
    for staging in ("staging_songs", "staging_events"):
        spark.sql(f"CREATE TABLE {namespace}.{staging} USING parquet LOCATION '{out}/{staging}'")
    staged_songs = spark.table(f"{namespace}.staging_songs")
    staged_events = spark.table(f"{namespace}.staging_events")

    # Staged durations are already whole numbers; the builders round again
    # harmlessly and read userId through the same int conversion.
    staged_catalog = staged_songs.withColumn("duration", F.col("duration").cast("double"))
    tables = {
        "songs": music.songs_distinct_rounded(staged_catalog),
        "artists": music.artists_distinct(staged_songs),
        "users": music.users_distinct_events(staged_events.withColumn("userId", F.col("userId").cast("string"))),
        "time": music.time_event_dates(staged_events),
        "songplays": music.songplays_warehouse(
            staged_events.withColumn("userId", F.col("userId").cast("string")), staged_catalog
        ),
    }
    buckets = buckets or sinks.default_buckets(spark)
    counts = []
    for name in STAR_TABLES:
        qualified = f"{namespace}.{name}"
        path = f"{out}/{name}"
        if name in WAREHOUSE_SORT:
            n = sinks.write_counted(
                tables[name], lambda d, q=qualified, p=path: sinks.bucketed_table(d, q, p, ["song_id"], WAREHOUSE_SORT[name], buckets)
            )
        else:
            n = _write(tables[name], path, [])
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        counts.append((name, n))
    return _counts(spark, counts)


def weekly_song_chart(
    log: DataFrame, catalog_df: DataFrame, out: str, namespace: str = "music_charts", buckets: int | None = None
) -> DataFrame:
    """Store the keyed songplays and songs for lookups by song and time, and chart them by week.

    Both are bucketed on song_id, so counting and naming the plays of a song needs no shuffle.
    """
    spark = log.sparkSession
    ensure_utc(spark)
    catalog.namespace_setup(spark, namespace, f"{out}/_namespace")
    tables = {"songplays": music.songplays_upsert(log, catalog_df), "songs": music.songs_first_record(catalog_df)}
    stored = {
        name: sinks.bucketed_table(
            df, f"{namespace}.{name}", f"{out}/{name}", ["song_id"], WAREHOUSE_SORT[name], buckets or sinks.default_buckets(spark)
        )
        for name, df in tables.items()
    }
    artists = music.artists_first_record(catalog_df)
    return trends.weekly_song_chart(music.matched_songplays(stored["songplays"]), stored["songs"], artists)


def keyed_star_job(
    spark: SparkSession,
    song_path: str,
    log_path: str,
    out: str,
    fmt: str = "json",
    namespace: str = "music_keyed",
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Reset the namespace, load songs then logs into keyed tables, and
    register each under ``namespace``. Returns the counts and the stored tables."""
    ensure_utc(spark)
    catalog.namespace_setup(spark, namespace, f"{out}/_namespace", reset=True)
    catalog_df = read_song_records(spark, song_path, fmt)
    log = read_log_events(spark, log_path, fmt)
    counts = []

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        counts.append((name, _write(df, path, [])))
        catalog.create_table(spark, namespace, name, keyed.SCHEMAS[name], path)
        return spark.table(f"{namespace}.{name}")

    stored = keyed.keyed_load(keyed.empty_state(spark), catalog_df, log, store)
    return _counts(spark, counts), stored


def star_conformance_report(spark: SparkSession, namespace: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Presence, key, type and required-column checks of the keyed star."""
    present = catalog.table_inventory(spark, namespace, STAR_TABLES)
    return keyed.conformance_report(spark, tables, present)


def reload_noop_check(spark: SparkSession, song_path: str, log_path: str, out: str, fmt: str = "json") -> DataFrame:
    """Load the keyed star once, store it, load the same input again onto the
    stored tables, and compare the two states table by table."""
    ensure_utc(spark)
    catalog_df = read_song_records(spark, song_path, fmt)
    log = read_log_events(spark, log_path, fmt)
    counts = {}

    def store_as(version: str):
        def store(name: str, df: DataFrame) -> DataFrame:
            path = f"{out}/{name}/{version}"
            counts[name, version] = _write(df, path, [])
            return spark.read.schema(keyed.SCHEMAS[name]).parquet(path)

        return store

    once = keyed.keyed_load(keyed.empty_state(spark), catalog_df, log, store_as("v1"))
    twice = keyed.keyed_load(once, catalog_df, log, store_as("v2"))
    rows = [(n, counts[n, "v1"], counts[n, "v2"], quality.bags_equal(once[n], twice[n])) for n in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_once bigint, rows_twice bigint, unchanged boolean")


def stage_hashed_sources(catalog_df: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staging of the hourly refresh: durations, coordinates and registration
    rounded to whole numbers as decimal(18,0); userId as int."""
    songs = catalog_df.select(
        "num_songs",
        "artist_id",
        whole_number("artist_latitude").alias("artist_latitude"),
        whole_number("artist_longitude").alias("artist_longitude"),
        "artist_location",
        "artist_name",
        "song_id",
        "title",
        whole_number("duration").alias("duration"),
        "year",
    )
    events = log.withColumns(
        {
            "length": whole_number("length"),
            "registration": whole_number("registration"),
            "userId": int_or_null("userId"),
        }
    )
    return songs, events


def _register(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Point table ``name`` at the Parquet files under ``path``."""
    catalog.drop_tables(spark, namespace, [name])
    spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{path}'")


HASHED_KEYS = {"songs": ["song_id"], "artists": ["artist_id"], "users": ["user_id"], "time": ["start_time"]}
SONGS_NULL_ID_CHECK = "SELECT count(*) FROM {songs} WHERE song_id IS NULL"


def scheduled_star_refresh(
    spark: SparkSession,
    song_path: str,
    log_path: str,
    out: str,
    fmt: str = "json",
    append_mode: bool = False,
    namespace: str = "music_hourly",
    checks: Sequence[tuple[str, object]] = (),
    run_date: dt.date | None = None,
) -> DataFrame:
    """Reset (unless ``append_mode``), stage both sources, append the fact,
    replace (or append-and-dedupe) the four dimensions, then gate on the
    songs table holding no NULL song_id and on the caller's ``checks``: pairs
    of a query over the tables in ``namespace`` and the value it must return.
    With a ``run_date``, only that day's log file under ``log_path`` is staged.

    Returns (name, value): each table's row count and ``songs_null_song_id``.
    Raises ``QualityCheckFailed`` after loading when a value is not the expected one.
    """
    ensure_utc(spark)
    if run_date is not None:
        log_path = f"{log_path.rstrip('/')}/{batches.render_log_path(run_date)}"
    catalog.namespace_setup(spark, namespace, f"{out}/_namespace", reset=not append_mode)
    songs_stage, events_stage = stage_hashed_sources(
        read_song_records(spark, song_path, fmt), read_log_events(spark, log_path, fmt)
    )
    songs_stage.write.mode("overwrite").parquet(f"{out}/staging_songs")
    events_stage.write.mode("overwrite").parquet(f"{out}/staging_events")
    staged_songs = spark.read.parquet(f"{out}/staging_songs").withColumn(
        "duration", F.col("duration").cast("double")
    )
    staged_events = (
        spark.read.parquet(f"{out}/staging_events")
        .withColumn("length", F.col("length").cast("double"))
        .withColumn("userId", F.col("userId").cast("string"))
    )

    # A reset recreates the fact empty before the run's plays are appended.
    fact = music.songplays_hashed(staged_events, staged_songs)
    fact.write.mode("append" if append_mode else "overwrite").parquet(f"{out}/songplays")
    stored_fact = spark.read.parquet(f"{out}/songplays")
    for name in ("staging_songs", "staging_events", "songplays"):
        _register(spark, namespace, name, f"{out}/{name}")
    dims = {
        "songs": music.songs_distinct_rounded(staged_songs),
        "artists": music.artists_distinct_rounded(
            staged_songs.withColumns(
                {
                    "artist_latitude": F.col("artist_latitude").cast("double"),
                    "artist_longitude": F.col("artist_longitude").cast("double"),
                }
            )
        ),
        "users": music.users_distinct_plays(staged_events),
        "time": music.time_fact_rows(stored_fact),
    }
    values = [("songplays", stored_fact.count())]
    for name, df in dims.items():
        base = f"{out}/{name}"
        if append_mode:
            previous = loads.read_current(spark, base, df.schema)
            if previous is None:  # the first run appends to an empty table
                previous = spark.createDataFrame([], df.schema)
            state = loads.append_dedup(previous, df, HASHED_KEYS[name])
        else:
            state = loads.truncate_insert(None, df)
        path = loads.publish_version(state, base)
        _register(spark, namespace, name, path)
        values.append((name, spark.table(f"{namespace}.{name}").count()))
    ok, observed = quality.check_sql_equals(spark, SONGS_NULL_ID_CHECK.format(songs=f"{namespace}.songs"), 0)
    values.append(("songs_null_song_id", int(observed)))
    if not ok:
        raise quality.QualityCheckFailed("songs", "songs_null_song_id", observed, 0)
    for query, expected in checks:
        ok, observed = quality.check_sql_equals(spark, query, expected)
        if not ok:
            raise quality.QualityCheckFailed(namespace, query, observed, expected)
    return spark.createDataFrame(values, "name string, value bigint")


def publish_star_to_database(
    spark: SparkSession,
    song_path: str,
    log_path: str,
    jdbc_url: str,
    fmt: str = "json",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Build the five lake-rule tables, copy each into a relational database
    (replacing it) and read it back.

    Reports rows written and read and whether the read-back rows equal the
    built rows as bags. Each built table is checkpointed first, which fixes
    its surrogate ids, so the copy and the comparison see the same rows.
    """
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    tables = music.build_star(read_log_events(spark, log_path, fmt), read_song_records(spark, song_path, fmt), "lake")
    rows = []
    for name in STAR_TABLES:
        built = tables[name].checkpoint()
        written = sinks.write_counted(built, lambda d, t=_db_name(name): sinks.jdbc_replace(d, jdbc_url, t, properties))
        split = {}
        if name == "songplays":
            low, high = built.agg(F.min("songplay_id"), F.max("songplay_id")).first()
            if low is not None:
                split = {"column": "songplay_id", "bounds": (int(low), int(high))}
        # Read the copy once; the checks then use the checkpointed rows.
        back = sinks.jdbc_read(spark, jdbc_url, _db_name(name), properties, **split)
        back = back.select(*[F.col(c).cast(built.schema[c].dataType).alias(c) for c in built.columns]).checkpoint()
        rows.append((name, written, back.count(), quality.bags_equal(built, back)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, same boolean")


def _db_name(table: str) -> str:
    # TIME is a reserved word in most SQL databases; quote every name.
    return f'"{table.upper()}"'


# Reference SQL (DuckDB dialect) for the counts each job reports.


def _count_rows(parts: list[tuple[str, str]], label: str = "table_name", value: str = "row_count") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, count(*) AS {value} FROM ({sql})" for name, sql in parts)


_LAKE_FACT_ROWS_SQL = """
SELECT l.ts FROM listen_log l LEFT JOIN song_catalog c
  ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration
WHERE l.page = 'NextSong'
"""

LAKE_STAR_JOB_SQL = _count_rows(
    [
        ("songs", "SELECT DISTINCT song_id FROM song_catalog"),
        ("artists", "SELECT DISTINCT artist_id FROM song_catalog"),
        ("users", f"SELECT DISTINCT {music.USER_ID_SQL} FROM listen_log WHERE page = 'NextSong'"),
        ("time", music.TIME_PLAY_SECONDS_SQL),
        ("songplays", _LAKE_FACT_ROWS_SQL),
    ]
)

WAREHOUSE_STAR_JOB_SQL = _count_rows(
    [
        ("songs", music.SONGS_DISTINCT_ROUNDED_SQL),
        ("artists", music.ARTISTS_DISTINCT_SQL),
        ("users", music.USERS_DISTINCT_EVENTS_SQL),
        ("time", music.TIME_EVENT_DATES_SQL),
        ("songplays", "SELECT l.ts FROM listen_log l JOIN song_catalog c ON l.song = c.title"),
    ]
)

_KEYED_PLAYS_SQL = f"SELECT ts FROM listen_log WHERE page = 'NextSong' AND ({music.USER_ID_SQL}) IS NOT NULL"

UPSERT_STAR_JOB_SQL = _count_rows(
    [
        ("songs", music.SONGS_FIRST_RECORD_SQL),
        ("artists", music.ARTISTS_FIRST_RECORD_SQL),
        ("users", music.USERS_LATEST_LEVEL_SQL),
        ("time", music.TIME_PLAY_MILLIS_SQL),
        ("songplays", _KEYED_PLAYS_SQL),
    ]
)

RELOAD_NOOP_CHECK_SQL = f"""
SELECT table_name, row_count AS rows_once,
       CASE WHEN table_name = 'songplays' THEN 2 * row_count ELSE row_count END AS rows_twice,
       table_name <> 'songplays' AS unchanged
FROM ({UPSERT_STAR_JOB_SQL})
"""

SCHEDULED_STAR_REFRESH_SQL = (
    _count_rows(
        [
            ("songplays", music.SONGPLAYS_HASHED_SQL),
            ("songs", music.SONGS_DISTINCT_ROUNDED_SQL),
            ("artists", music.ARTISTS_DISTINCT_ROUNDED_SQL),
            ("users", music.USERS_DISTINCT_PLAYS_SQL),
            ("time", music.SONGPLAYS_HASHED_SQL),
        ],
        label="name",
        value="value",
    )
    + f"\nUNION ALL\nSELECT 'songs_null_song_id' AS name, count(*) AS value FROM ({music.SONGS_DISTINCT_ROUNDED_SQL}) WHERE song_id IS NULL"
)

PUBLISH_STAR_TO_DATABASE_SQL = f"""
SELECT table_name, row_count AS rows_written, row_count AS rows_read, true AS same FROM ({LAKE_STAR_JOB_SQL})
"""
