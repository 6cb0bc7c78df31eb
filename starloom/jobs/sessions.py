"""Session-tables job: event CSV files to an extract and three lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import catalog, sinks
from starloom.operators import loads
from starloom.plans import sessions
from starloom.sources import read_event_csv

EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in sessions.EXTRACT_COLS])
SESSION_TABLES = ["song_by_session", "song_user_by_session", "user_by_song"]


def session_tables_job(
    spark: SparkSession,
    csv_path: str,
    out: str,
    fmt: str = "csv",
    namespace: str = "session_lookup",
    buckets: int | None = None,
) -> DataFrame:
    """Read every event CSV file under ``csv_path`` (any depth), write the
    extract as one quoted CSV data set with a header, and store the three
    lookup tables bucketed by partition key and sorted by clustering columns.

    The namespace forgets its tables first, so a rerun replaces all four
    outputs. Returns (table_name, row_count), counting data rows only.
    """
    catalog.namespace_setup(spark, namespace, f"{out}/_namespace", reset=True)
    events = read_event_csv(spark, csv_path, fmt)
    rows = sessions.extract_rows(events)
    sinks.csv_quote_all(rows.select(*sessions.EXTRACT_COLS), f"{out}/event_extract")
    counts = [("event_extract", sinks.read_quoted_csv(spark, f"{out}/event_extract", EXTRACT_SCHEMA).count())]
    n = buckets or sinks.default_buckets(spark)
    for name in SESSION_TABLES:
        bucket_cols, sort_cols = sessions.LAYOUTS[name]
        stored = sinks.bucketed_table(
            getattr(sessions, name)(rows), f"{namespace}.{name}", f"{out}/{name}", bucket_cols, sort_cols, n
        )
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Reference SQL (DuckDB dialect) for the counts the job reports.

SESSION_TABLES_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("event_extract", sessions.EVENT_EXTRACT_SQL),
        ("song_by_session", sessions.SONG_BY_SESSION_SQL),
        ("song_user_by_session", sessions.SONG_USER_BY_SESSION_SQL),
        ("user_by_song", sessions.USER_BY_SONG_SQL),
    ]
)


#: The key of each session table.
KEYS = {name: [*buckets, *sort] for name, (buckets, sort) in sessions.LAYOUTS.items()}


def update_session_tables(events: DataFrame, base: str) -> DataFrame:
    """Merge newly delivered events into the session tables under ``base``; the last write wins per key.

    Each table is published as a new version, sorted for its lookups, once it
    is complete, and read with ``loads.read_current``: a run that stops leaves
    the old ones, and the same batch again changes nothing. Returns per table
    rows_before, inserted and overwritten keys, those of them whose values
    changed, and rows_after.
    """
    spark = events.sparkSession
    rows = sessions.extract_rows(events)
    report = []
    for name, key in KEYS.items():
        batch = getattr(sessions, name)(rows)
        at = f"{base}/{name}"
        stored = loads.read_current(spark, at, batch.schema)
        if stored is None:
            stored = spark.createDataFrame([], batch.schema)
        values = F.struct(*[c for c in batch.columns if c not in key])
        old, new = stored.select(*key, values.alias("_old")), batch.select(*key, values.alias("_new"))
        met = new.join(old, key, "left")
        known = F.col("_old").isNotNull()
        inserted, overwritten, changed = met.agg(
            F.count_if(~known), F.count_if(known), F.count_if(known & ~F.col("_old").eqNullSafe(F.col("_new")))
        ).first()
        before = stored.count()
        merged = loads.upsert_last_wins(stored, batch, key, [])
        bucket, _ = sessions.LAYOUTS[name]
        loads.publish_version(merged.repartition(*bucket).sortWithinPartitions(*key), at)
        report.append((name, before, inserted, overwritten, changed, loads.read_current(spark, at, batch.schema).count()))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, inserted bigint, overwritten bigint, changed bigint, rows_after bigint"
    )


def _update_sql(name: str, sql: str) -> str:
    key = ", ".join(KEYS[name])
    same = " AND ".join(f"o.{c} = n.{c}" for c in KEYS[name])
    day = "TRY_CAST(regexp_extract(source_file, '-(\\d\\d)-events', 1) AS INTEGER)"
    old, new = (sql.replace("event_csv", f"(SELECT * FROM event_csv WHERE {day} BETWEEN {days})") for days in ("1 AND 15", "15 AND 30"))
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM ({old})) AS rows_before, count(*) FILTER (WHERE o.{KEYS[name][0]} IS NULL) AS inserted,
       count(o.{KEYS[name][0]}) AS overwritten, count(*) FILTER (WHERE o.{KEYS[name][0]} IS NOT NULL AND o IS DISTINCT FROM n) AS changed,
       (SELECT count(*) FROM (SELECT {key} FROM ({old}) UNION SELECT {key} FROM ({new}))) AS rows_after
FROM ({new}) n LEFT JOIN ({old}) o ON {same}"""


SESSION_TABLES_UPSERT_SQL = "\nUNION ALL\n".join(
    _update_sql(name, sql)
    for name, sql in [
        ("song_by_session", sessions.SONG_BY_SESSION_SQL),
        ("song_user_by_session", sessions.SONG_USER_BY_SESSION_SQL),
        ("user_by_song", sessions.USER_BY_SONG_SQL),
    ]
)
