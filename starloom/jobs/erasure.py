"""Erase listeners from stored tables.

Tables kept in folders by groups of listeners are cheap to change: a listener
stands in one folder of each, and the others are neither searched nor written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import sinks
from starloom.functions.values import int_or_null
from starloom.operators import quality
from starloom.operators.removal import finish_removal, remove_rows
from starloom.plans import music

GROUP = "listener_group"


def listener_of(table: str) -> Column:
    """The listener's id in a row of ``table``; the log holds it as text."""
    return int_or_null("userId") if table == "listen_log" else F.col("user_id")


def group_of(listener: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(listener.cast("long")), F.lit(groups)).cast("int")


def store_by_listener(df: DataFrame, table: str, path: str, groups: int) -> None:
    """Store ``table`` in a folder for each of ``groups`` groups of listeners."""
    sinks.parquet_partitioned(df.withColumn(GROUP, group_of(listener_of(table), groups)), path, [GROUP])


def erase_listeners(
    spark: SparkSession, tables: Mapping[str, str], user_ids: Sequence[int], work: str, groups: int | None = None
) -> DataFrame:
    """Remove the rows of ``user_ids`` from the Parquet ``tables`` (name to path).

    Only folders that hold such rows are written again; with ``groups``, as
    given to ``store_by_listener``, only the listeners' own are searched. A run
    that stops half-way loses no row: call again with the same ``work``. Rows
    without a listener stay. Returns per table: rows_before, rows_removed,
    rows_after. Raises ``QualityCheckFailed`` if a listed listener is left.
    """
    report = []
    for name, path in tables.items():
        finish_removal(spark, path, f"{work}/{name}")
        theirs = listener_of(name).isin(list(user_ids))
        listed = theirs
        if groups:
            ids = spark.createDataFrame([(i,) for i in user_ids], "id long")
            listed = F.col(GROUP).isin([r[0] for r in ids.select(group_of(F.col("id"), groups)).distinct().collect()]) & theirs
        stored = spark.read.parquet(path)
        before, removed = stored.count(), stored.where(listed).count()
        remove_rows(spark, path, listed, f"{work}/{name}")
        after, left = spark.read.parquet(path).agg(F.count(F.lit(1)), F.count_if(theirs)).first()
        if left or after != before - removed:
            raise quality.QualityCheckFailed(name, "rows_after", after, before - removed)
        report.append((name, before, removed, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


# Reference SQL (DuckDB dialect), for listener 77.

_USER_SQL = f"SELECT ({music.USER_ID_SQL}) AS user_id FROM listen_log"
_FACT_SQL = f"""
SELECT ({music.USER_ID_SQL}) AS user_id FROM listen_log l LEFT JOIN song_catalog c
  ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration WHERE l.page = 'NextSong'
"""

LISTENER_ERASURE_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE user_id = 77) AS rows_removed, "
    f"count(*) FILTER (WHERE user_id IS DISTINCT FROM 77) AS rows_after FROM ({sql})"
    for name, sql in [
        ("listen_log", _USER_SQL),
        ("users", f"SELECT DISTINCT user_id FROM ({_USER_SQL} WHERE page = 'NextSong')"),
        ("songplays", _FACT_SQL),
    ]
)
