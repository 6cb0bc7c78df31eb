"""Load modes: how a batch of incoming rows meets a stored table.

Each mode is a pure function from (stored state, incoming batch) to the new
state, so it can be tested without files and written wherever the caller
keeps the table. Spark has no arrival order, so modes that pick a winner
take an explicit ``order``; stored rows always count as earlier than
incoming rows.

Writing the new state over the folder it was read from is not possible in
one step (Spark would delete its own input), so ``publish_version`` writes
each state to a fresh folder before readers turn to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.dedup import first_by_key

_STORED = "_from_batch"


def _tag(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return stored.withColumn(_STORED, F.lit(0)).unionByName(batch.withColumn(_STORED, F.lit(1)))


def fact_append(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Append: every incoming row is added; a rerun adds it again."""
    return stored.unionByName(batch)


def truncate_insert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the table's contents with the batch."""
    return batch


def insert_ignore(stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Insert rows whose key is new; the first row per key wins, stored first.

    Rows with a NULL key part are rejected, as a primary key would. Keys
    already stored are left as they are, duplicates included.
    """
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & F.col(k).isNotNull()
    fresh = first_by_key(batch.where(not_null), key, order)
    new_keys = fresh.join(stored.select(*key), list(key), "left_anti")
    return stored.unionByName(new_keys.select(*stored.columns))


def upsert_first_last(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert where ``first_cols`` keep their earliest value and ``last_cols``
    take the latest (``INSERT ... ON CONFLICT DO UPDATE SET last = excluded.last``).

    One grouped aggregation over the union: ``min_by`` / ``max_by`` on the
    arrival order, with stored rows before every batch row. The result is
    the same as loading stored and batch rows one by one in that order.
    """
    out_cols = list(key) + [c for c in stored.columns if c not in key]
    rank = F.struct(F.col(_STORED), *[F.col(o) for o in order])
    filler = {o: F.lit(None).cast(batch.schema[o].dataType) for o in order}
    merged = _tag(stored.withColumns(filler), batch.select(*stored.columns, *order))
    agg = merged.groupBy(*key).agg(
        F.min_by(F.struct(*first_cols), rank).alias("_first"),
        F.max_by(F.struct(*last_cols), rank).alias("_last"),
    )
    return agg.select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in first_cols], *[F.col(f"_last.{c}").alias(c) for c in last_cols]
    ).select(*out_cols)


def upsert_last_wins(stored: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert where the whole row is replaced: the last row per key wins.

    Batch rows beat stored rows, and among batch rows the last in ``order``.
    """
    filler = {o: F.lit(None).cast(batch.schema[o].dataType) for o in order}
    merged = _tag(stored.withColumns(filler), batch.select(*stored.columns, *order))
    winners = first_by_key(merged, key, [F.col(_STORED).desc()] + [F.col(o).desc_nulls_last() for o in order])
    return winners.select(*stored.columns)


def append_dedup(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append, then keep one row per key (NULL is one key), stored rows winning.

    Unlike ``insert_ignore`` this also collapses duplicates already stored.
    """
    merged = _tag(stored, batch.select(*stored.columns))
    return first_by_key(merged, key, [_STORED]).select(*stored.columns)


def constrained_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Tag each row with ``reason``: the name of the first broken rule, or NULL.

    ``rules`` are (name, condition that must hold) pairs, checked in order.
    """
    reason = F.lit(None).cast("string")
    for name, holds in reversed(list(rules)):
        reason = F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet rows under ``path``, or None if nothing was ever stored there.

    Any other failure to read them is raised, so that unreadable rows are
    never taken for missing ones.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


PUBLISHED = T.StructType([T.StructField("id", T.LongType())])


def publish_version(df: DataFrame, base: str, version: int | None = None) -> str:
    """Store a new state of the table kept under ``base`` and make it current.

    The state goes to its own ``v<version>`` folder (the next number when not
    given). Once complete, its number is added to the list of published
    versions, which only ever grows: whenever a run stops, readers find the
    last complete state.
    """
    spark = df.sparkSession
    if version is None:
        latest = current_version(spark, base)
        version = 0 if latest is None else latest + 1
    df.write.mode("overwrite").parquet(f"{base}/v{version}")
    spark.range(version, version + 1, 1, 1).write.mode("append").parquet(f"{base}/published")
    return f"{base}/v{version}"


def current_version(spark: SparkSession, base: str) -> int | None:
    """The number of the current state under ``base``, or None if there is none."""
    published = read_if_stored(spark, f"{base}/published", PUBLISHED)
    return None if published is None else published.agg(F.max("id")).first()[0]


def read_current(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame | None:
    """The current state under ``base`` read with ``schema``, or None."""
    version = current_version(spark, base)
    return None if version is None else spark.read.schema(schema).parquet(f"{base}/v{version}")


def period_refresh(df: DataFrame, path: str, period_cols: Sequence[str]) -> None:
    """Replace only the period partitions present in ``df``; others stay.

    The rebalance hint groups rows by period for the write while letting
    adaptive execution split a period that holds a large share of the rows.
    """
    (
        df.hint("rebalance", *period_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period_cols)
        .parquet(path)
    )
