"""Keyed deduplication: keep one row per key.

``first_by_key`` keeps the first row of each key in a stated order. It is a
``row_number() == 1`` filter, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key: a key holding a third of the table is trimmed map-side
instead of arriving whole at one reducer.

``any_by_key`` keeps any one whole row per key (``dropDuplicates``), which
aggregates partially on the map side too and needs no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def first_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key`` (NULL forms its own key): the first in ``order``.

    ``order`` items are column names (ascending, NULLs first) or sort
    expressions such as ``F.col("depdate").asc_nulls_last()``.
    """
    w = Window.partitionBy(*key).orderBy(*_order_cols(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def last_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the last in ascending ``order`` (a later row wins)."""
    return first_by_key(df, key, [F.col(o).desc_nulls_last() for o in order])


def any_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole row per ``key``, any one of its rows."""
    return df.dropDuplicates(list(key))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct over ``cols`` (NULLs compare equal)."""
    return (df.select(*cols) if cols else df).distinct()


def row_number_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order``."""
    w = Window.partitionBy(*key).orderBy(*_order_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def first_last_by_key(
    df: DataFrame,
    key: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per ``key``: ``first_cols`` from the first row in ``order`` and
    ``last_cols`` from the last, in a single grouped aggregation
    (``min_by`` / ``max_by`` on the order, with partial aggregation)."""
    rank = F.struct(*[F.col(o) for o in order])
    agg = df.groupBy(*key).agg(
        F.min_by(F.struct(*first_cols), rank).alias("_first"),
        F.max_by(F.struct(*last_cols), rank).alias("_last"),
    )
    return agg.select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in first_cols], *[F.col(f"_last.{c}").alias(c) for c in last_cols]
    )
