"""Relational building blocks that are more than one Spark call.

Where an operation is a single DataFrame call (``select``, ``where``,
``distinct``, ``groupBy().count()``) the builders use that call directly;
the helpers here add the rule that makes them safe or exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class UnknownCodes(ValueError):
    """Raised by a strict code lookup when some codes have no label."""


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep the columns at ``positions`` (0-based) under new ``names``."""
    if len(positions) != len(names):
        raise ValueError("one name per position is required")
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(n) for i, n in zip(positions, names)])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties broken by
    ``tie_break`` ascending. Planned as a bounded per-partition top-k."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc(c) for c in tie_break]).limit(k)


def distinct_count(df: DataFrame, key: Sequence[str]) -> Column:
    """Exact number of distinct keys, a NULL or partly NULL key counting as a
    value (plain ``count_distinct`` skips NULLs)."""
    return F.count_distinct(F.struct(*key))


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType], strict: bool = False) -> DataFrame:
    """Cast columns to new types: ``strict`` fails on bad input, otherwise a
    value that does not convert becomes NULL."""
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, object], schema: T.StructType) -> DataFrame:
    """Fill columns the input omits with their default, as an insert that names
    only some columns would; an explicit NULL in a present column stays NULL."""
    out = df
    for f in schema.fields:
        if f.name not in df.columns:
            out = out.withColumn(f.name, F.lit(defaults.get(f.name)).cast(f.dataType))
    return out.select(*[f.name for f in schema.fields])


def code_label_lookup(
    df: DataFrame, labels: DataFrame, code_col: str, label_col: str, strict: bool = False
) -> DataFrame:
    """Add ``label_col`` for each row's code from a small code-to-label table.

    The label table must be bounded (a fixed code list), so it is broadcast.
    An unknown code gives NULL, or with ``strict`` raises ``UnknownCodes``
    after an anti-join finds one.
    """
    small = F.broadcast(labels.select(F.col(labels.columns[0]).alias(code_col), F.col(labels.columns[1]).alias(label_col)))
    if strict:
        missing = df.where(F.col(code_col).isNotNull()).select(code_col).join(small, code_col, "left_anti").limit(1).collect()
        if missing:
            raise UnknownCodes(f"no label for code {missing[0][0]!r}")
    return df.join(small, code_col, "left")
