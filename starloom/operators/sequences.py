"""Changes between consecutive rows of each key in a stated order.

``value_changes`` answers "how often did this key's value change from one
row to the next", for example a listener's subscription level from play to
play. A window ``lag`` partitioned by key would send every row of a key to
one task, so a listener holding a third of the log would be sorted by one
core. Instead:

1. every row gets a unique tie-break, so the sort key is total and a run of
   identical rows can be split too;
2. rows are range-partitioned and sorted on (key, order, tie-break): range
   bounds fall inside a hot key, spreading it over many tasks;
3. ``mapInPandas`` walks each sorted partition in Arrow batches and emits,
   per key and batch, the changes inside the batch plus the batch's first
   and last row of that key (vectorised pandas, no per-row Python);
4. the partial rows (one per key and batch, far fewer than the input) are
   stitched in (partition, batch) order: a change or a repeated row that
   straddles two batches is counted from the previous partial's last row.

Only step 2 shuffles the rows; the stitching shuffles the partials, and a
hot key has one partial per batch it spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    """Null-safe equality of two aligned series."""
    return ((a == b) | (a.isna() & b.isna())).astype(bool)


def _batch_partials(
    batches: Iterator[pd.DataFrame],
    key: str,
    value: str,
    identity: Sequence[str],
    pairs: Mapping[str, tuple[str, str]],
) -> Iterator[pd.DataFrame]:
    batch_no = 0
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.reset_index(drop=True)
        k, v = pdf[key], pdf[value]
        same_key = _same(k, k.shift())
        same_key.iat[0] = False
        same_row = same_key.copy()
        for c in identity:
            same_row &= _same(pdf[c], pdf[c].shift())
        prev_v = v.shift()
        changed = same_key & ~_same(v, prev_v)
        flags = pd.DataFrame({"_k": k, "_rows": (~same_row).astype("int64"), "_changes": changed.astype("int64")})
        for name, (src, dst) in pairs.items():
            flags[name] = (same_key & (prev_v == src) & (v == dst)).astype("int64")
        grouped = flags.groupby("_k", sort=False, dropna=False)
        sums = grouped[["_rows", "_changes", *pairs]].sum()
        firsts = pdf.groupby(key, sort=False, dropna=False).head(1).set_index(key)
        lasts = pdf.groupby(key, sort=False, dropna=False).tail(1).set_index(key)
        out = pd.DataFrame({key: sums.index})
        out["_part"] = int(pdf["_part"].iat[0])
        out["_batch"] = batch_no
        for c in ["_rows", "_changes", *pairs]:
            out[c] = sums[c].to_numpy()
        out["_first_value"] = firsts.loc[sums.index, value].to_numpy()
        out["_last_value"] = lasts.loc[sums.index, value].to_numpy()
        for c in identity:
            out[f"_first_{c}"] = firsts.loc[sums.index, c].to_numpy()
            out[f"_last_{c}"] = lasts.loc[sums.index, c].to_numpy()
        batch_no += 1
        yield out


def value_changes(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    identity: Sequence[str],
    pairs: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Per ``key``: rows, changes of ``value`` between consecutive rows, and
    the first and last ``value``, with rows taken in ascending ``order``.

    Consecutive rows that agree on ``identity`` are repeats of one row: they
    count once in ``rows`` and never as a change. ``pairs`` names transitions
    to count separately, ``{"upgrades": ("free", "paid")}``. NULL compares
    equal to NULL. Output columns: ``key``, ``rows``, ``changes``, one column
    per pair, ``first_value``, ``last_value``.
    """
    pairs = dict(pairs or {})
    fields = {f.name: f.dataType for f in df.schema.fields}
    sort_cols = [key, *order, "_tiebreak"]
    ranged = (
        df.select(key, value, *dict.fromkeys([*order, *identity]))
        .withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
    )
    schema = T.StructType(
        [
            T.StructField(key, fields[key]),
            T.StructField("_part", T.IntegerType()),
            T.StructField("_batch", T.LongType()),
            T.StructField("_rows", T.LongType()),
            T.StructField("_changes", T.LongType()),
            *[T.StructField(p, T.LongType()) for p in pairs],
            T.StructField("_first_value", fields[value]),
            T.StructField("_last_value", fields[value]),
            *[T.StructField(f"_{end}_{c}", fields[c]) for c in identity for end in ("first", "last")],
        ]
    )
    partials = ranged.mapInPandas(
        lambda it: _batch_partials(it, key, value, list(identity), pairs), schema
    )
    w = Window.partitionBy(key).orderBy("_part", "_batch")
    prev_value = F.lag("_last_value").over(w)
    has_prev = F.lag("_part").over(w).isNotNull()
    repeat = has_prev
    for c in identity:
        repeat = repeat & F.lag(f"_last_{c}").over(w).eqNullSafe(F.col(f"_first_{c}"))
    stitched = partials.select(
        key,
        F.struct("_part", "_batch").alias("_at"),
        (F.col("_rows") - repeat.cast("long")).alias("_rows"),
        (F.col("_changes") + (has_prev & ~prev_value.eqNullSafe(F.col("_first_value"))).cast("long")).alias(
            "_changes"
        ),
        *[
            (F.col(p) + F.coalesce(has_prev & (prev_value == src) & (F.col("_first_value") == dst), F.lit(False)).cast("long"))
            .alias(p)
            for p, (src, dst) in pairs.items()
        ],
        "_first_value",
        "_last_value",
    )
    return stitched.groupBy(key).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_changes").alias("changes"),
        *[F.sum(p).alias(p) for p in pairs],
        F.min_by("_first_value", "_at").alias("first_value"),
        F.max_by("_last_value", "_at").alias("last_value"),
    )
