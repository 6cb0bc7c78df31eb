"""Surrogate keys: dense serial ids, unique ids and hash keys.

``serial_key`` gives ids 1, 2, 3, ... without gaps in a stated order, like a
database sequence filled by an ordered insert, but without funnelling the
table through one task:

1. every row gets a unique tie-break, fixed where the rows are read, so the
   sort key is total even when many rows are identical;
2. rows are range-partitioned and sorted on (order, tie-break): the range
   bounds can fall inside a group of identical rows, so a row repeated a
   third of the table over is still spread across tasks;
3. each row's position within its sorted range partition comes from
   ``monotonically_increasing_id`` (partition index in the high bits, row
   position in the low bits);
4. the positioned rows are stored as Parquet in a work folder under the
   cluster's checkpoint folder (compressed, a fraction of a checkpoint's size),
   which fixes partitions and positions: the counting pass and the
   numbering pass read the same stored rows (two independent range
   exchanges could sample different bounds), and a lost executor rereads
   stored rows instead of recomputing them;
5. the per-partition row counts (one row per partition) give each
   partition's offset, broadcast back to the rows.

Identical rows are interchangeable, so whichever order the tie-break gives
them, they take consecutive ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

# Bits of monotonically_increasing_id that hold the row position.
_ROW_BITS = 33


def serial_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add ``name``: ids ``start``, ``start + 1``, ... in ascending ``order``.

    Rows that tie on ``order`` take consecutive ids in an arbitrary order
    among themselves. ``order`` is a list of column names, ascending, NULLs
    first.
    """
    cols = df.columns
    if name in cols:
        raise ValueError(f"{name} already exists")
    sort_cols = [*order, "_tiebreak"]
    ranged = (
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
    )
    path = work_dir(df.sparkSession, "serial-ids")
    ranged.drop("_tiebreak").write.parquet(path)
    fixed = df.sparkSession.read.parquet(path)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a single-task window over it is bounded.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return fixed.join(F.broadcast(offsets), "_part").select(
        (F.lit(start) + F.col("_offset") + F.col("_pos")).alias(name), *cols
    )


def unique_key(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: unique 64-bit ids, with gaps, assigned without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())


def hash_key(session_id: str | Column, start_time: str | Column) -> Column:
    """Lower-case hex MD5 of the decimal session id followed directly by the
    start time as ``yyyy-MM-dd HH:mm:ss``; NULL when either part is NULL."""
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.md5(F.concat(s.cast("string"), F.date_format(t, "yyyy-MM-dd HH:mm:ss")))
