"""Writers: Parquet datasets, quoted CSV, bucketed tables and JDBC.

Partitioned writes use a ``rebalance`` hint on the partition columns, so
each output folder gets few, well-sized files and adaptive execution can
split a folder that holds a large share of the rows across several tasks.

Bucketed tables are rebalanced on the bucket columns with the same hash
Spark's bucketing uses, so each task writes one file per bucket it owns
instead of one file per bucket per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker for NULL in written CSV, distinct from the empty string.
CSV_NULL = "\\N"
# Rows per CSV file: one task reads a whole file.
CSV_FILE_ROWS = 1_000_000


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote.

    The count is an observed metric of the write itself, so the output is
    not read back (a partitioned table may span thousands of folders).
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


# Rebalanced writes shuffle into at least this many partitions, so adaptive
# coalescing has room to even out the folders each task writes.
MIN_REBALANCE_PARTITIONS = 64


def parquet_partitioned(df: DataFrame, path: str, by: Sequence[str], tiny_folders: bool = False) -> None:
    """Replace a Parquet dataset partitioned into folders by ``by``.

    With ``tiny_folders``, for folders of a few rows each, the work is dealt
    out by folders: their number, not their bytes, is what takes time, and
    adaptive coalescing would leave them all to one or two tasks.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), MIN_REBALANCE_PARTITIONS)
    dealt = df.repartition(n, *by) if tiny_folders else df.hint("rebalance", n, *by)
    dealt.write.mode("overwrite").partitionBy(*by).parquet(path)


def csv_quote_all(df: DataFrame, path: str) -> None:
    """Write CSV with a header and every field quoted.

    Quotes inside fields are doubled and leading or trailing spaces kept, so
    ``read_quoted_csv`` with the same schema gives the same rows back. NULL
    is written as ``\\N`` so that it stays distinct from the empty string; text
    that starts with a backslash gets a second one. Fields may hold line
    breaks, so files are read whole and kept to ``CSV_FILE_ROWS`` rows.
    """
    (
        df.select(*[_escaped(f) for f in df.schema]).write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .csv(path)
    )


def _escaped(field: T.StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.StringType):
        return text
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text).alias(field.name)


def _restored(field: T.StructField) -> Column:
    text = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.StringType):
        return text
    return F.when(text.startswith("\\"), F.substring(text, 2, 2**31 - 1)).otherwise(text).alias(field.name)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a dataset written by ``csv_quote_all``."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )
    return rows.select(*[_restored(f) for f in schema])


def bucketed_table(
    df: DataFrame,
    table: str,
    path: str,
    bucket_cols: Sequence[str],
    sort_cols: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Store ``df`` as table ``table`` at ``path``, hashed into ``buckets``
    buckets on ``bucket_cols`` and sorted by ``sort_cols`` within each file.

    A lookup on the bucket columns reads one bucket; a join on them with
    another table bucketed the same way needs no shuffle. A bucket that a
    frequent key makes large is written by several tasks, as several files.
    """
    (
        df.hint("rebalance", buckets, *bucket_cols)
        .write.mode("overwrite")
        .bucketBy(buckets, *bucket_cols)
        .sortBy(*sort_cols)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count matching the session's shuffle parallelism, which
    ``session.scale_settings`` derives from the input's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a relational database table's contents with ``df``.

    Each partition inserts over its own connection in batches of
    ``batchsize`` rows (10,000 unless the properties say otherwise).
    """
    props = {"batchsize": "10000", **dict(properties or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational database table; with a numeric ``column`` and its
    ``bounds`` the read is split into ``num_partitions`` parallel range
    queries instead of one connection."""
    props = dict(properties or {})
    if column is not None and bounds is not None:
        n = num_partitions or default_buckets(spark)
        return spark.read.jdbc(url, table, column=column, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=n, properties=props)
    return spark.read.jdbc(url, table, properties=props)
