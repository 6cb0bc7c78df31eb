"""Readers for the raw inputs, each with an explicit schema.

Every reader returns a DataFrame with a ``source_file`` column, which the
loaders use as the first part of the arrival order. For raw files it is the
file path Spark read the row from (``_metadata.file_path``); landed Parquet
tables carry it as a stored column.

Formats:
- song records: one JSON object per file (``multiLine``), any folder depth;
- activity log: JSON lines, any folder depth;
- event export: CSV with a header in every file, all text;
- demographics: ``;``-separated CSV with a header, all text;
- code-label file: plain text, one row per line with its 1-based number;
- arrival records: Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources import schemas as S


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A landed Parquet table read with a fixed schema (no footer-driven guessing)."""
    return spark.read.schema(schema).parquet(path)


def read_song_records(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Song records: one JSON object per file under ``path`` at any depth."""
    if fmt == "parquet":
        return read_landed(spark, path, S.with_source_file(S.SONG_RECORD))
    df = (
        spark.read.schema(S.SONG_RECORD)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    return _with_file_path(df)


def read_log_events(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Activity-log events: JSON lines under ``path`` at any depth."""
    if fmt == "parquet":
        return read_landed(spark, path, S.with_source_file(S.LOG_EVENT))
    df = (
        spark.read.schema(S.LOG_EVENT)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
        .json(path)
    )
    return _with_file_path(df)


def _csv_text(c: str) -> Column:
    # The export writes a missing value as an empty field, never as NULL.
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def read_event_csv(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The event CSV export: every field as text, one header line per file."""
    if fmt == "parquet":
        return read_landed(spark, path, S.with_source_file(S.EVENT_CSV))
    df = (
        spark.read.schema(S.EVENT_CSV)
        .option("header", True)
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[_csv_text(c) for c in S.EVENT_CSV_FIELDS], F.col("_metadata.file_path").alias("source_file"))


def read_demographics(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """City demographics from a ``;`` CSV with its published header, all text."""
    if fmt == "parquet":
        return read_landed(spark, path, S.DEMOGRAPHICS)
    raw = spark.read.option("header", True).option("sep", ";").option("inferSchema", False).csv(path)
    return raw.select(
        *[F.col(f"`{h}`").cast("string").alias(n) for h, n in zip(S.DEMOGRAPHICS_CSV_HEADER, S.DEMOGRAPHICS_FIELDS)]
    )


def read_label_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """A code-label text file as (line_no, line), numbered from 1.

    The label file is one small, fixed code list, so it is read whole and
    split into numbered lines in a single task.
    """
    if fmt == "parquet":
        return read_landed(spark, path, S.LABEL_LINE)
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A CSV file with a header whose column types are inferred (an extra pass
    over the data; prefer a fixed schema for production loads)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def read_parquet_partition(spark: SparkSession, root: str, schema: T.StructType | None = None, **values: object) -> DataFrame:
    """One partition folder of a partitioned Parquet dataset, keeping the
    partition columns (``basePath``) so its rows look like the whole table's."""
    folder = "/".join(f"{k}={v}" for k, v in values.items())
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{folder}")


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Arrival records landed as Parquet."""
    return read_landed(spark, path, S.ARRIVAL_RECORD)


def copy_json_auto(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Bulk-load JSON into a typed table, matching keys to column names.

    Each field is read as text under its exact name and then cast to the
    table's type, so a quoted number still loads and a bad value becomes
    NULL instead of failing the load. Missing keys become NULL.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).option("recursiveFileLookup", True).json(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def copy_json_paths(spark: SparkSession, path: str, json_paths: list[str], schema: T.StructType) -> DataFrame:
    """Bulk-load JSON lines where the n-th JSONPath fills the n-th column."""
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSONPath per column is required")
    text = spark.read.option("recursiveFileLookup", True).text(path)
    return text.select(
        *[
            F.get_json_object("value", p).try_cast(f.dataType).alias(f.name)
            for p, f in zip(json_paths, schema.fields)
        ]
    )


class RawTables:
    """The six raw inputs landed as Parquet tables in one folder.

    ``RawTables(spark, root).listen_log`` reads ``{root}/listen_log.parquet``
    with its fixed schema; the other inputs follow the same layout.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def song_catalog(self) -> DataFrame:
        return read_song_records(self.spark, self.path("song_catalog"), fmt="parquet")

    @property
    def listen_log(self) -> DataFrame:
        return read_log_events(self.spark, self.path("listen_log"), fmt="parquet")

    @property
    def event_csv(self) -> DataFrame:
        return read_event_csv(self.spark, self.path("event_csv"), fmt="parquet")

    @property
    def arrival_records(self) -> DataFrame:
        return read_arrivals(self.spark, self.path("arrival_records"))

    @property
    def city_demographics(self) -> DataFrame:
        return read_demographics(self.spark, self.path("city_demographics"), fmt="parquet")

    @property
    def port_label_lines(self) -> DataFrame:
        return read_label_lines(self.spark, self.path("port_label_lines"), fmt="parquet")
