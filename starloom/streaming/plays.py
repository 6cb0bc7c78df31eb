"""Incremental fact load: new log files to a hash-keyed song-play fact.

The log folder is read as a file stream with a fixed schema; every play is
matched against the song catalog (a static table, joined per micro-batch)
and keyed exactly as the hashed fact is, then appended to a Parquet fact.
The file sink and its checkpoint make the load exactly-once: a restart
resumes after the last committed batch, each file is processed once, and
readers of the output see only committed files.

Plays whose song arrives in the catalog only later stay unmatched until the
affected period is rebuilt (see ``operators.loads.period_refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import music
from starloom.session import ensure_utc
from starloom.sources import schemas as S


def log_stream(spark: SparkSession, log_dir: str, fmt: str = "json", max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity log folder as a stream of new files (any folder depth)."""
    schema = S.with_source_file(S.LOG_EVENT) if fmt == "parquet" else S.LOG_EVENT
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(log_dir)


def incremental_play_load(
    spark: SparkSession,
    log_dir: str,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the plays of every log file not yet processed to the fact at
    ``out``, then stop (``availableNow``); rerun to pick up newer files."""
    ensure_utc(spark)
    fact = music.songplays_hashed(log_stream(spark, log_dir, fmt, max_files_per_trigger), catalog)
    query = (
        fact.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
