"""Hourly activity from a stream of log files, right despite late and repeated rows.

The stream keeps the (sessionId, itemInSession) pairs it has seen, so a row
delivered again counts once, whatever file holds it; no watermark forgets
them, as no row may be dropped for being late. For logs of many sessions, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider,
which keeps that state on disk. Each micro-batch then adds a few rows of
hourly sums to the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.timeparts import epoch_ms_timestamp
from starloom.session import ensure_utc
from starloom.streaming.plays import log_stream
from starloom.streaming.upserts import run_upserts, store_batch

SUMS = ["events", "plays", "paid_plays", "seconds_played"]
HOURLY_STATE = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        *[T.StructField(c, T.LongType()) for c in SUMS[:3]],
        T.StructField("seconds_played", T.DoubleType()),
    ]
)


def hourly_sums(events: DataFrame) -> DataFrame:
    """Events, plays, paid plays and seconds played per UTC hour of ts."""
    play = F.col("page") == F.lit("NextSong")
    return events.groupBy(F.date_trunc("hour", epoch_ms_timestamp("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_if(play & (F.col("level") == F.lit("paid"))).alias("paid_plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds_played"),
    )


def add_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start").agg(*[F.sum(c).alias(c) for c in SUMS])


def streaming_hourly_activity(
    spark: SparkSession,
    log_dir: str,
    base: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add every unprocessed log file to the hourly table under ``base``, then
    stop; returns the current table, one row per hour with an event."""
    ensure_utc(spark)
    events = log_stream(spark, log_dir, fmt, max_files_per_trigger).dropDuplicates(["sessionId", "itemInSession"])

    def store(batch: DataFrame, to: str, batch_id: int) -> None:
        store_batch(hourly_sums(batch), to, batch_id)

    return run_upserts(events, store, base, checkpoint, HOURLY_STATE, add_hours)
