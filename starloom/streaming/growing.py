"""Streaming fact load in which songs may reach the catalog after their plays.

Log files and song records are two streams. A play meets the records stored
before it, and a record the plays stored before it, so each pair is found once,
by whichever comes later. Plays that no record matches stay in the fact without
a song until one does.

A micro-batch stores its matches first and its own rows last. If these are
there, the batch was complete; if not, running it again replaces what it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import hash_key
from starloom.functions.timeparts import epoch_ms_seconds
from starloom.functions.values import int_or_null, whole_number
from starloom.operators.loads import read_if_stored
from starloom.plans.music import plays

MATCH = ["_song", "_artist", "_length"]
_KEY = [T.StructField("_song", T.StringType()), T.StructField("_artist", T.StringType()), T.StructField("_length", T.DecimalType(18, 0))]
PLAYS = T.StructType(
    [
        *_KEY, T.StructField("start_time", T.TimestampType()), T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()), T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()), T.StructField("played_on", T.DateType()),
    ]
)
SONGS = T.StructType(
    [*_KEY, T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()), T.StructField("known_on", T.DateType())]
)
FACT_COLS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent", "resolved_on"]
# Neither plays nor matches are stored with songplay_id: it follows from session and second, and hardly compresses.
STORED_COLS = FACT_COLS[1:]
MATCHED = T.StructType([{f.name: f for f in [*PLAYS, *SONGS, T.StructField("resolved_on", T.DateType())]}[c] for c in STORED_COLS])


def _play_rows(log: DataFrame) -> DataFrame:
    return plays(log).select(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), whole_number("length").alias("_length"),
        epoch_ms_seconds("ts").alias("start_time"), int_or_null("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), F.col("arrived").alias("played_on"),
    )


def _song_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("title").alias("_song"), F.col("artist_name").alias("_artist"), whole_number("duration").alias("_length"),
        "song_id", "artist_id", F.col("arrived").alias("known_on"),
    )


def _run(stream: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None]) -> None:
    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def growing_catalog_load(log: DataFrame, records: DataFrame, base: str) -> DataFrame:
    """Take all new rows of both streams into the fact under ``base``, stop, and return the fact.

    Both streams have a date ``arrived``. Plays are matched and keyed as in the
    hashed fact, with one row per matching record. resolved_on is the later of
    both arrivals, NULL without a song; nothing else depends on their order.
    """
    spark = log.sparkSession

    def storing(name: str, other: str, rows_of: Callable, schema: T.StructType, other_schema: T.StructType) -> Callable[[DataFrame, int], None]:
        def store(batch: DataFrame, number: int) -> None:
            at = f"{base}/{name}/batch={number}"
            if read_if_stored(spark, at, schema) is not None:
                return
            rows, met = rows_of(batch), read_if_stored(spark, f"{base}/{other}", other_schema)
            if met is not None:
                matched = rows.join(met, MATCH).withColumn("resolved_on", F.greatest("played_on", "known_on"))
                matched.select(*STORED_COLS).write.mode("overwrite").parquet(f"{base}/matched/by={name}/batch={number}")
            rows.write.mode("overwrite").parquet(at)

        return store

    _run(log, f"{base}/checkpoints/plays", storing("plays", "songs", _play_rows, PLAYS, SONGS))
    _run(records, f"{base}/checkpoints/songs", storing("songs", "plays", _song_rows, SONGS, PLAYS))
    return growing_fact(spark, base)


def growing_fact(spark: SparkSession, base: str) -> DataFrame:
    """The fact under ``base``: stored matches, and the plays that no record matches yet."""

    def stored(name: str, schema: T.StructType) -> DataFrame:
        rows = read_if_stored(spark, f"{base}/{name}", schema)
        return spark.createDataFrame([], schema) if rows is None else rows

    waiting = stored("plays", PLAYS).join(stored("songs", SONGS).select(*MATCH), MATCH, "left_anti")
    rows = stored("matched", MATCHED).unionByName(waiting.drop(*MATCH, "played_on"), allowMissingColumns=True)
    return rows.withColumn("songplay_id", hash_key("session_id", "start_time")).select(*FACT_COLS)
