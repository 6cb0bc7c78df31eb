"""Streaming upserts into keyed tables.

Each micro-batch is reduced to one row per key and stored in a folder of its
own, so it costs as much as the batch, however large the table. Next to each
value its row keeps the arrival-order position it came from (source_file, ts,
sessionId, itemInSession), and rows of one key are merged by that position
rather than by when a file happened to arrive. So:

- files may arrive in any order, or several per batch, and the table
  still equals a batch load of all of them;
- a batch replayed after a failure overwrites its own folder;
- readers see a micro-batch as soon as it is stored: ``current_state`` merges
  the last compacted state with the batches after it;
- each run ends by compacting the two into a new state with one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.loads import current_version, publish_version, read_current, read_if_stored
from starloom.plans import music, sessions
from starloom.session import ensure_utc
from starloom.sources import schemas as S
from starloom.streaming.plays import log_stream

LOG_ORDER_TYPE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("itemInSession", T.IntegerType()),
    ]
)
USER_STATE = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField(
            "_first",
            T.StructType(
                [
                    T.StructField("_order", LOG_ORDER_TYPE),
                    T.StructField("first_name", T.StringType()),
                    T.StructField("last_name", T.StringType()),
                    T.StructField("gender", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "_last",
            T.StructType([T.StructField("_order", LOG_ORDER_TYPE), T.StructField("level", T.StringType())]),
        ),
    ]
)


def _order(cols: list[str]):
    return F.struct(*[F.col(c) for c in cols]).alias("_order")


def merge_users(rows: DataFrame) -> DataFrame:
    """Rows of (user_id, _first, _last) to one row per user: the earliest
    _first and the latest _last by their order positions."""
    return rows.groupBy("user_id").agg(
        F.min_by("_first", F.col("_first._order")).alias("_first"),
        F.max_by("_last", F.col("_last._order")).alias("_last"),
    )


def user_batch_rows(plays: DataFrame) -> DataFrame:
    """A batch of user plays as (user_id, _first, _last) candidates."""
    p = music.user_plays(plays)
    return p.select(
        "user_id",
        F.struct(_order(music.LOG_ORDER), "first_name", "last_name", "gender").alias("_first"),
        F.struct(_order(music.LOG_ORDER), "level").alias("_last"),
    )


def users_table(state: DataFrame) -> DataFrame:
    """The user table a state holds: names from the first play, latest level."""
    return state.select(
        "user_id",
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.col("_first.gender").alias("gender"),
        F.col("_last.level").alias("level"),
    )


def store_user_batch(batch: DataFrame, base: str, batch_id: int) -> None:
    """Store micro-batch ``batch_id`` of log events in the user table under ``base``."""
    store_batch(merge_users(user_batch_rows(batch)), base, batch_id)


def store_batch(rows: DataFrame, base: str, batch_id: int) -> None:
    """Store the reduced rows of one micro-batch; a replay overwrites them."""
    rows.write.mode("overwrite").parquet(f"{base}/batches/batch_id={batch_id}")


def _batches_after(spark: SparkSession, base: str, schema: T.StructType, version: int | None) -> DataFrame | None:
    """Rows of the micro-batches that the compacted state ``version`` doesn't hold."""
    batches = read_if_stored(spark, f"{base}/batches", T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return batches if batches is None or version is None else batches.where(F.col("batch_id") > version)


def current_state(
    spark: SparkSession, base: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One row per key from everything stored under ``base`` so far."""
    version = current_version(spark, base)
    state = read_current(spark, base, schema) if version is not None else spark.createDataFrame([], schema)
    later = _batches_after(spark, base, schema, version)
    return state if later is None else merge(state.unionByName(later.drop("batch_id")))


def run_upserts(
    stream: DataFrame,
    store: Callable[[DataFrame, str, int], None],
    base: str,
    checkpoint: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Store every waiting micro-batch, then compact; returns the new state."""
    spark = stream.sparkSession
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: store(df, base, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    later = _batches_after(spark, base, schema, current_version(spark, base))
    last = None if later is None else later.agg(F.max("batch_id")).first()[0]
    if last is not None:
        # Named after its last batch, which tells readers what it holds.
        publish_version(current_state(spark, base, schema, merge), base, last)
    state = read_current(spark, base, schema)
    return spark.createDataFrame([], schema) if state is None else state


def streaming_user_levels(
    spark: SparkSession,
    log_dir: str,
    base: str,
    checkpoint: str,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every unprocessed log file into the user table under ``base``,
    then stop; returns the current user table."""
    ensure_utc(spark)
    stream = log_stream(spark, log_dir, fmt, max_files_per_trigger)
    if fmt != "parquet":
        stream = stream.withColumn("source_file", F.col("_metadata.file_path"))
    return users_table(run_upserts(stream, store_user_batch, base, checkpoint, USER_STATE, merge_users))


SESSION_ORDER = ["source_file", "_ts", "sessionId", "itemInSession"]
SESSION_STATE = T.StructType(
    [
        T.StructField("sessionId", T.LongType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField(
            "_row",
            T.StructType(
                [
                    T.StructField(
                        "_order",
                        T.StructType(
                            [
                                T.StructField("source_file", T.StringType()),
                                T.StructField("_ts", T.LongType()),
                                T.StructField("sessionId", T.LongType()),
                                T.StructField("itemInSession", T.IntegerType()),
                            ]
                        ),
                    ),
                    T.StructField("artist", T.StringType()),
                    T.StructField("song", T.StringType()),
                    T.StructField("length", T.FloatType()),
                ]
            ),
        ),
    ]
)


def merge_sessions(rows: DataFrame) -> DataFrame:
    """Rows of (sessionId, itemInSession, _row) to the latest row per key."""
    return rows.groupBy("sessionId", "itemInSession").agg(F.max_by("_row", F.col("_row._order")).alias("_row"))


def session_batch_rows(events: DataFrame) -> DataFrame:
    """A batch of event CSV rows as (sessionId, itemInSession, _row) candidates."""
    t = sessions.typed_rows(sessions.extract_rows(events)).where(
        F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    )
    return t.select(
        "sessionId", "itemInSession", F.struct(_order(SESSION_ORDER), "artist", "song", "length").alias("_row")
    )


def session_table(state: DataFrame) -> DataFrame:
    return state.select(
        "sessionId", "itemInSession", F.col("_row.artist").alias("artist"), F.col("_row.song").alias("song"), F.col("_row.length").alias("length")
    )


def store_session_batch(batch: DataFrame, base: str, batch_id: int) -> None:
    """Store micro-batch ``batch_id`` of export rows in the lookup table under ``base``."""
    store_batch(merge_sessions(session_batch_rows(batch)), base, batch_id)


def event_csv_stream(spark: SparkSession, csv_dir: str, fmt: str = "csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """The event export folder as a stream of new files with a fixed all-text schema."""
    if fmt == "parquet":
        reader = spark.readStream.schema(S.with_source_file(S.EVENT_CSV)).format("parquet")
    else:
        reader = (
            spark.readStream.schema(S.EVENT_CSV)
            .format("csv")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(csv_dir)
    if fmt != "parquet":
        df = df.select(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in S.EVENT_CSV_FIELDS],
            F.col("_metadata.file_path").alias("source_file"),
        )
    return df


def streaming_session_lookup(
    spark: SparkSession,
    csv_dir: str,
    base: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every unprocessed event CSV file into the session lookup table
    (last write wins per (sessionId, itemInSession)), then stop; returns the
    current table."""
    stream = event_csv_stream(spark, csv_dir, fmt, max_files_per_trigger)
    return session_table(run_upserts(stream, store_session_batch, base, checkpoint, SESSION_STATE, merge_sessions))
