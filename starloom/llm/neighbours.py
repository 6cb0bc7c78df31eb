"""Approximate nearest neighbours by cross-polytope hashing.

A hash rotates a unit vector at random and names the signed axis it is
closest to. Rotations are three rounds of random signs and a fast Hadamard
transform, so none is stored. Each table holds every vector once, under one
such hash; a query looks into the buckets of its several closest axes in each
table. Whatever it meets there is ranked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

# Vectors that a task compares with a query at once.
BLOCK_ROWS = 4096


def rotate(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """The pseudo-rotation of a table, on rows padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], size=(3, size))
    for s in signs:
        x = x * s
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2)
            x = x.reshape(len(vectors), size)
            half *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 0) -> np.ndarray:
    """The ``count`` closest signed axes of each vector, closest first."""
    x = rotate(vectors, table, seed)
    return np.argsort(np.concatenate([-x, x], axis=1), axis=1, kind="stable")[:, :count]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


class Nearest:
    """The best ``count`` rows seen so far for each query of a bucket."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.vectors, self.count = ids, vectors, count
        self.query = np.empty(0, dtype=np.int64)
        self.found = np.empty(0, dtype=np.int64)
        self.score = np.empty(0)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        about = self.vectors @ vectors.T
        most = min(self.count, len(ids))
        least = np.partition(about, len(ids) - most, axis=1)[:, len(ids) - most]
        # Products of whole matrices round differently from place to place, so near ties stay in.
        row, col = np.nonzero(about >= least[:, None] - 1e-9)
        exact = (self.vectors[row] * vectors[col]).sum(axis=1)
        query, found = np.concatenate([self.query, row]), np.concatenate([self.found, ids[col]])
        score = np.concatenate([self.score, exact])
        order = np.lexsort((found, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[place < self.count]
        self.query, self.found, self.score = query[place < self.count], found[order], score[order]


def _search(vectors: DataFrame, count: int, tables: int, probes: int, seed: int) -> DataFrame:
    """The ``count`` nearest rows that each row with ``asks`` meets: query, found, score."""

    def axes_of(batch: pa.RecordBatch, table: int, probed: int) -> np.ndarray:
        return nearest_axes(_unit(_matrix(batch.column(1))), table, probed, seed) * tables + table

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(tables if batch.num_rows else 0):
                bucket, n = np.unique(axes_of(batch, table, 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n)], ["bucket", "n"])

    # At most two buckets per table and dimension.
    held = vectors.select("vec_id", "embedding").mapInArrow(sizes, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    blocks = {bucket: -(-n // BLOCK_ROWS) for bucket, n in held.collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to a block of its bucket, each query to all blocks of the buckets it probes."""
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(low, BLOCK_ROWS)
                asks = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
                for table in range(tables):
                    axes = axes_of(batch, table, max(1, probes))
                    ids = batch.column(0).to_numpy()
                    split = np.array([blocks[b] for b in axes[:, 0]])
                    # Mixed first, as ids may have a common factor.
                    mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                    parts = [(np.arange(len(ids)), axes[:, 0] << 24 | mixed % split, True)]
                    asked = np.repeat(asks, axes.shape[1])
                    probed = axes[asks].ravel()
                    split = np.array([blocks.get(b, 0) for b in probed], dtype=np.int64)
                    first = np.cumsum(split) - split
                    block = np.arange(split.sum()) - np.repeat(first, split)
                    parts.append((np.repeat(asked, split), np.repeat(probed, split) << 24 | block, False))
                    for rows, place, stored in parts:
                        rows = pa.array(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(place), pa.array([stored] * len(rows), pa.bool_()), batch.column(0).take(rows), batch.column(1).take(rows)],
                            ["place", "stored", "vec_id", "embedding"],
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nearest = None, []

        def done() -> Iterator[pa.RecordBatch]:
            for part in nearest:
                columns = [part.ids[part.query], part.found, part.score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "found", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            place = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for low, high in zip(edges, edges[1:]):
                bucket, stored = divmod(int(place[low]), 2)
                if bucket != at:
                    yield from done()
                    at, nearest = bucket, []
                for start in range(low, high, BLOCK_ROWS):
                    part = batch.slice(start, min(BLOCK_ROWS, high - start))
                    ids, rows = part.column(2).to_numpy(), _unit(_matrix(part.column(3)))
                    if stored:
                        for seen in nearest:
                            seen.meet(ids, rows)
                    else:
                        nearest += [Nearest(ids[i : i + 512], rows[i : i + 512], count) for i in range(0, len(ids), 512)]
        yield from done()

    kind = vectors.schema["embedding"].dataType.simpleString()
    met = (
        vectors.select("vec_id", "embedding", "asks")
        .mapInArrow(deal, f"place long, stored boolean, vec_id long, embedding {kind}")
        .repartition("place")
        .sortWithinPartitions("place", "stored")
        .mapInArrow(compare, "query long, found long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    met = met.groupBy("query", "found").agg(F.max("score").alias("score"))
    return met.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= count).drop("_n")


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, tables: int = 8, probes: int = 14, seed: int = 0
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score.

    ``vectors``: vec_id (long) and embedding; ``queries``
    selects the rows to search for among all others. The score is the cosine
    in double precision; ties go to the smaller vec_id. More ``tables`` and
    ``probes`` find more of the true neighbours and compare more.

    Equal vectors are searched as one, of which the ``k + 1`` smallest ids
    are kept: no other can be among the nearest. A query that meets fewer
    than ``k`` rows in its buckets looks into all buckets. Vectors that are
    null, zero or hold null or non-finite components are neither queries nor
    found, nor are those of another length than most have, nor are rows without an id. Rows with a repeated id are candidates
    of that id. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks")
    )
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths:
        rows = rows.where(F.size("embedding") == lengths["length"])
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    first = (
        rows.withColumn("_n", F.row_number().over(alike))
        .where(F.col("_n") <= k + 1)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding")
    asking = asked.select("embedding").distinct().withColumn("asks", F.lit(True))
    at = work_dir(spark, "vectors")
    first.join(asking, "embedding", "left").select(
        "vec_id", "ids", "embedding", F.coalesce("asks", F.lit(False)).alias("asks")
    ).write.parquet(at)
    distinct = spark.read.parquet(at)
    named = asked.join(distinct, "embedding").select("query_id", F.col("vec_id").alias("query"))

    def rank(met: DataFrame) -> DataFrame:
        members = distinct.select(F.col("vec_id").alias("found"), F.explode("ids").alias("vec_id"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            named.join(met, "query").join(members, "found").where("vec_id != query_id")
            .select("query_id", "vec_id", "score", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    at = work_dir(spark, "neighbours")
    rank(_search(distinct, k + 1, tables, probes, seed)).write.parquet(at)
    found = spark.read.parquet(at)
    enough = found.where(F.col("rank") == k).select("query_id")
    few = named.join(enough, "query_id", "left_anti").select(F.col("query").alias("vec_id")).distinct()
    if few.isEmpty():
        return found
    again = distinct.drop("asks").join(few.withColumn("asks", F.lit(True)), "vec_id", "left")
    every = rank(_search(again.withColumn("asks", F.coalesce("asks", F.lit(False))), k + 1, 1, 1 << 30, seed))
    return found.join(enough, "query_id", "left_semi").unionByName(every.join(enough, "query_id", "left_anti"))
