"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints within a few bits of each other must agree in some group of
their blocks of bits, so each goes into one bucket per such group, and only
buckets are compared. A bucket keeps its fingerprints as bit planes: one
machine word holds the same bit of 64 fingerprints, and bitwise counters add
up the differences of all 64 at once until all of them exceed the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import work_dir

BITS = 64
SEED = 42
# Fingerprints a bucket should hold, and the most that are compared at once.
BUCKET_ROWS = 256
BLOCK_ROWS = 4096
# Tasks that the fingerprints of one component go to.
COMPONENT_PARTS = 16


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (long, the 64 bits as a signed number) of every document."""

    @F.pandas_udf("long")
    def of(texts):
        import pandas as pd

        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("fingerprint"))


def bucket_masks(count: int, radius: int) -> list[int]:
    """Masks of bits, one of which any two fingerprints within ``radius`` agree on.

    The 64 bits form blocks; ``radius`` differing bits leave all but that
    many blocks alike. More fingerprints need longer masks to keep buckets
    small, and so more and shorter blocks.
    """
    wanted = max(0, math.ceil(math.log2(max(1, count) / BUCKET_ROWS)))
    blocks = radius + 1
    while BITS * (blocks - radius) // blocks < wanted and blocks < radius + 5:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for alike in combinations(range(blocks), blocks - radius):
        bits = [b for k in alike for b in range(edges[k], edges[k + 1])]
        masks.append(sum(1 << b for b in bits[:wanted]))
    return masks


def near_matrix(values: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``values`` (uint64) lie within ``radius`` bits: row i, bit j of little-endian words."""
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(n, BITS)
    padded = np.zeros((-(-n // 64) * 64, BITS), dtype=np.uint8)
    padded[:n] = bits
    planes = np.ascontiguousarray(np.packbits(padded, axis=0, bitorder="little").T).view("<u8")
    flips = (-bits.astype(np.int64)).astype(np.uint64)  # all ones where the row's own bit is set
    full = np.uint64(2**64 - 1)
    near = np.zeros((n, planes.shape[1]), dtype=np.uint64)
    size = radius.bit_length()
    start = (1 << size) - 1 - radius  # counters overflow at radius + 1 differences
    step = max(1, (1 << 16) // planes.shape[1])
    for low in range(0, n, step):
        rows = np.arange(low, min(n, low + step))
        counters = [np.full((len(rows), planes.shape[1]), full if start >> k & 1 else 0, np.uint64) for k in range(size)]
        far = np.zeros_like(near, shape=(len(rows), planes.shape[1]))
        for b in range(BITS):
            carry = planes[b] ^ flips[rows, b][:, None]
            for k in range(size):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            far |= carry
            if b % 8 == 7:  # leave rows of which every comparison exceeds the radius
                open_ = (far != full).any(axis=1)
                if not open_.all():
                    rows, far, counters = rows[open_], far[open_], [c[open_] for c in counters]
                if not len(rows):
                    break
        near[rows] = ~far
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    return near


def bucket_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever ``values`` are joined by steps of ``radius`` bits, one per value at most."""
    near = near_matrix(values, radius)
    n = len(values)
    near[np.arange(n), np.arange(n) // 64] &= ~(np.uint64(1) << (np.arange(n) % 64).astype(np.uint64))
    linked = near.any(axis=1)
    ends, firsts = [], []
    for i in np.flatnonzero(linked):
        if not linked[i]:
            continue
        reached, last = np.array([i]), 0
        while len(reached) > last:
            last = len(reached)
            row = np.bitwise_or.reduce(near[reached], axis=0)
            row[i // 64] |= np.uint64(1 << int(i) % 64)
            reached = np.union1d(reached, np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little")))
        linked[reached] = False
        ends.append(reached[reached != i])
        firsts.append(np.full(len(reached) - 1, i))
    if not ends:
        return values[:0], values[:0]
    return values[np.concatenate(ends)], values[np.concatenate(firsts)]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the fingerprints of ``distinct`` within ``radius`` bits.

    Not every pair is returned, but links that join the same fingerprints.
    Crowded buckets are cut into blocks, and every two blocks are compared by
    a task of their own.
    """
    masks = bucket_masks(distinct.count(), radius)
    keys = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)
    ]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    crowded = (
        keyed.groupBy("mask", "key").count().where(F.col("count") > BLOCK_ROWS)
        .select("mask", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (
        keyed.join(crowded, ["mask", "key"], "left")
        .select("mask", "key", "fingerprint", own.alias("own"), other.alias("other"))
        .select("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    bucket = ["mask", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 2), dtype=np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def groups(rows: np.ndarray) -> None:
            edges = np.flatnonzero(np.diff(rows[:, 0])) + 1
            for part in np.split(rows[:, 1], edges):
                if len(part) > 1:
                    a, b = bucket_links(part.view(np.uint64), radius)
                    if len(a):
                        found.append((a, b))

        def links() -> pa.RecordBatch:
            pairs = np.unique(np.stack([np.concatenate(x).view(np.int64) for x in zip(*found)], axis=1), axis=0)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            rows = np.concatenate([rest, rows])
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))  # the last bucket may go on
            groups(rows[:last])
            rest = rows[last:]
            if found:
                yield links()
        groups(rest)
        if found:
            yield links()

    # Buckets are told apart by a hash; a collision only adds comparisons.
    return (
        dealt.repartition(*bucket)
        .select(F.xxhash64(*bucket).alias("bucket"), "fingerprint")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare, "a long, b long")
    )


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links lead to. Words are what
    stands between ASCII white space, in lower-case ASCII letters; a text of
    fewer than ``shingle`` words is one shingle.

    Texts that are null or without words have fingerprint 0 and are linked
    like any other; repeated rows come back as often; a component whose
    doc_ids are all null has a null component_id; other columns are ignored;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    at = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(at)
    marked = spark.read.parquet(at)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(near_links(distinct.select("fingerprint"), radius))
    groups = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left")
    # One component may hold very many fingerprints, so it is dealt to several tasks.
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(COMPONENT_PARTS)).cast("int")
    linked = groups.where("component is not null").select("fingerprint", "first_id", "component", part.alias("part"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    least = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COMPONENT_PARTS - 1))))
    named = linked.join(least, ["component", "part"]).select("fingerprint", "component_id").unionByName(
        groups.where("component is null").select("fingerprint", F.col("first_id").alias("component_id"))
    )
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
