"""Remove passages that an earlier document already holds.

A passage is a window of so many words. Comparing every window with every
other is avoided in two steps. Each window is named by the least hash of the
word runs inside it; neighbouring windows mostly share that run, so they form
spans, and equal windows always lie in spans of the same run. Equal spans are
settled as a whole, by the smallest document that holds them.

Different spans of one run may still share windows. They go to the same shard,
which builds an FM-index over its spans and streams each of them through it:
a backward search tells which stretches an earlier document holds. A run with
more spans than a shard takes has its windows grouped by their hash instead, so
a passage that very many documents share, or one document repeats very often,
is counted and never paired, and no shard outgrows its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.passage_index import PassageIndex
from starloom.session import work_dir

WINDOW = 50
# Spans in one index: some 70 words each, about 200 bytes a word while it is built.
SHARD_SPANS = 16_384
# Words a Python worker remembers the hash of, and the bytes of the longest such word.
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= CACHED_LENGTH:  # texts without spaces are one word
            self[word] = value
        return value


_HASHES = _WordHashes()


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Runs:
    """Hashes of any run of a text's words, in constant time each."""

    def __init__(self, text: str):
        self.words = text.encode().split()
        n = len(self.words)
        hashes = np.fromiter(map(_HASHES.__getitem__, self.words), np.uint64, n)
        self.hashes = hashes.astype(np.uint32)
        powers, self.back = _powers(_BASE, n), _powers(_INVERSE, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n], dtype=np.uint64)])

    def hashed(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        value = (self.sums[start + length] - self.sums[start]) * self.back[start]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))

    def spans(self, window: int) -> tuple[np.ndarray, ...]:
        """Start, number of windows, run hash and content hash of each span."""
        run = window // 2
        count = len(self.words) - window + 1
        runs = self.hashed(np.arange(len(self.words) - run + 1), run)
        least = np.lib.stride_tricks.sliding_window_view(runs, window - run + 1).argmin(axis=1) + np.arange(count)
        start = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
        windows = np.diff(np.append(start, count))
        return start, windows, runs[least[start]], self.hashed(start, windows + window - 1)


def _repeated_in(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The stretches of a shard's spans that documents with a smaller doc_id hold."""
    lengths = shard.column("length").to_numpy()
    words = np.frombuffer(b"".join(shard.column("words").to_pylist()), np.uint32)
    owners = pc.rank(shard.column("doc_id"), tiebreaker="dense").to_numpy().astype(np.int64)
    span, start, length = PassageIndex(words, lengths, owners, window).repeated()
    rows = shard.take(pa.array(span))
    start = start + rows.column("start").to_numpy()
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), rows.column("text_id"), pa.array(start), pa.array(length)], ["doc_id", "text_id", "start", "length"]
    )


def mark_spans(spans: DataFrame, shard_spans: int) -> DataFrame:
    """Spans that share a run or content with others, and how they are settled.

    ``later``: a smaller doc_id holds the same content. ``open``: the run has
    other contents too. ``wide``: such a run has more than ``shard_spans``
    spans. Equal ones count each, as one document can hold a content often.
    """
    first = spans.groupBy("run", "content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    mixed = first.groupBy("run").agg(F.count("*").alias("contents"), F.sum("n").alias("held")).where("contents > 1")
    first = first.join(mixed, "run", "left").where("n > 1 or contents > 1")
    return spans.join(first, ["run", "content"]).select(
        "doc_id", "text_id", "start", "windows", "run", (F.col("doc_id") > F.col("first_id")).alias("later"),
        F.col("contents").isNotNull().alias("open"), F.coalesce(F.col("held") > shard_spans, F.lit(False)).alias("wide"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW, shard_spans: int = SHARD_SPANS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id; runs are judged on the input. ``kept_text``
    is the other words, joined by one space. Words stand between ASCII white
    space and are compared as they are.

    Null texts have no words; repeated rows count as one document, and come
    back as often; a document without a doc_id is neither earlier nor later
    than others and keeps everything; other columns are ignored; an empty
    table gives no rows. Words are compared by 32-bit hashes, whole runs of
    them by 64-bit hashes, each within equal 64-bit hashes of a part of the run.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Rows that share a doc_id are told apart by their text.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    row = ["doc_id", "text_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                of, found = [], []
                for i, text in enumerate(part.column(2)):
                    runs = Runs(text.as_py())
                    if len(runs.words) >= window:
                        found.append(runs.spans(window))
                        of.append(np.full(len(found[-1][0]), i))
                if found:
                    rows = pa.array(np.concatenate(of))
                    columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(rows), part.column(1).take(rows), *columns], [*row, "start", "windows", "run", "content"]
                    )

    kinds = f"doc_id {id_type}, text_id long, start long, windows long, run long, content long"
    at = work_dir(spark, "spans")
    texts.where("doc_id is not null and text is not null").mapInArrow(find, kinds).write.parquet(at)
    spans = spark.read.parquet(at)

    at = work_dir(spark, "marked-spans")
    mark_spans(spans, shard_spans).where("later or open").write.parquet(at)
    marked = spark.read.parquet(at)

    # The first document of each content, where contents differ: its words, or each window of a wide run.
    opened = marked.where("open and not later").groupBy(*row).agg(F.collect_list(F.struct("start", "windows", "run", "wide")).alias("spans"))

    def unfold(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                runs = Runs(batch.column(2)[i].as_py())
                spans_of = batch.column(3)[i].values
                start, windows, run, wide = (spans_of.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                each = unfold(start[wide], windows[wide])
                length = windows[~wide] + window - 1
                stretch = runs.hashes[unfold(start[~wide], length)]
                ends = np.concatenate([np.zeros(len(each) + 1, np.int64), np.cumsum(length)]) * 4
                same = pa.array(np.full(len(each) + len(length), i))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(same), batch.column(1).take(same),
                        pa.array(np.concatenate([each, start[~wide]])),
                        pa.array(np.concatenate([np.full(len(each), window), length])),
                        pa.array(np.concatenate([np.repeat(run[wide], windows[wide]), run[~wide]])),
                        pa.array(np.concatenate([runs.hashed(each, window).view(np.int64), np.zeros(len(length), np.int64)])),
                        pa.Array.from_buffers(pa.binary(), len(same), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(stretch)]),
                        pa.array(np.arange(len(same)) < len(each)),
                    ],
                    [*row, "start", "length", "run", "content", "words", "wide"],
                )

    at = work_dir(spark, "open-spans")
    texts.join(opened, row).dropDuplicates(row).select(*row, "text", "spans").mapInArrow(
        read, f"doc_id {id_type}, text_id long, start long, length long, run long, content long, words binary, wide boolean"
    ).write.parquet(at)
    opened = spark.read.parquet(at)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_batches([held, batch]) if held else batch
            run = held.column("run").to_numpy()
            whole = int(np.searchsorted(run, run[-1])) if len(run) else 0
            if len(run) >= shard_spans and whole:
                yield _repeated_in(held.slice(0, whole), window)
                held = held.slice(whole)
        if held:
            yield _repeated_in(held, window)

    indexed = (
        opened.where("not wide").select(*row, "start", "length", "run", "words").repartition("run").sortWithinPartitions("run")
        .mapInArrow(search, f"doc_id {id_type}, text_id long, start long, length long")
    )
    windows = opened.where("wide")
    earliest = windows.groupBy("run", "content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = windows.join(earliest.where("first_id < last_id"), ["run", "content"]).where("doc_id > first_id")

    covered = marked.where("later").select(*row, "start", (F.col("windows") + window - 1).alias("length")).unionByName(
        indexed
    ).unionByName(repeated.select(*row, "start", "length"))
    removed = covered.groupBy(*row).agg(F.collect_set(F.struct("start", "length")).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, spans_of in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if spans_of.is_valid:
                    start, length = (spans_of.values.field(k).to_numpy() for k in range(2))
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    same = F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("t.text_id") == F.col("r.text_id"))
    return (
        texts.alias("t").join(removed.alias("r"), same, "left").select("t.doc_id", "text", "removed")
        .mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
    )
