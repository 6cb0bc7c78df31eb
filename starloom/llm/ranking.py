"""Rank all documents for many queries at once.

Queries share many terms, so their scores are not added up one by one. Terms
that stand in the same queries form a set; two sets that several queries hold
are joined to a new one, those of most queries first, until no pair is shared.
This gives a graph in which every set is the sum of two smaller ones and every
query the sum of a few sets. For each document the sets' partial scores are
computed once, from the terms up, and all queries are read off them.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import work_dir

# Queries whose terms and shared sets are sent to a task together.
QUERIES_AT_ONCE = 512
# Partial scores held at once, 8 bytes each.
SCORES_AT_ONCE = 1 << 21
# Terms are ASCII letters and digits, in lower case, and all characters beyond ASCII.
_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def text_terms(text: str) -> list[bytes]:
    return text.encode().translate(_TERMS).split()


class SharedSums:
    """Which partial scores to add up for each query, and in which order.

    Row r of the partial scores is a set of terms: the first rows add up
    ``terms``, weighted by ``times``, from ``starts`` on. ``steps`` then append
    rows, each the sum of two earlier ones. A query is the sum of the rows in
    ``parts``, from its place in ``ends`` on.
    """

    def __init__(self, queries: Sequence[Counter[int]]):
        holders: dict[tuple[int, int], list[int]] = defaultdict(list)
        for q, terms in enumerate(queries):
            for feature in terms.items():
                holders[feature].append(q)
        alike: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
        for feature, of in holders.items():
            alike[tuple(of)].append(feature)
        self.terms, self.times = np.array([f for features in alike.values() for f in features], np.int64).reshape(-1, 2).T
        self.starts = np.cumsum([0, *map(len, alike.values())])[:-1]
        sets: list[set[int]] = [set() for _ in queries]
        for row, of in enumerate(alike):
            for q in of:
                sets[q].add(row)
        self.steps = self._join_shared(sets, len(alike))
        self.rows = len(alike) + sum(len(s) for s in self.steps)
        self.parts = np.array([row for s in sets for row in sorted(s)], np.int64)
        self.ends = np.cumsum([0, *map(len, sets)])

    @staticmethod
    def _join_shared(sets: list[set[int]], rows: int) -> list[np.ndarray]:
        """Join pairs of rows within ``sets`` while two queries share one; the pairs, in steps."""
        queries_of: dict[int, set[int]] = defaultdict(set)
        shared: Counter[tuple[int, int]] = Counter()
        for q, held in enumerate(sets):
            for row in held:
                queries_of[row].add(q)
            shared.update(combinations(sorted(held), 2))
        waiting = [(-n, pair) for pair, n in shared.items() if n > 1]
        heapq.heapify(waiting)
        pairs = []
        while waiting:
            n, (a, b) = heapq.heappop(waiting)
            both = queries_of[a] & queries_of[b]
            if len(both) < 2:
                continue
            if len(both) < -n:  # other joins took some of its queries
                heapq.heappush(waiting, (-len(both), (a, b)))
                continue
            new = rows + len(pairs)
            pairs.append((a, b))
            beside: Counter[int] = Counter()
            for q in both:
                sets[q] -= {a, b}
                beside.update(sets[q])
                sets[q].add(new)
            queries_of[a] -= both
            queries_of[b] -= both
            queries_of[new] = both
            for row, n in beside.items():
                if n > 1:
                    heapq.heappush(waiting, (-n, (row, new)))
        # A step adds up all pairs whose rows are there by then.
        steps, done = [], 0
        while done < len(pairs):
            end = done
            while end < len(pairs) and max(pairs[end]) < rows + done:
                end += 1
            steps.append(np.array(pairs[done:end]))
            done = end
        return steps

    def scores(self, of_term: np.ndarray) -> np.ndarray:
        """Every query's score (rows) in every document, from every term's."""
        partial = np.empty((self.rows, of_term.shape[1]), np.int64)
        done = len(self.starts)
        partial[:done] = np.add.reduceat(of_term[self.terms] * self.times[:, None], self.starts)
        for step in self.steps:
            partial[done : done + len(step)] = partial[step[:, 0]] + partial[step[:, 1]]
            done += len(step)
        result = np.zeros((len(self.ends) - 1, of_term.shape[1]), np.int64)
        held = np.flatnonzero(np.diff(self.ends))
        if len(held):
            result[held] = np.add.reduceat(partial[self.parts], self.ends[held])
        return result


def _best(found: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each query: highest scores, then smallest doc_ids."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = found.column("query").to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of a block of items that fits the driver and every task."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = items.collect()
    numbers: dict[bytes, int] = {}
    queries = [Counter(numbers.setdefault(t, len(numbers)) for t in text_terms(r["text"])) for r in rows]
    known = pa.array([t.decode() for t in numbers], pa.string())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = pa.array([t.as_py().translate(_TERMS) for t in part.column(1)], pa.binary()).cast(pa.string())
                split = pc.ascii_split_whitespace(texts)
                words, doc = split.flatten(), pc.list_parent_indices(split).to_numpy()
                total = np.bincount(doc[pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)], minlength=len(part))
                term = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
                held, times = np.unique(doc[term >= 0].astype(np.int64) * len(known) + term[term >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(len(part) + 1) * len(known)), pa.int32())
                term = pa.array(held % max(1, len(known)), pa.int32())
                columns = [part.column(0), pa.array(total, pa.int64())]
                columns += [pa.ListArray.from_arrays(ends, c) for c in (term, pa.array(times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "times"])

    at = work_dir(spark, "matched-terms")
    docs.where("text is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(
        match, f"doc_id {id_type}, size long, terms array<int>, times array<int>"
    ).where("size > 0").write.parquet(at)
    matched = spark.read.parquet(at)
    count, length = matched.agg(F.count("*"), F.sum("size")).first()
    holding = dict(tuple(r) for r in matched.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(known))], np.int64)
    sums = SharedSums(queries)
    at_once = max(1, SCORES_AT_ONCE // (len(known) + sums.rows + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = None, np.ones(len(queries), np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, at_once):
                part = batch.slice(low, at_once)
                terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                doc = pc.list_parent_indices(part.column(2)).to_numpy()
                norm = 75 + 25 * part.column(1).to_numpy() * count // length
                of_term = np.zeros((len(known), len(part)), np.int64)
                of_term[terms, doc] = weight[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[doc]))
                scores = sums.scores(of_term)
                query, which = np.nonzero(scores >= least[:, None])
                if len(query):
                    columns = [pa.array(query), part.column(0).take(pa.array(which)), pa.array(scores[query, which])]
                    found = pa.table(columns, ["query", "doc_id", "score"])
                    best = _best(pa.concat_tables([best, found]) if best else found, k)
                    query, kept = best.column("query").to_numpy(), best.column("score").to_numpy()
                    full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                    least[full] = kept[np.searchsorted(query, full, side="right") - 1]
        if best:
            yield from best.to_batches()

    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = (
        matched.where(F.size("terms") > 0).mapInArrow(score, f"query long, doc_id {id_type}, score long")
        .withColumn("rank", order).where(F.col("rank") <= k)
    )
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]]))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for the text of every item.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A
    to Z are lower-cased. A term adds to a document's score by how often it
    occurs there, less and less, and by how few documents hold it; long
    documents count less; a term that an item repeats counts as often. Scores
    are whole numbers, the same in every run; equal ones go by doc_id. Fewer
    documents come back where fewer hold a term of the item.

    Texts that are null or without terms are no documents and match nothing;
    repeated documents are ranked each; repeated items once, and different
    texts under one item_id apart; other columns are ignored; empty tables give
    no rows. Items go through the documents in blocks of ``queries_at_once``.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, math.ceil(items.count() / queries_at_once))
    number = F.pmod(F.xxhash64("text"), F.lit(blocks))
    parts = [_rank_block(docs, items.where(number == i) if blocks > 1 else items, k) for i in range(blocks)]
    return functools.reduce(DataFrame.unionAll, parts)
