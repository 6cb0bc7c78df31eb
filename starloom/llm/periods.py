"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run holds its period as a Lyndon word, a sequence smaller than
all its own suffixes, either in the order of the words or in the reverse order.
The first phase of Baier's suffix sorting groups the suffixes of a text by
exactly these words. So each run is found by looking at the longest Lyndon word
of each position under both orders, and extending those that follow themselves
to both sides, as far as the words agree.

In a run of several periods, short sequences of words all occur again. Only
stretches where such repeats follow each other are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_PERIODS = 4
# Bytes of text whose words are looked at together; a longer text is taken whole.
TEXT_AT_ONCE = 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Suffixes stand in groups that share their beginning as far as it is known,
    and the groups are taken from the greatest down. For each member, the next
    smaller suffix on its left has the group's beginning right after its own:
    it takes it over, and moves up to a group of such suffixes.
    """
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    edges = np.flatnonzero(np.diff(ranks[order])) + 1
    members = [part.tolist() for part in np.split(order, edges)]
    numbers = np.empty(n, np.int64)
    numbers[order] = np.repeat(np.arange(len(members)), np.diff([0, *edges, n]))
    group = numbers.tolist()
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    smaller: list[int | None] = [None] * n  # set once a suffix's group is taken
    result = [0] * n
    g = len(members) - 1
    while g >= 0:
        size = length[g]
        times: dict[int, int] = {}
        for i in members[g]:
            if group[i] == g:  # others have moved on
                result[i] = size
                j = i - 1
                while j >= 0 and smaller[j] is not None:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
        members[g] = []
        moving: dict[tuple[int, int], list[int]] = {}
        for j, count in times.items():
            moving.setdefault((count, group[j]), []).append(j)
        # The more often the beginning follows, the greater the suffix.
        for count, old in sorted(moving, reverse=True):
            new, upper = len(members), above[old]
            members.append(moving[count, old])
            length.append(length[old] + count * size)
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for j in members[new]:
                group[j] = new
        g = below[g]
    return np.array(result)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common from their starts on."""
    n, done, size = min(len(a), len(b)), 0, 64
    while done < n:
        differ = a[done : min(n, done + size)] != b[done : min(n, done + size)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return n


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words`` that is long enough."""
    found = set()
    for ranks in (words, -words):
        sizes = np.append(lyndon_lengths(ranks), 0)
        # A run of so many periods holds its Lyndon word one time less at least, at a fixed distance.
        at = np.arange(len(words))
        for i in range(1, min_periods - 1):
            at = at[sizes[np.minimum(at + i * sizes[at], len(words))] == sizes[at]]
        period = sizes[at]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        edges = np.flatnonzero(np.diff(period)) + 1
        for starts in np.split(at, edges) if len(at) else ():
            p, next_ = int(sizes[starts[0]]), 0
            while next_ < len(starts):
                i = int(starts[next_])
                start = i - _agreeing(words[:i][::-1], words[: i + p][::-1])
                end = i + p + _agreeing(words[i:], words[i + p :])
                if end - start >= max(min_words, min_periods * p):
                    found.add((start, end - start, p))
                next_ = max(next_ + 1, int(np.searchsorted(starts, end - p, side="right")))
    return found


def repeating_stretches(words: np.ndarray, text: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of stretches in which every sequence of ``size`` words occurs again in its text.

    ``words`` are those of all texts in a row, ``text`` the number of each one's text.
    """
    count = len(words) - size + 1
    if count < 1:
        return
    hashed = np.zeros(count, np.uint64)
    for i in range(size):
        hashed = (hashed ^ (hashed >> np.uint64(29))) * _STEP + words[i : i + count].astype(np.uint64)
    inside = text[:count] == text[size - 1 :]
    _, which, times = np.unique((hashed + text[:count].astype(np.uint64)) * _STEP, return_inverse=True, return_counts=True)
    again = np.flatnonzero(inside & (times[which] > 1))
    if len(again):
        breaks = np.flatnonzero((np.diff(again) > 1) | (np.diff(text[again]) > 0)) + 1
        for part in np.split(again, breaks):
            yield int(part[0]), int(part[-1]) + size


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Rows in a row whose texts together have some ``TEXT_AT_ONCE`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    parts = np.cumsum(sizes) // TEXT_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        if low < high:
            yield batch.slice(low, high - low)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """doc_id, n_words, runs and collapsed_text of every document.

    ``runs`` is an array of (start, length, period), all in words and the first
    from 0, by start, then period: all runs of at least ``min_words`` words and
    ``min_periods`` periods (2 or more). ``collapsed_text`` has one space between
    words and leaves out those that lie in a run, but not in its first period.
    Words stand between ASCII white space and are compared as they are.

    Null texts have no words; repeated rows come back as often; other columns
    are ignored; an empty table gives no rows. Time and memory grow with a
    text's words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The longest sequence that occurs again from every place of every such run.
    sequence = min(max(min_words, min_periods * q) - 2 * q + 1 for q in range(1, min_words + 1))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in _slices(batch, 1)):
            split = pc.ascii_split_whitespace(pc.fill_null(part.column(1), ""))
            words, text = split.flatten(), pc.list_parent_indices(split)
            real = pc.greater(pc.binary_length(words), 0)
            words, text = words.filter(real), text.filter(real).to_numpy()
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            sizes = np.bincount(text, minlength=part.num_rows)
            first = np.cumsum(sizes) - sizes
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
            edges = np.zeros(len(codes) + 1, np.int64)
            for low, high in repeating_stretches(codes, text, sequence):
                if high - low >= min_words:
                    for start, length, period in runs_of(codes[low:high], min_words, min_periods):
                        found[text[low]].append((int(low + start - first[text[low]]), length, period))
                        edges[low + start + period] += 1
                        edges[low + start + length] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            ends = np.append(0, np.cumsum(np.bincount(text[kept], minlength=part.num_rows)))
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
            runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in sorted(of, key=lambda r: (r[0], r[2]))] for of in found], pa.list_(run))
            columns = [part.column(0), pa.array(sizes, pa.int64()), runs, pc.binary_join(left, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select("doc_id", "text").mapInArrow(
        find,
        f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string",
    )
