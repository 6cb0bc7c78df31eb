"""An FM-index over many short passages, searched backwards a word at a time.

The passages are sorted by what follows each word, up to one window's length.
A wavelet tree (laid out level by level) over the words before them answers
how often a word precedes a range of rows, which is all that a backward search
needs. The sorted order itself isn't kept.
"""

from __future__ import annotations

import numpy as np


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's dense rank."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
    return order, rank


class PassageIndex:
    """``words`` are the passages' words one after another, as integers;
    ``lengths`` are their numbers of words and ``owners`` a number each, by
    which the earliest holder of a window is found."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray, window: int):
        self.window, self.lengths, self.owners = window, lengths, owners
        self.ends = np.cumsum(lengths + 1) - 1
        n = len(words) + len(lengths)
        # Zero ends every passage, and comes before all words.
        self.text = np.zeros(n, np.int64)
        is_word = np.ones(n, bool)
        is_word[self.ends] = False
        self.text[is_word] = np.unique(words, return_inverse=True)[1] + 1

        # Each round sorts by twice as many words, the last by a whole window.
        rank, depth = self.text, 1
        while 2 * depth < window:
            rank = _ranked(rank * n + np.roll(rank, -depth))[1]
            depth *= 2
        order, same = _ranked(rank * n + np.roll(rank, depth - window))
        self.same = same[order]
        holders = np.repeat(owners, lengths + 1)[order]
        self.earliest = np.minimum.reduceat(holders, np.flatnonzero(np.diff(self.same, prepend=-1)))
        # Rows that agree in all words of a window but its last.
        shorter = (rank * n + np.roll(rank, depth - window + 1))[order]
        first = np.concatenate([[True], shorter[1:] != shorter[:-1]])
        self.shorter, self.edges = np.cumsum(first) - 1, np.append(np.flatnonzero(first), n)

        before = self.text[order - 1]
        counts = np.bincount(self.text)
        self.levels = []
        for bit in reversed(range(int(self.text.max()).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - n % 64)), bitorder="little").view(np.uint64)
            sums = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            before = np.concatenate([before[~ones], before[ones]])
            self.levels.append((bit, packed, sums, n - int(sums[-1])))
        symbols = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self._descend(symbols, np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for bit, packed, sums, zeros in self.levels:
            block = rows >> 6
            below = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
            ones = sums[block] + np.bitwise_count(packed[block] & below)
            rows = np.where(symbols >> bit & 1, zeros + ones, rows - ones)
        return rows

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, first word and number of words of every stretch whose
        windows all stand in a passage of an earlier owner too.

        All passages are read backwards side by side. A match grows to a whole
        window, then loses its last word before it takes the next one.
        """
        by_length = np.argsort(-self.lengths)
        lengths, ends, owners = self.lengths[by_length], self.ends[by_length], self.owners[by_length]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        found = np.zeros(len(self.text), bool)
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -step))
            low, high, at = low[:active], high[:active], ends[:active] - 1 - step
            if step >= self.window:
                group = self.shorter[low]
                low, high = self.edges[group], self.edges[group + 1]
            symbols = self.text[at]
            rows = self._descend(np.tile(symbols, 2), np.concatenate([low, high])) + np.tile(self.shift[symbols], 2)
            low, high = rows[:active], rows[active:]
            if step >= self.window - 1:
                found[at] = self.earliest[self.same[low]] < owners[:active]
        edges = np.flatnonzero(np.diff(found, prepend=False, append=False))
        start, stop = edges[::2], edges[1::2]
        passage = np.searchsorted(self.ends, start)
        return passage, start - self.ends[passage] + self.lengths[passage], stop - start + self.window - 1
