"""Score texts by masked pseudo-likelihood.

A small network sees the characters on both sides of a masked one and gives
the probability of each character in its place. A text's score is the sum of
the log-probabilities of all its characters, each masked in turn: the more a
text looks like the corpus, the higher its mean.

Probabilities are proportional to 1 + z + z^2 / 2 of the network's outputs z,
the start of the exponential's series. Their sum over all characters follows
from the hidden layer alone, so scoring never computes the other outputs.

Frequent characters are one symbol each, all others a sequence of symbols, so
that no two characters of the corpus look alike. A character's log-probability
is the sum over its symbols.

The network is trained on the whole corpus. In each round every task starts
from the common weights and trains on a share of its documents' positions, and
the tasks' weights are averaged by the positions they saw. The shares of the
rounds together hold every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

SIDE = 4  # symbols seen on each side
STARTS = [*range(SIDE), *range(SIDE + 1, 2 * SIDE + 1)]  # their places among those around a position
# 0 is padding. The next few each start the code of a rarer character and are followed
# by so many other symbols; the rest are the most frequent characters.
SYMBOLS = 48
FOLLOWED_BY = (1, 1, 2, 4)
DIGITS = np.arange(ord("0"), ord("9") + 1)
HIDDEN = 16
SHAPES = ((2 * SIDE, SYMBOLS, HIDDEN), (HIDDEN,), (HIDDEN, SYMBOLS), (SYMBOLS,))
ENDS = [int(e) for e in np.cumsum([np.prod(s) for s in SHAPES])]
STRETCH, STRETCHES = 128, 16  # neighbouring positions trained on together, and how many such at once
POSITIONS = 1 << 12  # positions scored at once
# Weights are summed as whole numbers, so their mean doesn't depend on the order.
SCALE = 1 << 24


def _points(text: str) -> np.ndarray:
    """Code points in lower case."""
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")


def ranked_characters(docs: DataFrame) -> np.ndarray:
    """All code points of all texts, the most frequent first, with all digits as 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0x110000, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                n = np.bincount(_points(text.as_py()))
                total[: len(n)] += n
        total[DIGITS[0]] = total[DIGITS].sum()
        total[DIGITS[1:]] = 0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["point", "n"])

    counts = docs.where("text is not null").select("text").mapInArrow(count, "point long, n long")
    rows = counts.groupBy("point").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "point").collect()
    return np.array([r["point"] for r in rows], dtype=np.int64)


def symbol_codes(count: int) -> np.ndarray:
    """The symbols of the ``count`` most frequent characters, a row each, filled up with 0."""
    codes = np.zeros((count, 1 + max(FOLLOWED_BY)), dtype=np.uint8)
    done = min(count, SYMBOLS - 1 - len(FOLLOWED_BY))
    codes[:done, 0] = np.arange(done) + 1 + len(FOLLOWED_BY)
    for first, more in enumerate(FOLLOWED_BY, 1):
        number = np.arange(min(count - done, (SYMBOLS - 1) ** more))
        part = codes[done : done + len(number)]
        part[:, 0] = first
        for i in range(more):
            part[:, i + 1] = number // (SYMBOLS - 1) ** i % (SYMBOLS - 1) + 1
        done += len(number)
    return codes


class Encoder:
    """A text as symbols, with its number of characters."""

    def __init__(self, characters: np.ndarray):
        codes = symbol_codes(len(characters))
        self.table = np.zeros((0x110000, codes.shape[1]), dtype=np.uint8)
        self.table[characters] = codes
        self.table[DIGITS] = self.table[DIGITS[0]]

    def __call__(self, text: str) -> tuple[np.ndarray, int]:
        points = _points(text)
        coded = self.table.take(points, axis=0)
        return coded[coded > 0], len(points)


def unpack(weights: np.ndarray) -> list[np.ndarray]:
    return [weights[low:high].reshape(s) for low, high, s in zip([0, *ENDS], ENDS, SHAPES)]


def first_weights(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.1, ENDS[-1]).astype(np.float32)


def _group_sums(rows: np.ndarray, order: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of ``rows`` taken in ``order``, a group starting at each of ``firsts``."""
    # As complex numbers, two values are added at once.
    return np.add.reduceat(rows.take(order, axis=0).view(np.complex64), firsts, axis=0).view(np.float32)


def slopes(weights: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Of the mean negative log-probability of all symbols but padding.

    ``symbols`` has a stretch in each row; its outer ``SIDE`` ones are only seen.
    As in scoring, the hidden layer stands for the outputs of all characters.
    Stretches lie in a row, so that a symbol's neighbours are those beside it.
    """
    embed, bias, out, out_bias = unpack(weights)
    truth = symbols.ravel().astype(np.intp)
    learnt = np.zeros(symbols.shape, dtype=bool)
    learnt[:, SIDE:-SIDE] = symbols[:, SIDE:-SIDE] > 0
    used = learnt.ravel() / np.float32(max(1, np.count_nonzero(learnt)))

    seen = np.zeros(len(truth) + 2 * SIDE, dtype=np.intp)
    seen[SIDE:-SIDE] = truth
    hidden = (embed[0] + bias).take(seen[: len(truth)], axis=0)
    for table, j in zip(embed[1:], STARTS[1:]):
        hidden += table.take(seen[j : j + len(truth)], axis=0)
    # Positions along the last axis keep numpy's inner loops long.
    hidden = np.ascontiguousarray(hidden.T)
    np.tanh(hidden, out=hidden)
    linear = out @ (1 + out_bias)
    spread = (out @ out.T) @ hidden
    total = np.einsum("ij,ij->j", hidden, spread) / 2 + linear @ hidden + (SYMBOLS + out_bias.sum() + (out_bias**2).sum() / 2)
    column = np.ascontiguousarray(np.ascontiguousarray(out.T).take(truth, axis=0).T)
    z = np.einsum("ij,ij->j", hidden, column) + out_bias.take(truth)
    all_, own = used / total, used * (1 + z) / (z * (z / 2 + 1) + 1)
    spread += linear[:, None]
    spread *= all_
    column *= own
    spread -= column
    inner = hidden * hidden
    np.subtract(1, inner, out=inner)
    inner *= spread

    # A symbol's slopes are sums over its places: of the hidden layers around it, and of the output that it should be.
    around = np.zeros((len(seen), HIDDEN), dtype=np.float32)
    around[SIDE:-SIDE] = inner.T
    places = np.argsort(symbols, axis=None, kind="stable")
    counts = np.bincount(truth, minlength=SYMBOLS)
    present = np.flatnonzero(counts)
    firsts = (np.cumsum(counts) - counts)[present]
    embed_slope = np.zeros_like(embed)
    for slope, j in zip(embed_slope, STARTS):
        slope[present] = _group_sums(around, places + (2 * SIDE - j), firsts)
    by_output = np.zeros((SYMBOLS, HIDDEN), dtype=np.float32)
    by_output[present] = _group_sums(np.ascontiguousarray((hidden * own).T), places, firsts)

    weighted = hidden * all_
    summed = weighted.sum(axis=1)
    out_slope = np.outer(summed, 1 + out_bias) + weighted @ hidden.T @ out - by_output.T
    bias_slope = all_.sum() * (1 + out_bias) + summed @ out - np.bincount(truth, own, SYMBOLS).astype(np.float32)
    return np.concatenate([np.ravel(x) for x in (embed_slope, inner.sum(axis=1), out_slope, bias_slope)])


def train(weights: np.ndarray, symbols: np.ndarray, starts: np.ndarray, state: dict, rate: float) -> np.ndarray:
    """One pass of Adam over the stretches of ``symbols`` whose first positions are ``starts``."""
    for low in range(0, len(starts), STRETCHES):
        at = starts[low : low + STRETCHES, None] + np.arange(-SIDE, STRETCH + SIDE)
        slope = slopes(weights, symbols[at])
        if not state:
            state.update(n=0, m=np.zeros_like(slope), v=np.zeros_like(slope))
        state["n"] = n = state["n"] + 1
        m, v = state["m"], state["v"]
        m += 0.1 * (slope - m)
        v += 0.01 * (slope * slope - v)
        step = np.sqrt(v * (1 / (1 - 0.99**n)))
        step += 1e-6
        weights = weights - (rate / (1 - 0.9**n)) * (m / step)
    return weights


def log_probabilities(weights: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Of each symbol given those around it; the outer ``SIDE`` ones are left out."""
    embed, bias, out, out_bias = unpack(weights)
    # Neighbouring characters are looked up as pairs, which halves the look-ups.
    pairs = [(embed[j][:, None] + embed[j + 1][None]).reshape(-1, HIDDEN) for j in range(0, 2 * SIDE, 2)]
    pairs[0] = pairs[0] + bias
    starts = [*range(-SIDE, 0, 2), *range(1, SIDE + 1, 2)]
    wide = symbols.astype(np.intp)
    pair = wide[:-1] * SYMBOLS + wide[1:]
    # The sum of 1 + z + z^2 / 2 over all outputs, as a quadratic form of the hidden layer.
    form = out @ out.T / 2
    linear = out @ (1 + out_bias)
    constant = SYMBOLS + out_bias.sum() + (out_bias**2).sum() / 2
    columns = np.ascontiguousarray(out.T)
    ones = np.ones(HIDDEN, dtype=np.float32)
    result = np.empty(len(symbols) - 2 * SIDE, dtype=np.float32)
    for low in range(0, len(result), POSITIONS):
        high = min(len(result), low + POSITIONS)
        hidden = pairs[0].take(pair[low : high], axis=0)
        for p, s in zip(pairs[1:], starts[1:]):
            hidden += p.take(pair[low + SIDE + s : high + SIDE + s], axis=0)
        np.tanh(hidden, out=hidden)
        truth = wide[low + SIDE : high + SIDE]
        # Products with ones sum each row; numpy's own sums of short rows take longer.
        z = (hidden * columns.take(truth, axis=0)) @ ones + out_bias.take(truth)
        total = (hidden * (hidden @ form)) @ ones + hidden @ linear + constant
        result[low:high] = np.log((z * (z / 2 + 1) + 1) / total)
    return result


def training_starts(count: int, turn: int, share: int) -> np.ndarray:
    """Where the stretches of a round start among ``count`` symbols; ``share`` rounds in a row take all."""
    return np.arange(SIDE, count, STRETCH)[turn % share :: share]


def encode_documents(docs: DataFrame, characters: np.ndarray) -> DataFrame:
    """doc_id, n_chars and symbols (a byte each) of every document, stored so that texts are encoded once."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(characters)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                coded = [encoder(t or "") for t in part.column(1).to_pylist()]
                columns = [pa.array([n for _, n in coded], pa.int64()), pa.array([s.tobytes() for s, _ in coded], pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_chars", "symbols"])

    at = work_dir(docs.sparkSession, "symbols")
    docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, n_chars long, symbols binary").write.parquet(at)
    return docs.sparkSession.read.parquet(at)


def joined_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' symbols in a row, with padding before, between and after them, and each text's number of symbols."""
    gap = bytes(SIDE)
    texts = column.to_pylist()
    return np.frombuffer(gap + b"".join(x for t in texts for x in (t, gap)), np.uint8), np.array([len(t) for t in texts], np.int64)


def fit_network(encoded: DataFrame, rounds: int = 3, share: int = 3, rate: float = 0.03, seed: int = 0) -> np.ndarray:
    """Weights after ``rounds`` over the corpus, each on the next one in ``share`` stretches."""
    weights = first_weights(seed)
    texts = encoded.where("length(symbols) > 0").select("symbols")

    for turn in range(rounds):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state, own, seen = {}, start, 0
            for batch in batches:
                for low in range(0, batch.num_rows, 256):
                    symbols, _ = joined_symbols(batch.column(0).slice(low, 256))
                    starts = training_starts(len(symbols), turn, share)
                    symbols = np.append(symbols, np.zeros(STRETCH + SIDE, dtype=np.uint8))
                    random = np.random.default_rng([seed, turn, len(symbols)])
                    own = train(own, symbols, random.permutation(starts), state, rate / (1 + turn))
                    seen += np.count_nonzero(symbols[starts[:, None] + np.arange(STRETCH)])
            if seen:
                summed = np.round(own.astype(np.float64) * SCALE).astype(np.int64) * seen
                columns = [np.arange(len(own) + 1), np.append(summed, seen)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "total"])

        sums = texts.mapInArrow(learn, "i long, total long")
        rows = sums.groupBy("i").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).collect()
        if not rows:
            break
        total = {r["i"]: int(r["total"]) for r in rows}
        weights = np.array([total[i] / total[len(start)] / SCALE for i in range(len(start))], dtype=np.float32)
    return weights


def score_documents(docs: DataFrame, rounds: int = 3, share: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, n_chars, log_likelihood (the sum) and mean_log_likelihood of every document.

    The network is trained on ``docs`` itself, in ``rounds`` over one in
    ``share`` stretches of text, other ones each time: with at least as many
    rounds as shares, on every character. Null and empty texts have 0
    characters, sum 0 and a null mean; repeated rows score alike; other
    columns are ignored; an empty table gives no rows.
    """
    encoded = encode_documents(docs, ranked_characters(docs))
    weights = fit_network(encoded, rounds, share, seed=seed)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                symbols, sizes = joined_symbols(part.column(2))
                sums = np.concatenate([[0.0], np.cumsum(log_probabilities(weights, symbols), dtype=np.float64)])
                starts = np.cumsum(sizes + SIDE) - sizes - SIDE
                columns = [part.column(0), part.column(1), pa.array(sums[starts + sizes] - sums[starts])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "log_likelihood"])

    scored = encoded.mapInArrow(score, f"doc_id {id_type}, n_chars long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_chars"))
