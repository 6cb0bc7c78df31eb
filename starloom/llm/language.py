"""Identify a text's language by ranked n-gram profiles.

A profile is a language's most frequent character n-grams in order. A text is
given the language whose profile is closest to the text's own ranking: the
out-of-place distance sums, over the text's most frequent n-grams, how far
each sits from its place in the profile, or the profile's length if absent.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What texts without letters get instead of a language.
UNDETERMINED = "und"
# Multiplier of the running hash that names an n-gram by one integer.
_STEP = np.uint64(0x9E3779B97F4A7C15)
# N-grams of a language that a task holds before it counts them, 8 bytes each.
COUNTED_AT_ONCE = 3_000_000


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def text_ngrams(text: str, longest: int) -> np.ndarray:
    """Every n-gram of the text's words as an integer, 1 to ``longest`` characters.

    Case is ignored; all that is not a letter separates words, and a word's
    n-grams include the separators beside it. No letters, no n-grams.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, dtype=np.uint64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one separator after each word
    chars = np.concatenate([[1], np.where(letter, points, 1)[keep], [1]]).astype(np.uint64)  # 1 is the separator
    found, grams = [chars[chars > 1]], chars
    for n in range(2, longest + 1):
        grams = grams[:-1] * _STEP + chars[n - 1 :]
        if n > 2:
            inner = inner[:-1] & (chars[n - 2 : -1] > 1)
        else:
            inner = (chars[1:] > 1) | (chars[:-1] > 1)  # two separators end a text
        found.append(grams[inner])
    return np.concatenate(found)


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.value_counts(pa.array(grams))
    return counts.field(0).to_numpy(), counts.field(1).to_numpy()


def language_profiles(labelled: DataFrame, size: int = 300, longest: int = 3) -> DataFrame:
    """The ``size`` most frequent n-grams of each language: lang, gram, rank (from 0).

    Counts every row of ``labelled`` (text, lang); rows with a null text or
    lang are left out. Ties are ranked by n-gram, so reruns agree.
    """

    def summed(lang: str, found: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = _counted(np.concatenate(found))
        langs = pa.array([lang] * len(grams), pa.string())
        return pa.RecordBatch.from_arrays([langs, pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                grams = text_ngrams(text.as_py(), longest)
                waiting.setdefault(lang, []).append(grams)
                held[lang] = held.get(lang, 0) + len(grams)
                if held[lang] > COUNTED_AT_ONCE:
                    yield summed(lang, waiting.pop(lang))
                    held[lang] = 0
        for lang, found in waiting.items():
            yield summed(lang, found)

    counts = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # Compared as it is, the place is trimmed before the shuffle, so no language's n-grams meet in one task.
    return counts.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", (F.col("place") - 1).alias("rank"))


def identify_language(docs: DataFrame, profiles: DataFrame, longest: int = 3) -> DataFrame:
    """``docs`` with lang_pred (a language of ``profiles``) and score.

    The score is 1 when a text ranks its n-grams as the profile does and 0
    when it shares none. A null text or one without letters gets
    ``UNDETERMINED`` and 0, and so does every text when there are no
    profiles. Columns of those names are replaced; only ``text`` is read.
    ``longest`` must be what the profiles were made with. The profiles, a few
    hundred rows for each language, are sent to every task.
    """
    rows = sorted((r["lang"], r["gram"], r["rank"]) for r in profiles.collect())
    langs = sorted({r[0] for r in rows})
    size = max((r[2] for r in rows), default=0) + 1
    known = np.unique(np.array([r[1] for r in rows], dtype=np.int64))
    places = np.full((len(langs), len(known) + 1), -1, dtype=np.int64)
    for lang, gram, rank in rows:
        places[langs.index(lang), np.searchsorted(known, gram)] = rank

    def best(text: str | None) -> tuple[str, float]:
        grams = text_ngrams(text or "", longest)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0
        grams, counts = _counted(grams)
        grams = grams.view(np.int64)
        if len(grams) > size:  # only n-grams that can be among the most frequent
            few = counts >= np.partition(counts, -size)[-size]
            grams, counts = grams[few], counts[few]
        grams = grams[np.lexsort((grams, -counts))[:size]]
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        found = places[:, at]
        distance = np.where(found < 0, size, np.abs(found - np.arange(len(grams)))).sum(axis=1)
        nearest = int(distance.argmin())
        return langs[nearest], float(1 - distance[nearest] / (size * len(grams)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([best(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_guess")]
    return docs.select(*kept, predict("text").alias("_guess")).select(*kept, "_guess.lang_pred", "_guess.score")
