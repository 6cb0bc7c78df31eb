"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in expression, so filtering runs in
the same pass as the scan, without user functions or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import let

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Frequent function words.
STOP_WORDS = {
    "en": "the of and to in is was that it for on with as be at by this from are an or you not",
    "de": "der die das und den dem des ein eine ist im von zu mit auf für sich auch nicht",
    "fr": "le la les de du des et un une est dans que qui pour par pas sur au en plus",
    "es": "el los las y una es del al se por con para su como no lo",
}


class Rule(NamedTuple):
    """Keep a text if the measure lies from ``least`` to ``most``; null bounds nothing."""

    measure: str
    least: float | None
    most: float | None


#: Measures are ratios, so that short and long texts follow the same rules.
RULES = (
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.when(F.size(h) >= WINDOW, F.sequence(F.lit(1), F.size(h) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice(h, i, WINDOW)).alias("h"), i.alias("i")))

    def twice(w: Column) -> Column:
        """Starts, in order, of the windows whose neighbour in order of hashes is equal."""

        def keep(x: Column, k: Column) -> Column:
            return (x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"])

        return F.sort_array(F.transform(F.filter(w, keep), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            starts,
            first,
            lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(F.lit(WINDOW), i - a["at"])).alias("n")),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        alone = F.size(F.array_distinct(F.transform(w, lambda x: x["h"]))) == F.size(w)
        return F.when(alone, F.lit(0)).otherwise(covered(let(F.sort_array(w), twice)))

    return let(let(hashes, windows), count)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; all are 0 for null.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one), n_repeat_words and
    n_stop_words. Words stand between ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")

    def counts(w: Column) -> list[Column]:
        stop = F.filter(w, lambda x: F.lower(x).isin(" ".join(STOP_WORDS.values()).split()))
        return [F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"), F.size(stop).alias("n_stop_words")]

    by_word = let(words, lambda w: F.struct(*counts(w)))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return let(
        F.struct(by_word.alias("w"), by_line.alias("x")),
        lambda m: F.struct(
            m["w"]["n_words"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]++", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, rf"[^{SYMBOLS}]++", "")).cast("long").alias("n_symbols"),
            m["x"]["n"].cast("long").alias("n_lines"),
            (m["x"]["n"] - m["x"]["distinct"]).cast("long").alias("n_dup_lines"),
            m["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"),
            m["w"]["n_stop_words"].cast("long").alias("n_stop_words"),
        ),
    )


def _ratios(m: Column) -> dict[str, Column]:
    return {
        "mean_word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbol_ratio": F.try_divide(m["n_symbols"], m["n_words"]),
        "stop_word_ratio": F.try_divide(m["n_stop_words"], m["n_words"]),
        "duplicate_line_ratio": F.try_divide(m["n_dup_lines"], m["n_lines"]),
        "repeated_word_ratio": F.try_divide(m["n_repeat_words"], m["n_words"]),
        "n_words": m["n_words"],
    }


def passes(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether all rules hold; a ratio without a denominator fails no rule."""
    verdict = F.lit(True)
    ratios = _ratios(measures)
    for rule in rules:
        value = ratios[rule.measure]
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """``docs`` with its measures, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated``
    of them in repeated windows. kept: not base_failed, and all rules hold.
    A null or empty text fails. Where a column ``lang`` names a language that
    has no list in ``STOP_WORDS``, stop words don't count. Columns of the added names are replaced;
    repeated rows are judged alike; an empty table stays empty.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    kept = [c for c in docs.columns if c.lower() not in (*added, "base_failed", "kept", "_measures")]
    m = F.col("_measures")
    listed = F.coalesce(F.col("lang").isin(*STOP_WORDS), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    other = [r for r in rules if r.measure != "stop_word_ratio"]
    passed = F.when(listed, passes(m, rules)).otherwise(passes(m, other))
    failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > F.lit(max_repeated) * m["n_words"])
    return (
        docs.select(*kept, text_measures(F.col("text")).alias("_measures"))
        .select(*kept, *(m[c].alias(c) for c in added), failed.alias("base_failed"), passed.alias("_passes"))
        .select(*kept, *added, "base_failed", (~F.col("base_failed") & F.col("_passes")).alias("kept"))
    )
