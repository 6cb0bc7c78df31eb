"""What each visa type, port, state, country and gender adds to a stay, the others held equal."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import stay_duration
from starloom.plans.stays import FACTORS, STAY_ORDER, one_per_traveller

EFFECT_FACTORS = ("visa_type", "city_code", "state_code", "country_of_residence", "gender")
_RESULT = "factor string, value string, travellers bigint, effect_days double"


def _text(df: DataFrame, column: str) -> Column:
    """A code as text, whole numbers without a decimal point."""
    value = F.col(column)
    if dict(df.dtypes)[column] != "double":
        return value
    return F.when(value == F.floor(value), value.cast("bigint").cast("string")).otherwise(value.cast("string"))


def least_squares(size: int, a: np.ndarray, b: np.ndarray, n: np.ndarray, total: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Solve (N + diag(penalty)) x = total by conjugate gradients, where N holds ``n`` at (a, b) and (b, a)."""
    diagonal = np.bincount(a[a == b], n[a == b], size) + penalty
    off = a != b
    a, b, n = a[off], b[off], n[off]

    def times(x: np.ndarray) -> np.ndarray:
        return diagonal * x + np.bincount(a, n * x[b], size) + np.bincount(b, n * x[a], size)

    x, rest = np.zeros(size), total.astype(float)
    scaled = rest / diagonal
    step, product = scaled, rest @ scaled
    limit = 1e-20 * max(product, 1e-300)
    for _ in range(20 * size):
        if product <= limit:
            break
        image = times(step)
        share = product / (step @ image)
        x, rest = x + share * step, rest - share * image
        scaled = rest / diagonal
        before, product = product, rest @ scaled
        step = scaled + product / before * step
    return x


def stay_effects(arrivals: DataFrame, penalty: float = 1.0) -> DataFrame:
    """factor, value, travellers and effect_days of every value of ``EFFECT_FACTORS``, and a row for the base.

    A traveller's predicted stay is the base plus the effects of their five
    values. They minimise the squared errors plus ``penalty`` times the squared
    effects. NULL is a value; no travellers give no rows.

    Spark adds up how many travellers share each value and each pair of values,
    and their stays. These sums are all that the solution needs: their number
    follows the code lists, not the travellers, and only they reach the driver.
    """
    spark = arrivals.sparkSession
    known = one_per_traveller(arrivals, STAY_ORDER).withColumn("_stay", stay_duration("depdate", "arrdate")).where("_stay is not null")
    groups = known.groupBy(*[_text(known, FACTORS[f]).alias(f) for f in EFFECT_FACTORS]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_stay").alias("stay")
    )
    one = [F.struct(F.lit(f).alias("f"), F.col(f).alias("v")) for f in EFFECT_FACTORS]
    base = F.struct(F.lit("base").alias("f"), F.lit(None).cast("string").alias("v"))
    pairs = [(x, x) for x in (base, *one)] + [(base, x) for x in one] + list(combinations(one, 2))
    shared = groups.select("n", "stay", F.inline(F.array(*[F.struct(x.alias("a"), y.alias("b")) for x, y in pairs])))
    rows = shared.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("stay").alias("stay")).collect()
    if not rows:
        return spark.createDataFrame([], _RESULT)
    numbers: dict[tuple, int] = {}
    for r in rows:
        if r["a"] == r["b"]:
            numbers[tuple(r["a"])] = len(numbers)
    a, b = (np.array([numbers[tuple(r[c])] for r in rows]) for c in "ab")
    n, stay = (np.array([r[c] for r in rows], dtype=float) for c in ("n", "stay"))
    own = a == b
    total, count = (np.bincount(a[own], of[own], len(numbers)) for of in (stay, n))
    weights = np.array([0.0 if factor == "base" else penalty for factor, _ in numbers])
    effects = least_squares(len(numbers), a, b, n, total, weights)
    return spark.createDataFrame([(f, v, int(count[i]), float(effects[i])) for (f, v), i in numbers.items()], _RESULT)
