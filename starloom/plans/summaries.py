"""Listeners and song lengths over sliding weeks, from stored daily summaries.

A summary holds sketches that can be merged: one of the different listeners,
one of the song lengths. A week is the merge of its days, so new plays are
added without reading earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_ms_date
from starloom.functions.values import non_empty
from starloom.operators import loads
from starloom.plans.music import plays

# Sketch sizes: listeners are off by 0.7 % (one standard error), the rank of a quantile by under 0.5 %.
LISTENER_BITS = 14
LENGTH_ITEMS = 800


def store_daily_summaries(log: DataFrame, path: str) -> None:
    """Summarise the plays of each log file by day and store them under ``path``.

    A file that was stored before replaces its own summaries, so a load can be
    repeated. Late plays add a summary to their day.
    """
    listener = F.when(non_empty("userId"), F.col("userId"))
    days = plays(log).groupBy("source_file", epoch_ms_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_agg(listener, LISTENER_BITS).alias("listeners"),
        F.count("length").alias("_lengths"),
        F.kll_sketch_agg_double("length", LENGTH_ITEMS).alias("lengths"),
    )
    known = F.when(F.col("_lengths") > 0, F.col("lengths")).alias("lengths")  # an empty sketch has no median
    loads.period_refresh(days.select("source_file", "day", "plays", "listeners", known), path, ["source_file"])


def _merged(sketches: Column) -> Column:
    rest = F.slice(sketches, F.lit(2), F.greatest(F.size(sketches) - 1, F.lit(0)))
    return F.aggregate(rest, F.get(sketches, F.lit(0)), lambda a, b: F.kll_sketch_merge_double(a, b))


def active_listeners(summaries: DataFrame) -> DataFrame:
    """Per day with a play: plays_7d (exact), listeners_7d, listeners_30d and median_length_7d (estimates).

    The periods end with the day. Each summary goes to the 30 days it counts for.
    """
    ago = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("ago")
    spread = summaries.select("*", ago).withColumn("day", F.date_add("day", F.col("ago")))
    week = F.col("ago") < 7
    periods = spread.groupBy("day").agg(
        F.max(F.col("ago") == 0).alias("_played"),
        F.sum(F.when(week, F.col("plays"))).alias("plays_7d"),
        F.hll_sketch_estimate(F.hll_union_agg(F.when(week, F.col("listeners")))).alias("listeners_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners_30d"),
        F.collect_list(F.when(week, F.col("lengths"))).alias("_lengths"),
    )
    median = F.when(F.size("_lengths") > 0, F.kll_sketch_get_quantile_double(_merged(F.col("_lengths")), F.lit(0.5)))
    return periods.where("_played").select("day", "plays_7d", "listeners_7d", "listeners_30d", median.alias("median_length_7d"))
