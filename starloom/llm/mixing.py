"""Mix sources to target weights by capped water-filling.

Each source gets a share of the wanted total in proportion to its weight, but
no more than ``max_epochs`` times what it holds; what capped sources leave is
shared among the others in the same way. A source's documents are then taken
in whole repetitions plus, in an order set by the seed, one more of as many
documents as the target asks for; the last of these is taken in part.

Everything is a DataFrame expression. The documents to repeat once more are
those whose hash lies below a source's cut. The cut is found from sums over
hash ranges, and only the documents of the range that holds the cut are put
in order, so no source is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

#: A word, where words are counted: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]++"
# Hashes are summed in 2^12 ranges, then the range of the cut in 2^12 finer ones.
_RANGE_BITS = 12
_ADDED = ("size", "source_size", "target", "taken")


def word_count(text: str | Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (one row per source: source, size, weight) with its target.

    Targets are ``weight * level``, at most ``max_epochs * size``. Sources
    reach their caps in the order of cap / weight, so the level follows from
    running sums over that order. The windows see one row per source.
    """
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    # The level if the sources before this one, and no others, are at their caps.
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("_cap", F.col("size") * F.lit(float(max_epochs)))
        .withColumn("_total", F.sum("size").over(every) * F.lit(float(share)))
        .where("weight > 0")
        .withColumn("_level", level)
        .withColumn("_fits", F.col("_level") * F.col("weight") <= F.col("_cap"))
        .withColumn("_level", F.min(F.when(F.col("_fits"), F.struct(F.col("_cap") / F.col("weight"), "source", "_level"))).over(every)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("weight") * F.col("_level"), F.col("_cap"))))
        .drop("_cap", "_total", "_level", "_fits")
    )


def mix_sources(
    docs: DataFrame, weight: Column, share: float = 1.0, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """``docs`` with how many words of each document the mix takes.

    ``docs`` needs doc_id, source and text. ``weight`` is an expression over a
    table of the sources with the columns source, size (its words) and
    position (from 0, by code point, null last). The mix holds ``share`` times
    the words of all documents. Adds size (words), source_size, target (the
    source's, double) and taken (long), replacing columns of those names.
    ``taken / size`` is the number of repetitions, where a fraction means the
    document's first words. A source's taken words add up to its target,
    rounded down.

    A null source is a source like any other; a null text has no words;
    repeated rows are separate documents; documents of a source whose weight
    is null or not positive get target 0; an empty table stays empty. The
    same rows, weights and seed give the same result in any partitioning.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in _ADDED]
    keyed = docs.select(*kept, F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_key"))
    fine = F.shiftrightunsigned("_key", 64 - 2 * _RANGE_BITS)
    same = F.col("t.source").eqNullSafe(F.col("d.source"))

    at = work_dir(spark, "mixing")
    sizes = keyed.groupBy("source", fine.alias("_fine")).agg(F.sum(word_count("text")).alias("_sum"))
    sizes.write.parquet(at)
    sizes = spark.read.parquet(at)

    sources = sizes.groupBy("source").agg(F.sum("_sum").alias("size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("position", position).withColumn("weight", weight.cast("double"))
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    targets = source_targets(sources, share, max_epochs).select(
        "source",
        F.col("size").alias("source_size"),
        "target",
        whole.alias("_whole"),
        (F.floor("target") - whole * F.col("size")).alias("_extra"),
    )

    def cut(sums: DataFrame, limits: DataFrame) -> DataFrame:
        """Per source, the range in which the running sum passes what is to be taken."""
        running = F.sum("_sum").over(Window.partitionBy("source").orderBy("_range"))
        return (
            sums.withColumn("_before", running - F.col("_sum"))
            .alias("d")
            .join(limits.alias("t"), same)
            .where((F.col("_before") <= F.col("_extra")) & (F.col("_before") + F.col("_sum") > F.col("_extra")))
            .select("d.source", "d._range", (F.col("_extra") - F.col("_before")).alias("_extra"))
        )

    coarse = F.shiftrightunsigned("_fine", _RANGE_BITS)
    first = cut(sizes.groupBy("source", coarse.alias("_range")).agg(F.sum("_sum").alias("_sum")), targets)
    inside = sizes.alias("d").join(first.alias("t"), same & (coarse == F.col("_range")))
    second = cut(inside.select("d.source", F.col("_fine").alias("_range"), "_sum"), first)

    plan = (
        targets.drop("_extra").alias("d").join(second.alias("t"), same, "left").select("d.*", "t._range", "t._extra")
    )
    at = work_dir(spark, "mixing-plan")
    plan.write.parquet(at)  # one row per source
    plan = spark.read.parquet(at)

    planned = (
        keyed.alias("d")
        .join(plan.alias("t"), same, "left")
        .select("d.*", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "_whole", "_range", "_extra")
        .withColumn("_fine", fine)
    )
    on_cut = F.coalesce(F.col("_fine") == F.col("_range"), F.lit(False))
    size = word_count("text")
    clear = planned.where(~on_cut).withColumn("size", size)
    clear = clear.withColumn("_more", F.when(F.col("_fine") < F.col("_range"), F.col("size")).otherwise(0))
    earlier = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = planned.where(on_cut).withColumn("size", size)
    left = F.col("_extra") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    edge = edge.withColumn("_more", F.greatest(F.lit(0), F.least("size", left)))
    taken = F.coalesce(F.col("_whole") * F.col("size") + F.col("_more"), F.lit(0)).cast("long")
    return clear.unionByName(edge).select(*kept, "size", "source_size", "target", taken.alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per repetition of what ``mix_sources`` takes.

    The last repetition of a document taken in part holds its first words,
    with the white space between them as it was. Documents of which nothing
    is taken go; the columns that ``mix_sources`` added go too.
    """
    columns = [c for c in mixed.columns if c not in _ADDED]
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*+" + WORD), F.lit(0))
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    rows = (
        mixed.where("taken > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))))
        .withColumn("_words", F.least("size", F.col("taken") - F.col("_copy") * F.col("size")))
    )
    text = F.when(F.col("_words") < F.col("size"), first_words).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(*columns)
