"""Prepare a corpus for training, stage by stage.

Each stage takes (spark, docs, source_dir) and works on what the one before it
kept. All but the last return the columns of their input, and all give an empty
table for an empty one. ``run`` stores every stage's rows before the next reads
them, under a fresh folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, mixing, packing, privacy, simhash
from starloom.llm.queries import turn_weight
from starloom.session import work_dir

#: Languages to train on, and the least likeness to their profiles (0 to 1): ordinary
#: text has over 0.4, text in another language or script far less.
LANGUAGES = ("de", "en", "es", "fr")
MIN_LIKENESS = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str, wanted: tuple[str, ...] = LANGUAGES, min_likeness: float = MIN_LIKENESS
) -> DataFrame:
    """Documents stay whose predicted language is ``wanted`` and whose text is like it.

    Profiles are learnt from the documents that have a label; the label itself
    decides nothing. Null texts and those without letters go. Where no document
    is labelled, there is no language to tell, and all texts with letters stay.
    """
    profiles = language.language_profiles(docs)
    known = spark.createDataFrame(profiles.collect(), profiles.schema)  # a few hundred rows for each language
    if known.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Columns named like the predictions keep their own values.
    found = language.identify_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), known)
    return found.where(F.col("lang_pred").isin(*wanted) & (F.col("score") >= min_likeness)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id stays, once.

    Rows that share a doc_id are told apart by their text; those without one
    come last. Texts that are null or without words are copies of each other.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_id"))
    groups = simhash.near_duplicates(docs.select(name.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.to_json("doc_id").alias("_row"))
    # Joined and made unique by the same plain key, texts are shuffled once.
    return docs.withColumn("_row", F.to_json(name)).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def hide_identifiers(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal identifiers become pseudonyms, under the session's key.

    All rows stay, repeated ones too, and null texts stay null.
    """
    return _measured(privacy.pseudonymize(docs, privacy.session_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents are repeated, cut or left out so that sources meet their weights.

    A null source counts as one. Null texts and those without words add nothing to a mix and go.
    """
    return _measured(mixing.repeat_documents(mixing.mix_sources(docs, turn_weight(), share=1.5, max_epochs=2.0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of 4,096-token sequences, with their token ids.

    Every row is packed, repeated ones as often as they occur; a null text is only an end of text.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("identifiers", hide_identifiers),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        at = work_dir(spark, "pipeline")
        stage(spark, docs, source_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
