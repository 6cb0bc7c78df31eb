"""Each operator over the landed tables, as a function of (spark, source_dir)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    addresses,
    credentials,
    language,
    mixing,
    neighbours,
    packing,
    privacy,
    quality,
    ranking,
    repeats,
    scoring,
    simhash,
)
from starloom.llm.addresses import Rule


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of 4,096-token sequences, each piece with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by the checksum of their id, for testing a fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, by profiles of the documents that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    profiles = language.language_profiles(docs.where(~held_out()))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


#: Weights of the sources in turn, by code point.
SOURCE_WEIGHTS = (5, 2, 1)


def turn_weight() -> Column:
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("position") % len(SOURCE_WEIGHTS) + 1)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mix of 1.5 times all documents' words, no source more than twice."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, turn_weight(), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, radius=4)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = quality.judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where secrets stand in every document, and how many of them look live.

    The checksum covers the assignments, access keys and hexadecimal strings.
    """
    found = credentials.scan_secrets(_table(spark, source_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", keep)).cast("long")

    return found.select(
        "doc_id",
        number(lambda s: s["kind"] == "assign").alias("n_assign"),
        number(lambda s: s["kind"] == "access").alias("n_access"),
        number(lambda s: s["kind"] == "hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
    )


def private_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal identifiers replaced by pseudonyms, under the session's key."""
    return privacy.pseudonymize(_table(spark, source_dir, "documents"), privacy.session_key(spark))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well a network trained on all documents predicts each of them."""
    return scoring.score_documents(_table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a checksum of the rest."""
    cut = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


#: Parts of the web that are always or never taken.
PAGE_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def address_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by vocabulary."""
    return addresses.judge_addresses(_table(spark, source_dir, "pages"), PAGE_RULES)


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see what of it the corpus holds."""
    return ranking.rank_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), k=20)
