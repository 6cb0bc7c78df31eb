"""Find secrets in texts and tell live-looking ones from copied examples.

Patterns find where secrets may stand. What they can't tell is whether a
string is a credential or an example that everybody pastes; how many
repositories and owners share it can. Candidates are therefore counted over
the whole corpus by a hash of their value: one that many owners hold in many
repositories is an example, all others look live. A leaked credential that was
copied once or twice is still one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that are issued as credentials, and long mixed strings that may be.
ISSUED = re.compile(
    r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
    r"|sk_live_[A-Za-z0-9]{20,}|eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]*)"
)
MIXED = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{24,}+")
#: The kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "issued", "mixed")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")


def _is_mixed(value: str) -> bool:
    """Upper case, lower case and digits, and few repeated characters."""
    kinds = re.search("[A-Z]", value) and re.search("[a-z]", value) and re.search("[0-9]", value)
    return bool(kinds) and len(set(value)) >= 12


def _apart(spans: list[tuple[str, int, int, str]], known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Those of ``spans``, which are in order, that overlap none of ``known``; both are gone through once."""
    others, kept, reach = sorted((s, e) for _, s, e, _ in known), [], 0
    at = 0
    for span in spans:
        while at < len(others) and others[at][0] < span[2]:
            reach = max(reach, others[at][1])
            at += 1
        if reach <= span[1]:
            kept.append(span)
    return kept


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) by start, then kind; positions count code points."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYWORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    found += _apart([("issued", *m.span(), m[0]) for m in ISSUED.finditer(text)], found)
    found += _apart([("mixed", *m.span(), m[0]) for m in MIXED.finditer(text) if _is_mixed(m[0])], found)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(
    docs: DataFrame, repository: Column | None = None, owner: Column | None = None, max_owners: int = 3, max_repositories: int = 9
) -> DataFrame:
    """doc_id and spans of every document.

    ``spans`` is an array of (kind, start, end, owners, repositories, live) by
    start, then kind. ``owners`` and ``repositories`` count who holds the same
    value anywhere in ``docs``; ``live`` tells values of at most
    ``max_owners`` owners or ``max_repositories`` repositories. Strings of kind "mixed" are only suspicious if
    live, so the others of that kind are left out. ``repository`` and
    ``owner`` default to doc_id and source.

    Null texts have no spans; a null owner or repository counts as one;
    repeated rows each get their spans; an empty table gives no rows.
    """
    spark = docs.sparkSession
    repository = F.col("doc_id") if repository is None else repository
    owner = F.col("source") if owner is None else owner
    span = "struct<kind: string, start: long, end: long, value: string>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            spans = [
                [
                    {"kind": k, "start": s, "end": e, "value": hashlib.sha256(v.encode()).hexdigest()}
                    for k, s, e, v in find_candidates(text.as_py() or "")
                ]
                for text in batch.column(3)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)], ["doc_id", "repository", "owner", "spans"])

    at = work_dir(spark, "secrets")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select(
        "doc_id", F.coalesce(repository.cast("string"), F.lit("")), F.coalesce(owner.cast("string"), F.lit("")), "text"
    ).mapInArrow(scan, f"doc_id {id_type}, repository string, owner string, spans array<{span}>").withColumn(
        "row", F.when(F.size("spans") > 0, F.monotonically_increasing_id())
    ).write.parquet(at)  # fixes the row numbers
    scanned = spark.read.parquet(at)

    each = scanned.where("row is not null").select("row", "doc_id", "repository", "owner", F.explode("spans").alias("s"))
    holders = each.select(F.col("s.value").alias("value"), "owner", "repository").distinct()
    by_owner = holders.groupBy("value", "owner").agg(F.count("*").alias("n"))
    shared = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    live = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("s.kind"))
    known = (
        each.withColumn("value", F.col("s.value")).join(shared, "value")
        .where((F.col("s.kind") != "mixed") | live)
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("s.start", order.alias("order"), "s.kind", "s.end", "owners", "repositories", live.alias("live")))
            ).alias("found")
        )
    )
    spans = F.transform(
        F.coalesce("found", F.array()),
        lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "owners", "repositories", "live"))),
    )
    plain = scanned.where("row is null").select("doc_id", F.lit(None).alias("found"))
    marked = scanned.where("row is not null").select("row", "doc_id").join(known, "row", "left").select("doc_id", "found")
    return marked.unionByName(plain).select("doc_id", spans.alias("spans"))
