"""Travel-star job: arrival records, label file and demographics to six tables."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import sinks
from starloom.operators import loads, quality
from starloom.operators.loads import read_if_stored
from starloom.operators.relational import UnknownCodes
from starloom.plans import stays, travel
from starloom.session import ensure_utc
from starloom.sources import read_arrivals, read_demographics, read_label_lines
from starloom.sources.schemas import ARRIVAL_RECORD

TRAVEL_TABLES = ["fact_immigration", "dim_visa", "dim_arrival_date", "dim_airline", "dim_location", "dim_personal"]
PARTITIONING = {"fact_immigration": ["city_code"]}


def travel_star_job(
    spark: SparkSession,
    arrivals_path: str,
    labels_path: str,
    demographics_path: str,
    out: str,
    label_fmt: str = "text",
    demographics_fmt: str = "csv",
) -> DataFrame:
    """Build the six travel tables, write them as Parquet under ``out`` (the fact
    partitioned by city_code), then check each written table's key and fail
    at the first failed check. Returns (table_name, row_count)."""
    ensure_utc(spark)
    tables = travel.build_travel_star(
        read_arrivals(spark, arrivals_path),
        read_label_lines(spark, labels_path, label_fmt),
        read_demographics(spark, demographics_path, demographics_fmt),
        f"{out}/kept_arrivals",
    )
    written = {}
    counts = []
    for name in TRAVEL_TABLES:
        path = f"{out}/{name}"
        if name in PARTITIONING:
            n = sinks.write_counted(tables[name], lambda d, p=path, by=PARTITIONING[name]: sinks.parquet_partitioned(d, p, by))
        else:
            n = sinks.write_counted(tables[name], lambda d, p=path: sinks.parquet_overwrite(d, p))
        counts.append((name, n))
        # Read back with the built schema so partition values keep their text.
        written[name] = spark.read.schema(tables[name].schema).parquet(path).select(*tables[name].columns)
    quality.enforce(travel.travel_key_checks(written))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def strict_arrivals_load(
    arrivals: DataFrame, label_lines: DataFrame, fact_path: str, unknown_path: str, raise_error: bool = False
) -> DataFrame:
    """Replace the arrivals fact at ``fact_path`` if the label file knows every port code.

    Otherwise the stored fact stays, and each unknown code is returned with
    its number of records (or raised as ``UnknownCodes``). Codes are compared
    exactly, on all records. The codes found are stored at ``unknown_path``.
    """
    labels = travel.port_city_labels(label_lines)
    codes = arrivals.groupBy(F.col("i94port").alias("city_code")).agg(F.count(F.lit(1)).alias("records"))
    codes.join(labels, "city_code", "left_anti").write.mode("overwrite").parquet(unknown_path)
    unknown = arrivals.sparkSession.read.parquet(unknown_path)
    examples = [r["city_code"] for r in unknown.orderBy(F.desc("records"), "city_code").limit(20).collect()]
    if examples and raise_error:
        raise UnknownCodes(f"{unknown.count()} port codes without a label, most frequent first: {examples}")
    if not examples:
        sinks.parquet_partitioned(travel.fact_immigration(arrivals, labels), fact_path, PARTITIONING["fact_immigration"])
    return unknown


def stay_factor_job(arrivals: DataFrame, groups_path: str) -> DataFrame:
    """Store travellers and mean stay per factor and value, then report on the factors."""
    stays.stays_by_factor(arrivals).write.mode("overwrite").parquet(groups_path)
    return stays.stay_factor_report(arrivals.sparkSession.read.parquet(groups_path))


# Reference SQL (DuckDB dialect).

STRICT_ARRIVALS_LOAD_SQL = f"""
SELECT i94port AS city_code, count(*) AS records FROM arrival_records a
WHERE NOT EXISTS (SELECT 1 FROM ({travel.PORT_CITY_LABELS_SQL}) l WHERE l.city_code = a.i94port) GROUP BY i94port
"""

# Counts that the travel-star job reports.

TRAVEL_STAR_JOB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [
        ("fact_immigration", travel.FACT_IMMIGRATION_SQL),
        ("dim_visa", travel.DIM_VISA_SQL),
        ("dim_arrival_date", travel.DIM_ARRIVAL_DATE_SQL),
        ("dim_airline", travel.DIM_AIRLINE_SQL),
        ("dim_location", travel.DIM_LOCATION_SQL),
        ("dim_personal", travel.DIM_PERSONAL_SQL),
    ]
)


def stored_arrivals(spark: SparkSession, path: str) -> DataFrame | None:
    """The records that ``update_arrivals`` keeps under ``path``, one per traveller, or None."""
    stored = read_if_stored(spark, path, travel.kept_arrivals(spark.createDataFrame([], ARRIVAL_RECORD)).schema)
    return None if stored is None else stored.where("cicid is not null").drop("city_code")


def other_travellers(stored: DataFrame, merged: DataFrame, ports: DataFrame) -> DataFrame:
    """The ``stored`` records at one of ``ports`` (column _port) whose travellers ``merged`` doesn't hold.

    The ports are no more than the table has folders, so they are broadcast:
    a shuffle by port would send all records of a busy one to the same task.
    """
    others = stored.join(merged, "cicid", "left_anti")
    return others.join(F.broadcast(ports), F.coalesce("i94port", F.lit("")) == F.col("_port"), "left_semi")


def update_arrivals(delivery: DataFrame, path: str, work: str) -> None:
    """Merge a ``delivery`` of arrival records into those stored under ``path``, in folders by city_code.

    Of each traveller the record stays that the arrivals fact prefers, among
    all delivered so far; so a delivery can be merged again, or after a stop.
    Only the folders of ports that delivered travellers have, or had, are
    written again, from a copy completed under ``work``.
    """
    spark = delivery.sparkSession
    stored = stored_arrivals(spark, path)
    rows = travel.kept_arrivals(delivery)
    port = F.coalesce("i94port", F.lit(""))  # an empty port and none share a folder
    if stored is not None:
        merged = travel.kept_arrivals(stored.join(rows.select("cicid"), "cicid", "left_semi").unionByName(rows))
        merged.write.parquet(f"{work}/merged")
        merged = spark.read.schema(merged.schema).parquet(f"{work}/merged")
        had = stored.join(merged, "cicid", "left_semi").select(port.alias("_port"))
        ports = had.union(merged.select(port)).distinct()
        ports.write.parquet(f"{work}/ports")
        ports = spark.read.schema(ports.schema).parquet(f"{work}/ports")
        rows = other_travellers(stored, merged, ports).unionByName(merged)
    rows.write.parquet(f"{work}/folders")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/folders")
    if stored is not None:
        # A port whose last traveller moved away keeps a row without one, which replaces its old rows.
        held = rows.select(port.alias("_held")).distinct()
        left = ports.join(held, F.col("_port") == F.col("_held"), "left_anti")
        rows = rows.unionByName(left.select(F.col("_port").alias("i94port")), allowMissingColumns=True)
    loads.period_refresh(rows.withColumn("city_code", F.col("i94port")), path, ["city_code"])


def arrivals_monthly_update(
    deliveries: Sequence[tuple[datetime.date, DataFrame]], labels: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Merge monthly ``deliveries`` in order; returns a report per month, and the arrivals fact.

    The report has delivered rows, departures_added (travellers whose
    departure became known), open_stays (still without one) and travellers.
    """
    report, left = [], 0
    for month, delivery in deliveries:
        spark = delivery.sparkSession
        update_arrivals(delivery, f"{out}/arrivals", f"{out}/work/{month}")
        travellers, departed = stored_arrivals(spark, f"{out}/arrivals").agg(F.count("cicid"), F.count("depdate")).first()
        report.append((month, delivery.count(), departed - left, travellers - departed, travellers))
        left = departed
    schema = "month date, delivered bigint, departures_added bigint, open_stays bigint, travellers bigint"
    return spark.createDataFrame(report, schema), travel.fact_of(stored_arrivals(spark, f"{out}/arrivals"), labels)
