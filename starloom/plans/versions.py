"""Dimensions that keep every version of a row with the days on which it was valid."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import sas_date, stay_duration
from starloom.operators import loads
from starloom.plans.stays import VISIT_ORDER, one_per_traveller


def add_versions(stored: DataFrame | None, delivery: DataFrame, key: Sequence[str], valid_from: datetime.date) -> DataFrame:
    """All versions after a ``delivery`` whose rows are valid from a day on.

    A row that equals the version valid on that day adds none, so loading a
    delivery again changes nothing; keys that aren't delivered keep theirs.
    """
    dated = delivery.withColumn("valid_from", F.lit(valid_from))
    if stored is None:
        return dated
    values = F.struct(*[c for c in delivery.columns if c not in key])
    known = stored.where(F.col("valid_from") <= F.lit(valid_from)).groupBy(*key).agg(F.max_by(values, "valid_from").alias("_known"))
    changed = dated.join(known, list(key), "left").where(~values.eqNullSafe(F.col("_known"))).select(*dated.columns)
    corrected = changed.select(*key, "valid_from")
    return stored.join(corrected, [*key, "valid_from"], "left_anti").select(*dated.columns).unionByName(changed)


def load_versions(base: str, delivery: DataFrame, key: Sequence[str], valid_from: datetime.date) -> DataFrame:
    """Add a ``delivery`` to the versions stored under ``base`` and return all of them.

    They are published as a whole: a run that stops leaves the last complete state.
    """
    spark = delivery.sparkSession
    schema = delivery.withColumn("valid_from", F.lit(valid_from)).schema
    loads.publish_version(add_versions(loads.read_current(spark, base, schema), delivery, key, valid_from), base)
    return loads.read_current(spark, base, schema)


def visits_by_city_version(cities: DataFrame, arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Each version of a city with the arrivals on its days: visits and total_stay_days.

    Arrivals are added up by city and day first, so what is matched with the
    versions' periods doesn't grow with the number of travellers.
    """
    visits = one_per_traveller(arrivals, VISIT_ORDER).join(F.broadcast(labels), F.col("i94port") == F.col("city_code"))
    days = visits.groupBy("city_name", sas_date("arrdate").cast("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_visits"), F.sum(stay_duration("depdate", "arrdate")).alias("_stay")
    )
    next_ = F.lead("valid_from").over(Window.partitionBy("city_name").orderBy("valid_from"))
    versions = cities.select("city_name", "valid_from", next_.alias("valid_to"), "total_population").alias("v")
    during = (
        (F.col("v.city_name") == F.col("d.city_name"))
        & (F.col("_day") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    )
    return versions.join(days.alias("d"), during, "left").groupBy("v.city_name", "valid_from", "valid_to", "total_population").agg(
        F.coalesce(F.sum("_visits"), F.lit(0)).alias("visits"), F.sum("_stay").alias("total_stay_days")
    )
