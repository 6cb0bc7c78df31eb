"""How long arriving travellers stay, and how many are in the country.

Both reports take one record per traveller and aggregate it partially on the
map side, so a port or day with very many travellers isn't gathered anywhere.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import parse_compact_datetime, sas_date, stay_duration
from starloom.operators.dedup import first_by_key
from starloom.plans.travel import DIM_AIRLINE_SQL, dim_airline

# The columns that decide which of a traveller's records counts, in order.
VISIT_ORDER = ["depdate", "fltno", "arrdate", "i94port"]
STAY_ORDER = ["depdate", "fltno", "arrdate", "visatype", "i94port", "i94addr", "i94cit", "i94res", "biryear", "gender"]
OVERSTAY_ORDER = ["depdate", "dtaddto", "visatype", "i94res"]

#: Factors a stay may depend on, and the columns that hold them.
FACTORS = {
    "visa_type": "visatype",
    "city_code": "i94port",
    "state_code": "i94addr",
    "arrival_date": "arrdate",
    "country_of_birth": "i94cit",
    "country_of_residence": "i94res",
    "year_of_birth": "biryear",
    "gender": "gender",
    "airline_brand": "airline_brand",
}


def one_per_traveller(arrivals: DataFrame, order: list[str]) -> DataFrame:
    records = arrivals.where(F.col("cicid").isNotNull()).select("cicid", *order)
    return first_by_key(records, ["cicid"], [F.col(c).asc_nulls_last() for c in order])


def visitors_present_by_port(arrivals: DataFrame) -> DataFrame:
    """Per port of entry and day with an arrival or departure: travellers
    arriving, departing, and present at the end of that day.

    Departures count for the port of arrival. Records that end before they
    begin are left out; travellers without a departure date stay present.
    """
    visits = one_per_traveller(arrivals, VISIT_ORDER).where("arrdate is not null and (depdate is null or depdate >= arrdate)")
    moves = visits.select(
        F.col("i94port").alias("city_code"),
        F.inline(
            F.array(
                F.struct(sas_date("arrdate").cast("date").alias("day"), F.lit(1).alias("in"), F.lit(0).alias("out")),
                F.struct(sas_date("depdate").cast("date").alias("day"), F.lit(0).alias("in"), F.lit(1).alias("out")),
            )
        ),
    )
    days = moves.where("day is not null").groupBy("city_code", "day").agg(
        F.sum("in").alias("arrivals"), F.sum("out").alias("departures")
    )
    so_far = Window.partitionBy("city_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("present", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def stays_by_factor(arrivals: DataFrame) -> DataFrame:
    """Travellers and mean stay per factor and value, with the squared
    distances of their stays from that mean added up (``within``)."""
    travellers = one_per_traveller(arrivals, STAY_ORDER).withColumn("stay", stay_duration("depdate", "arrdate"))
    airlines = dim_airline(arrivals).withColumnRenamed("flight_number", "fltno")
    known = travellers.where("stay is not null").join(airlines, "fltno", "left")
    values = [F.struct(F.lit(f).alias("factor"), F.col(c).cast("string").alias("value")) for f, c in FACTORS.items()]
    return known.select("stay", F.inline(F.array(*values))).groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.avg("stay").alias("mean_stay"),
        (F.var_pop("stay") * F.count(F.lit(1))).alias("within"),
    )


def stay_factor_report(groups: DataFrame) -> DataFrame:
    """How much of the variation in stays each factor of ``stays_by_factor`` explains.

    explained_share is the variation between groups over all variation;
    f_ratio also weighs it by the number of groups and is near 1 for a factor
    without effect. Both are NULL where a divisor is 0.
    """
    overall = groups.groupBy("factor").agg(
        (F.sum(F.col("travellers") * F.col("mean_stay")) / F.sum("travellers")).alias("_mean")
    )
    distance = F.col("mean_stay") - F.col("_mean")
    sums = groups.join(overall, "factor").groupBy("factor").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("travellers").alias("_n"),
        F.sum(F.col("travellers") * distance * distance).alias("_between"),
        F.sum("within").alias("_within"),
    )
    between = F.try_divide("_between", F.col("groups") - 1)
    within = F.try_divide("_within", F.col("_n") - F.col("groups"))
    return sums.select(
        "factor",
        "groups",
        F.try_divide(F.col("_between"), F.col("_between") + F.col("_within")).alias("explained_share"),
        F.try_divide(between, within).alias("f_ratio"),
    )


def overstay_report(arrivals: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Travellers by visa type and country of residence who left after their permitted stay or haven't left.

    The stay ends on dtaddto (MMddyyyy); other text, such as ``D/S``, sets no
    end. not_left counts those without a departure whose stay ended before
    ``as_of``, by default the latest departure of all records.
    """

    def number(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c)).alias(c)  # NaN is no value

    records = arrivals.select(number("cicid"), number("depdate"), "dtaddto", "visatype", number("i94res"))
    if as_of is None:
        as_of = records.agg(F.max(sas_date("depdate")).cast("date")).first()[0]
    ends = F.when(F.col("dtaddto").rlike(r"^\d{8}$"), parse_compact_datetime("dtaddto", "MMddyyyy").cast("date"))
    travellers = one_per_traveller(records, OVERSTAY_ORDER).select(
        F.col("visatype").alias("visa_type"), F.col("i94res").alias("country_of_residence"),
        sas_date("depdate").cast("date").alias("left"), ends.alias("end"),
    )
    late = F.col("left") > F.col("end")
    return travellers.groupBy("visa_type", "country_of_residence").agg(
        F.count(F.lit(1)).alias("travellers"),
        F.count("end").alias("limited"),
        F.count_if(late).alias("left_late"),
        F.coalesce(F.sum(F.when(late, F.datediff("left", "end"))), F.lit(0)).cast("bigint").alias("days_late"),
        F.count_if(F.col("left").isNull() & (F.col("end") < F.lit(as_of))).alias("not_left"),
    )


# Reference SQL (DuckDB dialect).


def _kept_sql(order: list[str]) -> str:
    by = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return f"SELECT * FROM arrival_records WHERE cicid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY {by}) = 1"


VISITORS_PRESENT_BY_PORT_SQL = f"""
WITH v AS (SELECT * FROM ({_kept_sql(VISIT_ORDER)}) WHERE depdate IS NULL OR depdate >= arrdate), m AS (
  SELECT i94port AS city_code, DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS day, 1 AS a, 0 AS d FROM v
  UNION ALL
  SELECT i94port, DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER), 0, 1 FROM v WHERE depdate IS NOT NULL
), s AS (
  SELECT city_code, day, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures FROM m GROUP BY ALL
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY city_code ORDER BY day) AS BIGINT) AS present FROM s
"""

STAY_FACTOR_REPORT_SQL = f"""
WITH t AS (
  SELECT k.*, k.depdate - k.arrdate AS stay, a.airline_brand
  FROM ({_kept_sql(STAY_ORDER)}) k LEFT JOIN ({DIM_AIRLINE_SQL}) a ON k.fltno = a.flight_number
  WHERE k.depdate - k.arrdate IS NOT NULL
), f AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS factor, CAST({c} AS VARCHAR) AS value, stay FROM t" for f, c in FACTORS.items())}
), g AS (
  SELECT *, avg(stay) OVER (PARTITION BY factor, value) AS of_group, avg(stay) OVER (PARTITION BY factor) AS of_all FROM f
), s AS (
  SELECT factor, count(DISTINCT coalesce('=' || value, '')) AS groups, count(*) AS n,
         sum((of_group - of_all) ** 2) AS b, sum((stay - of_all) ** 2) AS t
  FROM g GROUP BY factor
)
SELECT factor, groups, b / nullif(t, 0) AS explained_share,
       (b / nullif(groups - 1, 0)) / nullif((t - b) / nullif(n - groups, 0), 0) AS f_ratio
FROM s
"""

_DAY_SQL = "DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER)"
OVERSTAY_REPORT_SQL = f"""
WITH t AS (
  SELECT visatype AS visa_type, i94res AS country_of_residence, {_DAY_SQL} AS gone,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS ends
  FROM ({_kept_sql(OVERSTAY_ORDER)})
)
SELECT visa_type, country_of_residence, count(*) AS travellers, count(ends) AS limited, count(*) FILTER (WHERE gone > ends) AS left_late,
       CAST(coalesce(sum(gone - ends) FILTER (WHERE gone > ends), 0) AS BIGINT) AS days_late,
       count(*) FILTER (WHERE gone IS NULL AND ends < (SELECT max({_DAY_SQL}) FROM arrival_records)) AS not_left
FROM t GROUP BY ALL
"""
