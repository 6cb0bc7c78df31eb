"""Travel-arrivals star: an arrivals fact, five dimensions and three top-k reports.

Inputs are the raw arrival records, the code-label text (as numbered lines)
and the city demographics (all text). Each table is keyed; records with a
NULL key are dropped and repeated keys are reduced to one row.

Scale notes:
- the port-label map comes from a fixed line range of the label file (at
  most 659 entries), so it is broadcast to the fact without a shuffle;
- every other join is left to adaptive execution, which broadcasts a side
  only when its measured size is under the threshold;
- the top-k reports aggregate the fact down to one row per join key
  before joining the dimension, so the join moves one row per flight,
  city or day instead of one per arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import sas_date, stay_duration
from starloom.functions.values import text_to_bigint, text_to_double, upper_key
from starloom.operators import quality
from starloom.operators.dedup import first_by_key

# The port list occupies these lines of the code-label file.
PORT_SECTION_FIRST_LINE = 304
PORT_SECTION_LAST_LINE = 962

FACT_KEY_ORDER = ["depdate", "fltno"]
FACT_TIE_BREAK = ["i94cit", "i94res", "i94port", "arrdate", "i94addr", "biryear", "gender", "visatype"]


def port_city_labels(lines: DataFrame) -> DataFrame:
    """Port code to city name, from the port section of the label file.

    On each line of the section the code is the text between the first and
    second single quote and the city is the text between the third and
    fourth, cut before its first comma and not trimmed. Lines with fewer
    than four quotes are skipped; when a code repeats, the last line wins.
    """
    section = lines.where(F.col("line_no").between(PORT_SECTION_FIRST_LINE, PORT_SECTION_LAST_LINE))
    parts = section.select("line_no", F.split(F.col("line"), "'").alias("p")).where(F.size("p") >= 5)
    named = parts.select(
        "line_no",
        F.get(F.col("p"), 1).alias("city_code"),
        F.substring_index(F.get(F.col("p"), 3), ",", 1).alias("city_name"),
    )
    return named.groupBy("city_code").agg(F.max_by("city_name", "line_no").alias("city_name"))


def kept_arrivals(arrivals: DataFrame) -> DataFrame:
    """One record per cicid (NULL cicid dropped): smallest depdate, then
    smallest fltno, NULLs last; the other columns that the fact and
    ``dim_personal`` use break any further tie, so both see the same record
    and only these columns are read."""
    recs = arrivals.where(F.col("cicid").isNotNull()).select("cicid", *FACT_KEY_ORDER, *FACT_TIE_BREAK)
    order = [F.col(c).asc_nulls_last() for c in FACT_KEY_ORDER + FACT_TIE_BREAK]
    return first_by_key(recs, ["cicid"], order)


def fact_immigration(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrivals fact, one row per record id, with the port's city name.

    ``labels`` is ``port_city_labels`` output: bounded by the port section's
    line range, so it is broadcast.
    """
    return fact_of(kept_arrivals(arrivals), labels)


def fact_of(kept: DataFrame, labels: DataFrame) -> DataFrame:
    """The arrivals fact of records that hold one row per traveller."""
    fact = kept.select(
        F.col("cicid").alias("cic_id"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        F.col("arrdate").alias("arrival_date"),
        F.col("fltno").alias("flight_number"),
        F.col("visatype").alias("visa_type"),
        stay_duration("depdate", "arrdate").alias("stay_duration"),
    )
    return fact.join(F.broadcast(labels), "city_code", "left").select(
        "cic_id", "city_code", "state_code", "arrival_date", "flight_number", "visa_type", "stay_duration", "city_name"
    )


def dim_arrival_date(arrivals: DataFrame) -> DataFrame:
    """Each distinct arrival day number with its calendar date and parts."""
    days = arrivals.where(F.col("arrdate").isNotNull()).select(F.col("arrdate").alias("arrival_date")).distinct()
    dt = sas_date("arrival_date")
    return days.select(
        "arrival_date",
        dt.alias("arrival_datetime"),
        F.year(dt).alias("year"),
        F.month(dt).alias("month"),
        F.dayofmonth(dt).alias("day"),
    )


def dim_visa(arrivals: DataFrame) -> DataFrame:
    """One row per visa type (as stored) with one of its purpose codes.

    Records sometimes disagree; the smallest code is kept so reruns agree.
    """
    return (
        arrivals.where(F.col("visatype").isNotNull())
        .groupBy(F.col("visatype").alias("visa_type"))
        .agg(F.min("i94visa").alias("visa_purpose"))
    )


def dim_personal(arrivals: DataFrame) -> DataFrame:
    """Birth country, residence country, birth year and gender per record id,
    from the same record the fact keeps."""
    return _personal_of(kept_arrivals(arrivals))


def _personal_of(kept: DataFrame) -> DataFrame:
    return kept.select(
        F.col("cicid").alias("cic_id"),
        F.col("i94cit").alias("country_of_birth"),
        F.col("i94res").alias("country_of_residence"),
        F.col("biryear").alias("year_of_birth"),
        "gender",
    )


def dim_airline(arrivals: DataFrame) -> DataFrame:
    """One airline brand per flight number (as stored, zeros kept).

    A flight number used by several airlines gets the smallest code as text;
    NULL airlines are ignored.
    """
    return (
        arrivals.where(F.col("fltno").isNotNull())
        .groupBy(F.col("fltno").alias("flight_number"))
        .agg(F.min("airline").alias("airline_brand"))
    )


def dim_location(demographics: DataFrame) -> DataFrame:
    """Typed demographic measures per upper-cased city name.

    A city in several states keeps the rows of the smallest state code; a
    city's race-group rows share the city-level values.
    """
    keyed = demographics.withColumn("city_name", upper_key("city"))
    kept = first_by_key(keyed, ["city_name"], ["state_code", "race", "count"])
    return kept.select(
        "city_name",
        F.col("state").alias("state_name"),
        "state_code",
        text_to_double("median_age").alias("median_age"),
        text_to_bigint("male_population").alias("male_population"),
        text_to_bigint("female_population").alias("female_population"),
        text_to_bigint("total_population").alias("total_population"),
        text_to_bigint("number_of_veterans").alias("number_of_veterans"),
        text_to_bigint("foreign_born").alias("foreign_born"),
        text_to_double("average_household_size").alias("avg_household_size"),
    )


def top_airlines(fact: DataFrame, airlines: DataFrame, k: int = 5) -> DataFrame:
    """The k airline brands carrying the most travellers (joined fact rows)."""
    per_flight = (
        fact.where(F.col("flight_number").isNotNull())
        .groupBy("flight_number")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_brand = per_flight.join(airlines, "flight_number").groupBy("airline_brand").agg(F.sum("_n").alias("people"))
    return per_brand.orderBy(F.desc("people"), F.asc_nulls_last("airline_brand")).limit(k).select(
        "airline_brand", F.col("people").cast("bigint").alias("people")
    )


def _stay_by(fact: DataFrame, key: str) -> DataFrame:
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("stay_duration").alias("_stay"), F.count(F.lit(1)).alias("_n"))
    )


def top_cities_by_stay(fact: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """The k demographically known cities with the longest total stay.

    Joins on the exact city name; visit_turn counts all joined rows, those
    with a NULL stay included; total_stay_days skips NULL stays.
    """
    per_city = _stay_by(fact, "city_name").join(locations.select("city_name"), "city_name")
    return per_city.orderBy(F.desc_nulls_last("_stay"), F.asc("city_name")).limit(k).select(
        "city_name", F.col("_stay").alias("total_stay_days"), F.col("_n").alias("visit_turn")
    )


def top_arrival_days(fact: DataFrame, dates: DataFrame, k: int = 3) -> DataFrame:
    """The k days of the month whose arrivals add up to the longest total stay."""
    per_date = _stay_by(fact, "arrival_date").join(dates.select("arrival_date", "day"), "arrival_date")
    per_day = per_date.groupBy("day").agg(F.sum("_stay").alias("total_stay_days"), F.sum("_n").alias("visit_turn"))
    return per_day.orderBy(F.desc_nulls_last("total_stay_days"), F.asc("day")).limit(k).select(
        "day", "total_stay_days", F.col("visit_turn").cast("bigint").alias("visit_turn")
    )


TRAVEL_KEYS = {
    "fact_immigration": ["cic_id"],
    "dim_visa": ["visa_type"],
    "dim_arrival_date": ["arrival_date"],
    "dim_airline": ["flight_number"],
    "dim_location": ["city_name"],
    "dim_personal": ["cic_id"],
}


def build_travel_star(
    arrivals: DataFrame, label_lines: DataFrame, demographics: DataFrame, kept_path: str
) -> dict[str, DataFrame]:
    """The six travel tables, by name.

    The one record kept per arrival is stored under ``kept_path`` first, as
    two of the tables are made from it.
    """
    labels = port_city_labels(label_lines)
    kept_arrivals(arrivals).write.mode("overwrite").parquet(kept_path)
    kept = arrivals.sparkSession.read.parquet(kept_path)
    return {
        "fact_immigration": fact_of(kept, labels),
        "dim_visa": dim_visa(arrivals),
        "dim_arrival_date": dim_arrival_date(arrivals),
        "dim_airline": dim_airline(arrivals),
        "dim_location": dim_location(demographics),
        "dim_personal": _personal_of(kept),
    }


def travel_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-empty, unique-key and non-NULL-key checks on the six tables.

    Returns the report with the gate's ordering columns; ``quality.enforce``
    raises at the first failure.
    """
    return quality.check_suite({name: (tables[name], key) for name, key in TRAVEL_KEYS.items()})


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as
# an independent statement of what the builders return.

PORT_CITY_LABELS_SQL = """
WITH parts AS (
  SELECT line_no, string_split(line, '''') AS p
  FROM port_label_lines WHERE line_no BETWEEN 304 AND 962
), named AS (
  SELECT line_no, p[2] AS city_code, split_part(p[4], ',', 1) AS city_name
  FROM parts WHERE len(p) >= 5
)
SELECT city_code, arg_max(city_name, line_no) AS city_name FROM named GROUP BY city_code
"""

KEPT_ARRIVALS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY depdate ASC NULLS LAST, fltno ASC NULLS LAST,
    i94cit, i94res, i94port, arrdate, i94addr, biryear, gender, visatype) AS _rn
  FROM arrival_records WHERE cicid IS NOT NULL
) WHERE _rn = 1
"""

FACT_IMMIGRATION_SQL = f"""
WITH kept AS ({KEPT_ARRIVALS_SQL}), labels AS ({PORT_CITY_LABELS_SQL})
SELECT k.cicid AS cic_id, k.i94port AS city_code, k.i94addr AS state_code, k.arrdate AS arrival_date,
       k.fltno AS flight_number, k.visatype AS visa_type, k.depdate - k.arrdate AS stay_duration, l.city_name
FROM kept k LEFT JOIN labels l ON k.i94port = l.city_code
"""

DIM_ARRIVAL_DATE_SQL = """
WITH d AS (SELECT DISTINCT arrdate FROM arrival_records WHERE arrdate IS NOT NULL),
t AS (SELECT arrdate, CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS TIMESTAMP) AS ts FROM d)
SELECT arrdate AS arrival_date, ts AS arrival_datetime, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day FROM t
"""

DIM_VISA_SQL = """
SELECT visatype AS visa_type, min(i94visa) AS visa_purpose FROM arrival_records
WHERE visatype IS NOT NULL GROUP BY visatype
"""

DIM_PERSONAL_SQL = f"""
SELECT cicid AS cic_id, i94cit AS country_of_birth, i94res AS country_of_residence,
       biryear AS year_of_birth, gender FROM ({KEPT_ARRIVALS_SQL})
"""

DIM_AIRLINE_SQL = """
SELECT fltno AS flight_number, min(airline) AS airline_brand FROM arrival_records
WHERE fltno IS NOT NULL GROUP BY fltno
"""

DIM_LOCATION_SQL = """
WITH k AS (
  SELECT *, upper(city) AS city_name,
         row_number() OVER (PARTITION BY upper(city) ORDER BY state_code, race, count) AS _rn
  FROM city_demographics
)
SELECT city_name, state AS state_name, state_code,
  TRY_CAST(median_age AS DOUBLE) AS median_age,
  coalesce(TRY_CAST(male_population AS BIGINT), CAST(TRY_CAST(male_population AS DOUBLE) AS BIGINT)) AS male_population,
  coalesce(TRY_CAST(female_population AS BIGINT), CAST(TRY_CAST(female_population AS DOUBLE) AS BIGINT)) AS female_population,
  coalesce(TRY_CAST(total_population AS BIGINT), CAST(TRY_CAST(total_population AS DOUBLE) AS BIGINT)) AS total_population,
  coalesce(TRY_CAST(number_of_veterans AS BIGINT), CAST(TRY_CAST(number_of_veterans AS DOUBLE) AS BIGINT)) AS number_of_veterans,
  coalesce(TRY_CAST(foreign_born AS BIGINT), CAST(TRY_CAST(foreign_born AS DOUBLE) AS BIGINT)) AS foreign_born,
  TRY_CAST(average_household_size AS DOUBLE) AS avg_household_size
FROM k WHERE _rn = 1
"""

TOP_AIRLINES_SQL = f"""
SELECT a.airline_brand, count(*) AS people
FROM ({FACT_IMMIGRATION_SQL}) f JOIN ({DIM_AIRLINE_SQL}) a ON f.flight_number = a.flight_number
GROUP BY a.airline_brand ORDER BY people DESC, a.airline_brand ASC NULLS LAST LIMIT 5
"""

TOP_CITIES_BY_STAY_SQL = f"""
SELECT f.city_name, sum(f.stay_duration) AS total_stay_days, count(*) AS visit_turn
FROM ({FACT_IMMIGRATION_SQL}) f JOIN ({DIM_LOCATION_SQL}) l ON f.city_name = l.city_name
GROUP BY f.city_name ORDER BY total_stay_days DESC NULLS LAST, f.city_name ASC LIMIT 5
"""

TOP_ARRIVAL_DAYS_SQL = f"""
SELECT d.day, sum(f.stay_duration) AS total_stay_days, count(*) AS visit_turn
FROM ({FACT_IMMIGRATION_SQL}) f JOIN ({DIM_ARRIVAL_DATE_SQL}) d ON f.arrival_date = d.arrival_date
GROUP BY d.day ORDER BY total_stay_days DESC NULLS LAST, d.day ASC LIMIT 3
"""


def _key_check_sql(table: str, sql: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.check_name, c.observed, c.passed FROM (
  SELECT count(*) AS n, count(DISTINCT row({key})) AS k, count(*) FILTER (WHERE {key} IS NULL) AS z FROM ({sql})
) s, LATERAL (VALUES ('not_empty', s.n, s.n > 0), ('unique_key', s.n - s.k, s.n = s.k), ('key_not_null', s.z, s.z = 0))
  AS c(check_name, observed, passed)
"""


TRAVEL_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    _key_check_sql(name, sql, key)
    for name, sql, key in [
        ("fact_immigration", FACT_IMMIGRATION_SQL, "cic_id"),
        ("dim_visa", DIM_VISA_SQL, "visa_type"),
        ("dim_arrival_date", DIM_ARRIVAL_DATE_SQL, "arrival_date"),
        ("dim_airline", DIM_AIRLINE_SQL, "flight_number"),
        ("dim_location", DIM_LOCATION_SQL, "city_name"),
        ("dim_personal", DIM_PERSONAL_SQL, "cic_id"),
    ]
)
