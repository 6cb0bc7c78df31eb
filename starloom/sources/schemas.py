"""Explicit schemas of the raw inputs.

Reading with a fixed schema skips the inference pass over the files and
keeps a quoted number or a field in the wrong case from silently turning
into NULL under a guessed type.
"""

from pyspark.sql import types as T

# One JSON object per song record file.
SONG_RECORD = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# One JSON line per app event. userId stays text: it is "" when logged out.
# Song records as a bulk load stages them.
STAGED_SONG = T.StructType([T.StructField(f.name, T.DecimalType(18, 0) if f.name == "duration" else f.dataType) for f in SONG_RECORD])

LOG_EVENT = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# The typed staging table of app events: whole numbers only, userId as a number.
_STAGED_TYPES = {"length": T.DecimalType(18, 0), "registration": T.DecimalType(18, 0), "userId": T.IntegerType()}
STAGED_EVENT = T.StructType([T.StructField(f.name, _STAGED_TYPES.get(f.name, f.dataType)) for f in LOG_EVENT])

# The per-day event CSV export: seventeen text fields in this order.
EVENT_CSV_FIELDS = [
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userId",
]
EVENT_CSV = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_CSV_FIELDS])

# Arrival records as landed in Parquet (the April 2016 extract).
ARRIVAL_RECORD = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("entdepu", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("insnum", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)

# City demographics, read from a ';' CSV with every field as text.
DEMOGRAPHICS_FIELDS = [
    "city",
    "state",
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
    "state_code",
    "race",
    "count",
]
DEMOGRAPHICS = T.StructType([T.StructField(n, T.StringType()) for n in DEMOGRAPHICS_FIELDS])

# The header names of the published demographics CSV, in file order.
DEMOGRAPHICS_CSV_HEADER = [
    "City",
    "State",
    "Median Age",
    "Male Population",
    "Female Population",
    "Total Population",
    "Number of Veterans",
    "Foreign-born",
    "Average Household Size",
    "State Code",
    "Race",
    "Count",
]

# The code-label file, one row per line.
LABEL_LINE = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)


def with_source_file(schema: T.StructType) -> T.StructType:
    """The schema plus the ``source_file`` lineage column the loaders keep."""
    return T.StructType(list(schema.fields) + [T.StructField("source_file", T.StringType())])
