"""Explicit schemas of the raw inputs and a typed reader for them.

Reading with a declared schema (instead of inference) keeps types stable
across deliveries, avoids an extra scan, and lets the Parquet reader prune
columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martkit.session import table_path


# Activity log: one row per JSON line of the app's daily event files.
ACTIVITY_LOG = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("log_file", T.StringType()),
    ]
)

# Song catalog: one row per JSON song record, with the file it came from.
SONG_CATALOG = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("num_songs", T.LongType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Daily event CSV exports: every field is text, plus file name and line number.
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
EVENT_CSV_ROWS = T.StructType(
    [T.StructField(c, T.StringType()) for c in EVENT_CSV_FIELDS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

# Arrival records as decoded from the register's files: numbers arrive as doubles.
ARRIVAL_DOUBLE_FIELDS = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "arrdate",
    "i94mode",
    "depdate",
    "i94bir",
    "i94visa",
    "count",
    "biryear",
    "admnum",
]
ARRIVAL_FIELD_ORDER = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "i94port",
    "arrdate",
    "i94mode",
    "i94addr",
    "depdate",
    "i94bir",
    "i94visa",
    "count",
    "dtadfile",
    "visapost",
    "occup",
    "entdepa",
    "entdepd",
    "entdepu",
    "matflag",
    "biryear",
    "dtaddto",
    "gender",
    "insnum",
    "airline",
    "admnum",
    "fltno",
    "visatype",
]
ARRIVALS = T.StructType(
    [
        T.StructField(
            c, T.DoubleType() if c in ARRIVAL_DOUBLE_FIELDS else T.StringType()
        )
        for c in ARRIVAL_FIELD_ORDER
    ]
)

# City demographics: one row per city, state and race group.
CITY_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("race_count", T.IntegerType()),
    ]
)

# Code lists of the arrivals register, as (list, code, label).
CODE_LABELS = T.StructType(
    [
        T.StructField("code_list", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "activity_log": ACTIVITY_LOG,
    "song_catalog": SONG_CATALOG,
    "event_csv_rows": EVENT_CSV_ROWS,
    "arrivals": ARRIVALS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "code_labels": CODE_LABELS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as Parquet under ``base_dir``.

    Known tables are read with their declared schema, so a column that is
    missing or typed differently fails fast instead of silently turning null.
    """
    table = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return table
    declared = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    missing = [f.name for f in declared.fields if f.name not in table.columns]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(declared).parquet(table_path(base_dir, name))
