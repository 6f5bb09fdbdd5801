"""Column names, types and column sets of the airline on-time feed.

The feed's header names are kept as delivered (upper case). Every column is
nullable; the reader never infers types, it applies these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The flight columns of a delivery file, in file order (the file header lists
# exactly these, then an unnamed empty last field).
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("YEAR", T.IntegerType()),
    ("MONTH", T.IntegerType()),
    ("DAY_OF_MONTH", T.IntegerType()),
    ("DAY_OF_WEEK", T.IntegerType()),
    ("FL_DATE", T.DateType()),
    ("UNIQUE_CARRIER", T.StringType()),
    ("FL_NUM", T.IntegerType()),
    ("ORIGIN_AIRPORT_ID", T.IntegerType()),
    ("ORIGIN_CITY_MARKET_ID", T.IntegerType()),
    ("ORIGIN_CITY_NAME", T.StringType()),
    ("DEST_AIRPORT_ID", T.IntegerType()),
    ("DEST_CITY_NAME", T.StringType()),
    ("CRS_DEP_TIME", T.IntegerType()),
    ("DEP_DELAY", T.DoubleType()),
    ("DEP_DEL15", T.DoubleType()),
    ("DEP_DELAY_GROUP", T.IntegerType()),
    ("CRS_ARR_TIME", T.IntegerType()),
    ("ARR_TIME", T.IntegerType()),
    ("ARR_DELAY", T.DoubleType()),
    ("ARR_DELAY_GROUP", T.IntegerType()),
    ("DISTANCE", T.DoubleType()),
    ("CARRIER_DELAY", T.DoubleType()),
    ("WEATHER_DELAY", T.DoubleType()),
    ("NAS_DELAY", T.DoubleType()),
    ("SECURITY_DELAY", T.DoubleType()),
    ("LATE_AIRCRAFT_DELAY", T.DoubleType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# The stored flight table: the feed columns plus the delivery time.
FLIGHT_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("LOADED_AT", T.TimestampType(), True)])
FLIGHT_COLUMNS = FLIGHT_SCHEMA.fieldNames()

# Corrections: id, change type ('U' upsert, 'D' delete), time, then the feed columns.
REVISION_SCHEMA = T.StructType(
    [
        T.StructField("REVISION_ID", T.LongType(), True),
        T.StructField("CHANGE_TYPE", T.StringType(), True),
        T.StructField("REVISED_AT", T.TimestampType(), True),
    ]
    + FEED_SCHEMA.fields
)

# Published schedule of future flights (no outcome columns).
_SCHEDULE_FEED = [
    "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE", "UNIQUE_CARRIER", "FL_NUM",
    "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN_CITY_NAME", "DEST_AIRPORT_ID",
    "DEST_CITY_NAME", "CRS_DEP_TIME", "CRS_ARR_TIME", "DISTANCE",
]
SCHEDULE_SCHEMA = T.StructType(
    [T.StructField("SCHEDULE_ID", T.LongType(), True)]
    + [FEED_SCHEMA[c] for c in _SCHEDULE_FEED]
    + [T.StructField("PUBLISHED_AT", T.TimestampType(), True)]
)

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("AIRPORT_ID", T.IntegerType(), True),
        T.StructField("AIRPORT_CODE", T.StringType(), True),
        T.StructField("CITY_MARKET_ID", T.IntegerType(), True),
        T.StructField("CITY_NAME", T.StringType(), True),
        T.StructField("STATE_CODE", T.StringType(), True),
        T.StructField("LATITUDE", T.DoubleType(), True),
        T.StructField("LONGITUDE", T.DoubleType(), True),
    ]
)

# Corrected departure delays that carriers send on their own, often before the flight is delivered.
EARLY_CORRECTION_SCHEMA = T.StructType(
    [T.StructField("CORRECTION_ID", T.LongType(), True), T.StructField("SENT_AT", T.TimestampType(), True)]
    + [FEED_SCHEMA[c] for c in ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID", "DEP_DELAY"]]
)

# Raw delivery files as lines.
FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType(), True),
        T.StructField("LINE_NO", T.IntegerType(), True),
        T.StructField("LINE", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "flight_records": FLIGHT_SCHEMA,
    "flight_revisions": REVISION_SCHEMA,
    "scheduled_flights": SCHEDULE_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "flight_files": FILE_LINE_SCHEMA,
    "early_corrections": EARLY_CORRECTION_SCHEMA,
}

# A flight is identified by these four columns.
FLIGHT_KEY = ["FL_DATE", "UNIQUE_CARRIER", "FL_NUM", "ORIGIN_AIRPORT_ID"]

# Delay causes: output name and source column, in report order.
CAUSES = [
    ("weather", "WEATHER_DELAY"),
    ("nas", "NAS_DELAY"),
    ("security", "SECURITY_DELAY"),
    ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
    ("carrier", "CARRIER_DELAY"),
]

# Columns a modelling row must have filled (no NULL, no NaN), per feature preset.
MODEL_COLUMNS_TREE = [
    "DEP_DEL15", "DEP_DELAY", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "UNIQUE_CARRIER",
    "ORIGIN_AIRPORT_ID", "ORIGIN_CITY_MARKET_ID", "ORIGIN_CITY_NAME", "DEST_AIRPORT_ID",
    "DEST_CITY_NAME", "CRS_DEP_TIME", "CRS_ARR_TIME",
]
MODEL_COLUMNS = {
    "tree": MODEL_COLUMNS_TREE,
    "linear": MODEL_COLUMNS_TREE + ["YEAR", "DISTANCE"],
    "wide": MODEL_COLUMNS_TREE + ["YEAR", "DISTANCE"],
}

LABEL = "DEP_DEL15"
