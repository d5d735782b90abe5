"""Explicit schemas for every table the engine reads or produces.

Nothing is inferred: each reader passes one of these to ``spark.read.schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per delivered version of a catalog event.
CATALOG_EVENTS = _struct(
    ("event_id", S), ("datetime", NTZ), ("location", S), ("latitude", D), ("longitude", D),
    ("depth", D), ("magnitude", D), ("significance", L), ("alert", S), ("url", S),
    ("eventtype", S), ("net", S), ("magtype", S), ("status", S), ("updated", NTZ),
)

# Country bounding boxes, south-west and north-east corners in degrees.
COUNTRY_BOXES = _struct(("country", S), ("sw_lat", D), ("sw_lon", D), ("ne_lat", D), ("ne_lon", D))

# Landed raw-zone rows, every value still text as written in the CSV files.
LANDED_EVENTS = _struct(
    ("object_key", S), ("_c0", S), ("event_id", S), ("datetime", S), ("location", S),
    ("latitude", S), ("longitude", S), ("depth", S), ("magnitude", S), ("significance", S),
    ("alert", S), ("country", S), ("date", S), ("timestamp", S), ("level", S),
)

# Raw catalog search responses, one row per request.
CATALOG_RESPONSES = _struct(
    ("request_id", L), ("country", S), ("starttime", NTZ), ("endtime", NTZ),
    ("minmagnitude", D), ("maxmagnitude", D), ("requested_at", NTZ),
    ("http_status", T.IntegerType()), ("body", S),
)

# Executions of the monthly load.
INGEST_RUNS = _struct(
    ("run_id", L), ("execution_date", NTZ), ("mag_start", D), ("mag_end", D), ("triggered_by", S),
)

TABLES: dict[str, T.StructType] = {
    "catalog_events": CATALOG_EVENTS,
    "country_boxes": COUNTRY_BOXES,
    "landed_events": LANDED_EVENTS,
    "catalog_responses": CATALOG_RESPONSES,
    "ingest_runs": INGEST_RUNS,
}

# The cleaned, country-tagged batch (13 columns).
CLEAN_COLUMNS = [
    "event_id", "datetime", "location", "latitude", "longitude", "depth", "magnitude",
    "significance", "alert", "country", "date", "timestamp", "level",
]
CLEAN = _struct(
    ("event_id", S), ("datetime", NTZ), ("location", S), ("latitude", D), ("longitude", D),
    ("depth", D), ("magnitude", D), ("significance", L), ("alert", S), ("country", S),
    ("date", T.DateType()), ("timestamp", S), ("level", S),
)

# The detail table: the clean columns plus year and month texts.
DETAIL_COLUMNS = CLEAN_COLUMNS + ["year", "month"]
DETAIL = T.StructType(CLEAN.fields + [T.StructField("year", S, True), T.StructField("month", S, True)])

CATALOG_COLUMNS = [f.name for f in CATALOG_EVENTS.fields]
LANDED_COLUMNS = [f.name for f in LANDED_EVENTS.fields]
