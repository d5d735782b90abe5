"""Country bounding boxes: loading, validation and the JSON lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORNER = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
_BOX = T.StructType([T.StructField("sw", _CORNER), T.StructField("ne", _CORNER)])
BOX_FILE_SCHEMA = T.MapType(T.StringType(), _BOX)


def read_box_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON lookup ``{country: {sw: {lat, lon}, ne: {lat, lon}}}`` as box rows."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", BOX_FILE_SCHEMA)).alias("country", "b")).select(
        "country",
        F.col("b.sw.lat").alias("sw_lat"), F.col("b.sw.lon").alias("sw_lon"),
        F.col("b.ne.lat").alias("ne_lat"), F.col("b.ne.lon").alias("ne_lon"),
    )


def crosses_dateline() -> F.Column:
    return F.col("sw_lon") > F.col("ne_lon")


def validate_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes with corners unchanged plus date-line flag, validity and size in degrees."""
    corners = ["sw_lat", "sw_lon", "ne_lat", "ne_lon"]
    non_null = F.lit(True)
    for c in corners:
        non_null = non_null & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    lat_ok = F.col("sw_lat").between(-90, 90) & F.col("ne_lat").between(-90, 90)
    lon_ok = F.col("sw_lon").between(-180, 180) & F.col("ne_lon").between(-180, 180)
    valid = F.coalesce(non_null & lat_ok & lon_ok & (F.col("sw_lat") <= F.col("ne_lat")), F.lit(False))
    wraps = crosses_dateline()
    return boxes.select(
        "country", *corners,
        wraps.alias("crosses_dateline"),
        valid.alias("valid"),
        (F.col("ne_lat") - F.col("sw_lat")).alias("height_deg"),
        (F.col("ne_lon") - F.col("sw_lon") + F.when(wraps, 360.0).otherwise(0.0)).alias("width_deg"),
    )
