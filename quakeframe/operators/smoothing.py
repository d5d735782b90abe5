"""Kernel smoothing of counts on a grid of one-degree cells around the globe.

How much two cells weigh for each other depends only on their latitudes and on the difference of their longitudes. So
the weights form one small table, keyed by latitude, whose size is fixed by the grid and never by the data. Occupied
cells join it on their latitude and pass their counts on to all cells in reach, over the poles and the date line too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.functions.geo import EARTH_RADIUS_KM, great_circle_km


def cell_of(latitude: Column | str, longitude: Column | str) -> tuple[Column, Column]:
    """The cell of a point; the north pole belongs to the last row, and longitude 180 is the same as -180."""
    lat, lon = F.floor(latitude), F.floor(longitude)
    return F.least(lat, F.lit(89)).cast("int"), F.when(lon == 180, -180).otherwise(lon).cast("int")


def kernel(spark: SparkSession, reach_km: float, scale_km: float) -> DataFrame:
    """(cell_lat, to_lat, turn, weight): weights between cells ``turn`` degrees of longitude apart, centre to centre.

    The weights that reach a cell add up to one.
    """
    rows = math.ceil(reach_km / (math.radians(1) * EARTH_RADIUS_KM))
    from_lat, to_lat = F.col("cell_lat"), F.col("to_lat")
    pairs = (spark.range(-90, 90).select(F.col("id").cast("int").alias("cell_lat"))
             .withColumn("to_lat", F.explode(F.sequence(F.greatest(from_lat - rows, F.lit(-90)), F.least(from_lat + rows, F.lit(89)))))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(359)))))
    km = great_circle_km(from_lat + 0.5, F.lit(0.0), to_lat + 0.5, F.col("turn"))
    near = pairs.withColumn("km", km).filter(F.col("km") <= reach_km).withColumn("weight", F.exp(-F.pow(F.col("km") / scale_km, 2)))
    total = near.groupBy("to_lat").agg(F.sum("weight").alias("total"))
    return near.join(total, "to_lat").select("cell_lat", "to_lat", "turn", (F.col("weight") / F.col("total")).alias("weight"))


def smooth_counts(cells: DataFrame, reach_km: float = 300.0, scale_km: float = 100.0) -> DataFrame:
    """(cell_lat, cell_lon, events, smoothed) for every cell in reach of an occupied one.

    ``cells`` has one row per occupied cell: cell_lat, cell_lon and events. ``smoothed`` is the mean count of all cells
    within ``reach_km``, empty ones included, weighted by exp(-(distance / scale_km)^2).
    """
    spread = cells.join(kernel(cells.sparkSession, reach_km, scale_km), "cell_lat")
    to_lon = (F.col("cell_lon") + 180 + F.col("turn")) % 360 - 180
    itself = (F.col("cell_lat") == F.col("to_lat")) & (F.col("turn") == 0)
    return spread.groupBy(F.col("to_lat").alias("cell_lat"), to_lon.cast("int").alias("cell_lon")).agg(
        F.sum(F.when(itself, F.col("events")).otherwise(0)).alias("events"), F.sum(F.col("weight") * F.col("events")).alias("smoothed"))
