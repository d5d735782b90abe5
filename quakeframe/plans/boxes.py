"""Jobs over the country box lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeframe.operators import tagging
from quakeframe.plans.common import boxes
from quakeframe.sources.boxes import validate_boxes


def boxes_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boxes with date-line flag, validity and size."""
    return validate_boxes(boxes(spark, tables_dir))


def overlapping_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of boxes that overlap or touch."""
    return tagging.overlapping_boxes(boxes(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a country_boxes view.
BOXES_LOAD_SQL = """
SELECT country, sw_lat, sw_lon, ne_lat, ne_lon, sw_lon > ne_lon AS crosses_dateline,
  coalesce(sw_lat BETWEEN -90 AND 90 AND ne_lat BETWEEN -90 AND 90 AND sw_lon BETWEEN -180 AND 180
    AND ne_lon BETWEEN -180 AND 180 AND sw_lat <= ne_lat, false) AS valid,
  ne_lat - sw_lat AS height_deg, ne_lon - sw_lon + CASE WHEN sw_lon > ne_lon THEN 360 ELSE 0 END AS width_deg
FROM country_boxes"""
OVERLAPPING_BOXES_SQL = """
WITH iv AS (
  SELECT country, sw_lat, ne_lat, sw_lon AS lo, CASE WHEN sw_lon > ne_lon THEN 180 ELSE ne_lon END AS hi
  FROM country_boxes
  UNION ALL
  SELECT country, sw_lat, ne_lat, -180, ne_lon FROM country_boxes WHERE sw_lon > ne_lon
)
SELECT DISTINCT a.country AS country_a, b.country AS country_b FROM iv a JOIN iv b
  ON a.country < b.country AND a.sw_lat <= b.ne_lat AND b.sw_lat <= a.ne_lat AND a.lo <= b.hi AND b.lo <= a.hi"""
