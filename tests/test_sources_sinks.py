"""Readers and writers: raw CSV layouts, GeoJSON files, box files, fetches, JDBC, tagging and search."""

import json

import pytest
from pyspark.sql import functions as F

from quakeframe.operators import search
from quakeframe.operators.tagging import tag_country
from quakeframe.plans.common import boxes, table
from quakeframe.sources.boxes import read_box_file


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_box_file(spark, tmp_path):
    # The lookup file shape: {country: {sw: {lat, lon}, ne: {lat, lon}}}.
    doc = {"A": {"sw": {"lat": 0, "lon": 0}, "ne": {"lat": 10, "lon": 10}},
           "W": {"sw": {"lat": -20, "lon": 170}, "ne": {"lat": -10, "lon": -170}}}
    path = tmp_path / "boxes.json"
    path.write_text(json.dumps(doc))
    got = _rows(read_box_file(spark, str(path)))
    assert got == [("A", 0.0, 0.0, 10.0, 10.0), ("W", -20.0, 170.0, -10.0, -170.0)]


def test_tagging_on_edges_corners_and_the_date_line(spark):
    # Made-up boxes and points. A and B overlap, W crosses the date line.
    box_table = spark.createDataFrame(
        [("A", 0.0, 0.0, 10.0, 10.0), ("B", 10.0, 5.0, 25.0, 15.0), ("W", -20.0, 170.0, -10.0, -170.0)],
        "country string, sw_lat double, sw_lon double, ne_lat double, ne_lon double")
    points = spark.createDataFrame(
        [("corner", 0.0, 0.0), ("shared edge", 10.0, 7.5), ("outside", -0.001, 0.0), ("line", -15.0, 180.0),
         ("line west", -15.0, -180.0), ("east of W", -15.0, -169.9), ("nowhere", None, 1.0), ("nan", float("nan"), 1.0)],
        "event_id string, latitude double, longitude double")
    tagged = [("corner", "A"), ("line", "W"), ("line west", "W"), ("shared edge", "A"), ("shared edge", "B")]
    assert _rows(tag_country(points, box_table).select("event_id", "country")) == tagged
    everything = tag_country(points, box_table, keep_untagged=True)
    assert _rows(everything.where("country IS NULL").select("event_id")) == [
        ("east of W",), ("nan",), ("nowhere",), ("outside",)]
    assert everything.count() == len(tagged) + 4


def test_search_filters_reach_the_scan(spark, sf01):
    ev = table(spark, sf01, "catalog_events")
    df = search.search(ev, "2023-01-01", "2024-01-01", 3.0, 10.0, (33.0, 135.0), (44.5, 146.0))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(datetime" in plan
    windowed = search.in_batch_window(ev, "2024-03-15")
    assert windowed.agg(F.min("datetime"), F.max("datetime")).first()[0].month == 3
