"""A small made-up catalog through tagging, cleaning, windows and rollups, against hand-computed figures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakeframe.operators.cleaning import clean, in_magnitude
from quakeframe.operators.rollups import rollup
from quakeframe.operators.search import in_batch_window
from quakeframe.operators.tagging import tag_country
from quakeframe.sources.landed import with_year_month

# Made-up boxes: A and B overlap, E holds no events, W crosses the date line.
BOXES = [("A", 0.0, 0.0, 10.0, 10.0), ("B", 5.0, 5.0, 15.0, 15.0), ("E", 50.0, 50.0, 60.0, 60.0),
         ("W", -20.0, 170.0, -10.0, -170.0)]
# Made-up events: edges of days and weeks, an exact copy, a corner point, nulls, NaN and the date line.
EVENTS = [
    ("e1", "2024-12-29 23:59:59.999", 1.0, 1.0, 9.5, 3.0, 99),
    ("e2", "2024-12-30 00:00:00", 7.0, 8.0, 10.0, 4.0, 250),
    ("e2", "2024-12-30 00:00:00", 7.0, 8.0, 10.0, 4.0, 250),
    ("e3", "2024-12-31 12:00:00", 10.0, 0.0, 100.0, 8.0, 1000),
    ("e4", "2025-01-01 00:00:00", 2.0, 2.0, None, 10.0, None),
    ("e5", "2024-12-15 06:00:00", -15.0, -175.0, -1.5, 5.5, 465),
    ("e6", "2024-12-15 07:00:00", 40.0, 40.0, 5.0, 6.0, 554),
    ("e7", "2024-12-15 08:00:00", 1.0, 1.0, 5.0, 2.9, 129),
    ("e8", "2024-12-15 09:00:00", 1.0, 1.0, 5.0, float("nan"), 0),
]


@pytest.fixture()
def small(spark):
    boxes = spark.createDataFrame(BOXES, "country string, sw_lat double, sw_lon double, ne_lat double, ne_lon double")
    events = spark.createDataFrame(
        EVENTS, "event_id string, datetime string, latitude double, longitude double, depth double, "
                "magnitude double, significance bigint").withColumns({
                    "datetime": F.col("datetime").cast("timestamp_ntz"), "location": F.lit("somewhere"),
                    "alert": F.lit(None).cast("string")})
    return events, boxes


def test_tag_clean_and_window(small):
    events, boxes = small
    tagged = tag_country(in_magnitude(events), boxes)
    assert tagged.count() == 8
    cleaned = clean(tagged)
    assert cleaned.count() == 6
    kept = in_batch_window(cleaned, "2025-01-01")
    assert sorted(r["event_id"] for r in kept.collect()) == ["e1", "e2", "e2", "e3", "e5"]


def test_rollups_match_hand_computed(small):
    events, boxes = small
    detail = with_year_month(clean(tag_country(in_magnitude(events), boxes)))
    month = {(r["country"], r["eq_month"]): r for r in rollup(detail, "month").collect()}
    week = {(r["country"], r["eq_week"]): r for r in rollup(detail, "week").collect()}
    d = dt.date
    assert set(month) == {("A", d(2024, 12, 1)), ("A", d(2025, 1, 1)), ("B", d(2024, 12, 1)), ("W", d(2024, 12, 1))}
    a_dec = month[("A", d(2024, 12, 1))]
    assert a_dec["events_occ"] == 3 and abs(a_dec["avg_depth_month"] - 39.8333333) < 1e-6
    assert (a_dec["max_depth_month"], a_dec["min_depth_month"]) == (100.0, 9.5)
    a_jan = month[("A", d(2025, 1, 1))]
    assert a_jan["events_occ"] == 1 and a_jan["avg_depth_month"] is None and a_jan["max_sig_month"] is None
    assert month[("W", d(2024, 12, 1))]["avg_depth_month"] == -1.5
    assert set(week) == {("A", d(2024, 12, 23)), ("A", d(2024, 12, 30)), ("B", d(2024, 12, 30)),
                         ("W", d(2024, 12, 9))}
    a_w = week[("A", d(2024, 12, 30))]
    assert a_w["events_occ"] == 3 and a_w["avg_depth_week"] == 55.0
    assert (a_w["max_depth_week"], a_w["min_depth_week"]) == (100.0, 10.0)
