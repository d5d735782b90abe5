"""Approximate queries within their bounds, and edge cases on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from quakeframe.functions.levels import magnitude_level
from quakeframe.functions.timeparts import time_of_day, window_end, window_start
from quakeframe.operators.tagging import tag_country, untagged
from quakeframe.plans import dashboard
from quakeframe.plans.common import detail
from quakeframe.sources.landed import event_detail


def test_approx_distinct_within_five_percent(spark, sf01):
    est = dashboard.approx_distinct_events(spark, sf01)
    exact = dashboard.frequency_by_country(spark, sf01)
    rows = est.join(exact, ["country", "year"], "full").collect()
    assert all(r["events_approx"] is not None and r["events"] is not None for r in rows)
    assert all(abs(r["events_approx"] - r["events"]) <= 0.05 * r["events"] for r in rows)


def test_approx_quantiles_rank_error(spark, sf01):
    q = {r["country"]: r for r in dashboard.approx_quantiles(spark, sf01).collect()}
    pdf = detail(spark, sf01).select("country", "depth", "magnitude").toPandas()
    for country, g in pdf.groupby("country"):
        assert q[country]["n"] == len(g)
        for col, short in (("depth", "depth"), ("magnitude", "mag")):
            vals = sorted(g[col].dropna())
            m = len(vals)
            for qq, suffix in ((0.5, "median"), (0.9, "p90")):
                v = q[country][f"{short}_{suffix}"]
                if m == 0:
                    assert v is None
                    continue
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks and any(abs(r - qq * m) <= 0.01 * m + 1 for r in ranks)


def test_magnitude_bands(spark):
    mags = [1.0, 2.99, 3.0, 4.0, 5.0, 6.0, 7.0, 7.99, 8.0, 10.5, 0.99, None, float("nan"), -1.0]
    want = ["micro", "micro", "minor", "light", "moderate", "strong", "major", "major", "great", "great",
            None, None, None, None]
    df = spark.createDataFrame([(m,) for m in mags], "m double")
    assert [r[0] for r in df.select(magnitude_level("m")).collect()] == want


def test_batch_windows(spark):
    runs = ["2024-03-01 00:00:00", "2024-03-02 00:00:00", "2024-03-15 06:30:00", "2025-01-01 00:00:00"]
    df = spark.createDataFrame([(r,) for r in runs], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [(r[0].date(), r[1].date()) for r in df.select(window_start("t"), window_end("t")).collect()]
    assert got == [(dt.date(2024, 2, 1), dt.date(2024, 3, 1)), (dt.date(2024, 3, 1), dt.date(2024, 3, 2)),
                   (dt.date(2024, 3, 1), dt.date(2024, 3, 15)), (dt.date(2024, 12, 1), dt.date(2025, 1, 1))]


def test_time_of_day_always_has_six_digits(spark):
    df = spark.createDataFrame([("2024-12-29 23:59:59.999",), ("2024-12-30 00:00:00",)], "t string")
    got = [r[0] for r in df.select(time_of_day(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["23:59:59.999000", "00:00:00.000000"]


def test_tagging_edges_corners_and_date_line(spark):
    boxes = spark.createDataFrame(
        [("A", 0.0, 0.0, 10.0, 10.0), ("B", 5.0, 5.0, 15.0, 15.0), ("E", 50.0, 50.0, 60.0, 60.0),
         ("W", -20.0, 170.0, -10.0, -170.0), ("P", 1.5, 1.5, 1.5, 1.5)],
        "country string, sw_lat double, sw_lon double, ne_lat double, ne_lon double")
    events = spark.createDataFrame(
        [("e1", 1.0, 1.0), ("e2", 7.0, 8.0), ("e3", 10.0, 0.0), ("e5", -15.0, -175.0), ("e6", 40.0, 40.0),
         ("e9", 1.5, 1.5), ("e10", -15.0, 180.0)],
        "event_id string, latitude double, longitude double")
    got = sorted((r["event_id"], r["country"]) for r in tag_country(events, boxes).collect())
    assert got == [("e1", "A"), ("e10", "W"), ("e2", "A"), ("e2", "B"), ("e3", "A"), ("e5", "W"),
                   ("e9", "A"), ("e9", "P")]
    assert [r["event_id"] for r in untagged(events, boxes).collect()] == ["e6"]


def test_detail_parsing_of_odd_text(spark):
    from quakeframe.schemas import LANDED_EVENTS

    # Made-up landed rows with the malformed values older files carry.
    rows = [
        ("k", None, "e1", "2024-12-29 23:59:59.999", "None", " 4.2 ", "1.0e1", "n/a", "12,5", "1.0e1", "nan",
         "A", "2024-12-29", "x", "0"),
        ("k", "0", "e1", "2024-12-29 23:59:59.999000", "None", " 4.2 ", "1.0e1", "n/a", "12,5", "1.0e1", "nan",
         "A", "2024-12-29", "x", "0"),
        ("k", None, "e2", "2024-02-30 00:00:00", "x", "1", "1", "1", "3", "7", "green", "A", "2024-02-30", "x",
         "minor"),
        ("k", None, "e3", "2024-01-01 00:00:00", "", "1", "1", "--", "", "12.5", "", "A", "2024-01-01", "x", "0"),
    ]
    out = event_detail(spark.createDataFrame(rows, LANDED_EVENTS)).orderBy("event_id").collect()
    assert len(out) == 2
    e1, e3 = out
    assert (e1["latitude"], e1["longitude"], e1["depth"], e1["magnitude"], e1["significance"]) == (
        4.2, 10.0, None, None, 10)
    assert e1["location"] is None and e1["alert"] is None and e1["level"] is None
    assert e1["timestamp"] == "23:59:59.999000" and (e1["year"], e1["month"]) == ("2024", "12")
    assert e3["significance"] is None and e3["location"] is None and e3["depth"] is None
