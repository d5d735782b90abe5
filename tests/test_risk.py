"""Hazard map, forecasts and odds against independent SQL, brute force and held-out months."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quakeframe.operators.followers import strong_followers
from quakeframe.operators.smoothing import smooth_counts


def _km(lat1, lon1, lat2, lon2):
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_smoothing_at_the_poles_and_the_date_line(spark):
    counts = {(89, 10): 3, (-90, -180): 1, (5, 179): 4, (5, -180): 2}
    cells = spark.createDataFrame([(*c, n) for c, n in counts.items()], "cell_lat int, cell_lon int, events long")
    found = {(r["cell_lat"], r["cell_lon"]): (r["events"], r["smoothed"]) for r in smooth_counts(cells).collect()}
    globe = [(a, o) for a in range(-90, 90) for o in range(-180, 180)]
    for lat, lon in [(89, 10), (89, -170), (87, 100), (-90, 0), (5, 179), (5, -180), (7, -179), (4, 177)]:
        near = {c: _km(lat + 0.5, lon + 0.5, c[0] + 0.5, c[1] + 0.5) for c in globe if abs(c[0] - lat) <= 3}
        weights = {c: math.exp(-((km / 100) ** 2)) for c, km in near.items() if km <= 300}
        smoothed = sum(w * counts.get(c, 0) for c, w in weights.items()) / sum(weights.values())
        events, value = found[lat, lon]
        assert events == counts.get((lat, lon), 0) and value == pytest.approx(smoothed)
    assert (50, 50) not in found


def test_followers_equal_all_pairs(spark):
    """A dense made-up swarm, scattered events and pairs on the limits of time and distance."""
    draw = random.Random(3)
    rows = [(f"s{i}", draw.randrange(20 * 86400), 10 + draw.gauss(0, 0.2), 179.9 + draw.gauss(0, 0.2), round(3 + draw.expovariate(2), 1)) for i in range(900)]
    rows = [(e, t, lat, lon - 360 if lon > 180 else lon, m) for e, t, lat, lon, m in rows]
    rows += [(f"r{i}", draw.randrange(20 * 86400), draw.uniform(89, 90), draw.uniform(-180, 180), round(3 + draw.expovariate(1), 1)) for i in range(200)]
    rows += [("week", 0, -50.0, 0.0, 4.0), ("week later", 7 * 86400, -50.0, 0.0, 4.1), ("same time", 7 * 86400, -50.0, 0.0, 9.0), ("tie", 1, -50.0, 0.0, 4.1)]
    events = spark.createDataFrame(rows, "event_id string, s long, latitude double, longitude double, magnitude double").select(
        "*", F.timestamp_seconds("s").cast("timestamp_ntz").alias("datetime"))
    found = {r["event_id"]: (r["stronger"], r["damaging"]) for r in strong_followers(events).collect()}
    for e, t, lat, lon, m in rows:
        later = [x[4] for x in rows if 0 < x[1] - t <= 7 * 86400 and _km(lat, lon, x[2], x[3]) <= 50]
        assert found[e] == (any(x > m for x in later), any(x >= 5.5 for x in later)), e
