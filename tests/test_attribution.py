"""Countries of landed events, against independent SQL and small made-up rows."""

import pytest

from quakeframe.plans import attribution
from quakeframe.schemas import LANDED_COLUMNS, LANDED_EVENTS
from tests.compare import assert_same

BOXES = "country string, sw_lat double, sw_lon double, ne_lat double, ne_lon double"


@pytest.mark.parametrize("name", ["primary_country", "history_retag"])
def test_matches_sql(spark, sf01, duck01, name):
    assert_same(getattr(attribution, name)(spark, sf01), duck01, getattr(attribution, name.upper() + "_SQL"))


def _tables(spark, root, rows):
    landed = [{"event_id": e, "country": c, "location": place, "latitude": lat, "longitude": "5", "datetime": "2024-01-02 03:04:05"}
              for e, c, place, lat in rows]
    spark.createDataFrame([tuple(r.get(c) for c in LANDED_COLUMNS) for r in landed], LANDED_EVENTS).write.parquet(f"{root}/landed_events.parquet")
    spark.createDataFrame([("Big", 0.0, 0.0, 50.0, 50.0), ("Small", 0.0, 0.0, 10.0, 10.0), ("Östra", 0.0, 0.0, 20.0, 20.0)], BOXES).write.parquet(
        f"{root}/country_boxes.parquet")


def test_named_country_then_smallest_box(spark, tmp_path):
    _tables(spark, tmp_path, [
        ("named", "Big", "3 km N of X,  BIG ", "5"), ("named", "Small", None, "5"), ("accent", "Small", "a, Ostra", "5"), ("accent", "Östra", "a, Ostra", "5"),
        ("other row", "Big", "b, Small", "5"), ("other row", "Östra", "östra", "5"), ("no box", "Gone", "c", "5"), ("no box", "Big", "c", "5")])
    found = {r["event_id"]: (r["country"], r["rule"], r["tags"]) for r in attribution.primary_country(spark, str(tmp_path)).collect()}
    assert found == {"named": ("Big", "place", 2), "accent": ("Small", "box", 2), "other row": ("Östra", "place", 2), "no box": ("Big", "box", 2)}


def test_rows_filed_under_the_wrong_country_move(spark, tmp_path):
    _tables(spark, tmp_path, [("a", "Small", "x", "45"), ("b", "Small", "x", "-80"), ("c", "Gone", "x", None), ("d", "Big", "x", "15")])
    changes = attribution.history_retag(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r["event_id"], r["country"], r["change"]) for r in changes) == [
        ("a", "Big", "insert"), ("a", "Small", "delete"), ("b", "Small", "keep"), ("c", "Gone", "keep"), ("d", "Big", "keep"), ("d", "Östra", "insert")]
    assert sorted((r["event_id"], r["country"]) for r in spark.table("eq_dataset").collect()) == [
        ("a", "Big"), ("b", "Small"), ("c", "Gone"), ("d", "Big"), ("d", "Östra")]
