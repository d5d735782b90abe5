"""Catalog-feed jobs against independent SQL."""

import pytest

from quakeframe.plans import catalog as c
from tests.compare import assert_same

NAMES = [
    "catalog_as_of", "event_history", "magnitude_level", "tag_country", "untagged_events", "overlap_events", "search_events",
    "largest_events", "magnitude_frequency", "depth_magnitude_histogram", "b_value_by_country",
    "significance_fit", "completeness_magnitude", "null_profile", "duplicate_check", "revision_conflicts", "delivery_lag_stats",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf01, duck01, name):
    assert_same(getattr(c, name)(spark, sf01), duck01, getattr(c, name.upper() + "_SQL"), rel=1e-7, abs_=1e-7)


def test_search_judges_events_by_their_newest_version(spark, tmp_path):
    # Made-up events: one moves out of the rectangle, one into it, one is retracted, one stays.
    rows = [("out", 1, 40.0, "reviewed"), ("out", 2, 50.0, "reviewed"), ("in", 1, 50.0, "reviewed"), ("in", 2, 40.0, "reviewed"),
            ("gone", 1, 40.0, "reviewed"), ("gone", 2, 40.0, "deleted"), ("stays", 1, 41.0, "automatic")]
    feed = spark.createDataFrame(rows, "event_id string, day int, latitude double, status string").selectExpr(
        "event_id", "latitude", "status", "140D AS longitude", "5D AS magnitude", "timestamp_ntz '2023-05-01' AS datetime",
        "timestamp_ntz '2023-05-01' + make_dt_interval(day) AS updated")
    feed.write.parquet(f"{tmp_path}/catalog_events.parquet")
    found = c.search_events(spark, str(tmp_path)).select("event_id", "latitude").collect()
    assert sorted(map(tuple, found)) == [("in", 40.0), ("stays", 41.0)]
