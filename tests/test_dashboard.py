"""Dashboard queries against independent SQL."""

import pytest

from quakeframe.plans import dashboard as d
from tests.compare import assert_same

NAMES = [
    "period_summary", "country_period_summary", "frequency_by_level", "frequency_by_country",
    "frequency_by_period", "hour_of_day_counts", "occurrence_heatmap", "top_countries",
    "strongest_per_country_month", "level_pivot_by_country", "longest_quiet_gap", "country_rank_by_month",
    "month_over_month_change", "rolling_30_day_counts", "running_totals_monthly", "dense_monthly_counts",
    "magnitude_percentiles", "feature_correlations", "energy_release_by_country_month",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf01, duck01, name):
    assert_same(getattr(d, name)(spark, sf01), duck01, getattr(d, name.upper() + "_SQL"), rel=1e-7, abs_=1e-7)
