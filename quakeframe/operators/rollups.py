"""Daily, weekly and monthly country rollups of the detail table.

Ten measures per (country, period): the row count (not distinct events: an
event tagged with two countries counts in each), and the mean, maximum and
minimum of depth, magnitude and significance over non-null values, compared as
numbers.

Means are computed from exact decimal sums. The result then does not depend on
how rows are split across partitions, and daily partial sums merge into weeks
and months with exactly the same result as a direct aggregation; that is what
makes the incremental refresh and the streaming rollups equal the batch ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeframe.functions.timeparts import month_start, week_start

# Period column and measure suffix per grain.
GRAINS = {"day": ("date", "day"), "week": ("eq_week", "week"), "month": ("eq_month", "month")}
# Measured column and its short name in output names.
MEASURES = [("depth", "depth"), ("magnitude", "mag"), ("significance", "sig")]
# Exact sums: six decimals of input, wide enough for any sum of real measurements.
SUM_TYPE = "decimal(38,6)"


def period_column(grain: str, date_col: str = "date") -> Column:
    d = F.col(date_col)
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    raise ValueError(f"unknown grain {grain!r}")


def rollup_columns(grain: str) -> list[str]:
    period, g = GRAINS[grain]
    cols = ["country", period, "events_occ"]
    for stat in ("avg", "max", "min"):
        cols += [f"{stat}_{short}_{g}" for _, short in MEASURES]
    return cols


def _exact(c: str) -> Column:
    return F.col(c).try_cast(SUM_TYPE)


def daily_partials(detail: DataFrame) -> DataFrame:
    """Mergeable per (country, date) partials: row count, exact sums, counts, max and min."""
    aggs = [F.count("event_id").alias("n_rows")]
    for c, short in MEASURES:
        aggs += [
            F.sum(_exact(c)).alias(f"sum_{short}"),
            F.count(_exact(c)).alias(f"cnt_{short}"),
            F.max(c).alias(f"max_{short}"),
            F.min(c).alias(f"min_{short}"),
        ]
    return detail.groupBy("country", "date").agg(*aggs)


def merge_partials(partials: DataFrame, grain: str) -> DataFrame:
    """Roll daily partials up to ``grain``; equal to aggregating the rows directly."""
    period, g = GRAINS[grain]
    grouped = partials.groupBy(F.col("country"), period_column(grain).alias(period))
    aggs = [F.sum("n_rows").alias("events_occ")]
    for _, short in MEASURES:
        aggs += [
            F.sum(f"sum_{short}").alias(f"_s_{short}"),
            F.sum(f"cnt_{short}").alias(f"_c_{short}"),
            F.max(f"max_{short}").alias(f"max_{short}_{g}"),
            F.min(f"min_{short}").alias(f"min_{short}_{g}"),
        ]
    merged = grouped.agg(*aggs)
    means = {
        f"avg_{short}_{g}": F.try_divide(F.col(f"_s_{short}").cast("double"), F.col(f"_c_{short}"))
        for _, short in MEASURES
    }
    return merged.withColumns(means).select(*rollup_columns(grain))


def rollup(detail: DataFrame, grain: str) -> DataFrame:
    """Aggregate detail rows per (country, period) for grain 'day', 'week' or 'month'."""
    period, g = GRAINS[grain]
    aggs = [F.count("event_id").alias("events_occ")]
    for c, short in MEASURES:
        aggs.append(F.try_divide(F.sum(_exact(c)).cast("double"), F.count(_exact(c))).alias(f"avg_{short}_{g}"))
    for c, short in MEASURES:
        aggs.append(F.max(c).alias(f"max_{short}_{g}"))
    for c, short in MEASURES:
        aggs.append(F.min(c).alias(f"min_{short}_{g}"))
    return detail.groupBy(F.col("country"), period_column(grain).alias(period)).agg(*aggs).select(
        *rollup_columns(grain)
    )


def cluster_by_country(df: DataFrame) -> DataFrame:
    """Store each country's rows together; no global or time order is implied.

    ``rebalance`` hash-partitions by country but lets adaptive execution split
    a hot country over several tasks (and files) instead of one.
    """
    return df.hint("rebalance", "country").sortWithinPartitions("country")
