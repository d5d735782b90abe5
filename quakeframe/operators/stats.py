"""Statistics: summaries, percentiles, sketches, fits and frequency laws."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakeframe.functions.parsing import nan_to_null
from quakeframe.operators.rollups import SUM_TYPE

LOG10_E = math.log10(math.e)


def exact_mean(c: str) -> Column:
    """Mean of non-null values from an exact decimal sum (partition-independent)."""
    x = F.col(c).try_cast(SUM_TYPE)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def headline(by: list[str] | None = None, distinct_events: bool = True) -> list[Column]:
    """Event count and mean, min and max of magnitude, depth and significance."""
    events = F.count_distinct("event_id") if distinct_events else F.count("event_id")
    out = [events.alias("events")]
    for c, short in (("magnitude", "mag"), ("depth", "depth"), ("significance", "sig")):
        out += [exact_mean(c).alias(f"avg_{short}"), F.min(c).alias(f"min_{short}"), F.max(c).alias(f"max_{short}")]
    return out


def nearest_rank_percentiles(rows: DataFrame, by: str, value: str, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``by``.

    pX is the smallest value v with at least X% of the group's values <= v.
    Values are first counted per (group, value), so the window only ever sorts
    the distinct values of a group, not its rows.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_k"))
    w = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns({"_cum": F.sum("_k").over(w), "_n": F.sum("_k").over(Window.partitionBy(by))})
    aggs = [F.first("_n").alias("n")]
    for x in percents:
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * x, F.col(value))).alias(f"p{x}"))
    return cum.groupBy(by).agg(*aggs)


def approx_quantiles(rows: DataFrame, by: str, cols: dict[str, str], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per group (rank error about 1/accuracy)."""
    aggs = [F.count("*").alias("n")]
    for c, short in cols.items():
        q = F.percentile_approx(c, [0.5, 0.9], accuracy)
        aggs += [q[0].alias(f"{short}_median"), q[1].alias(f"{short}_p90")]
    return rows.groupBy(by).agg(*aggs)


def pair_fit(x: str, y: str) -> list[Column]:
    """n, Pearson correlation, slope and intercept of y on x over rows where both are set."""
    xs = F.when(F.col(y).isNotNull(), nan_to_null(F.col(x).cast("double")))
    ys = F.when(F.col(x).isNotNull(), nan_to_null(F.col(y).cast("double")))
    xs = F.when(ys.isNotNull(), xs)
    ys = F.when(xs.isNotNull(), ys)
    n = F.count(xs)
    vx, vy, cxy = F.var_pop(xs), F.var_pop(ys), F.covar_pop(xs, ys)
    slope = F.when(vx > 0, cxy / vx)
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), cxy / F.sqrt(vx * vy))
    intercept = F.avg(ys) - slope * F.avg(xs)
    return [n.alias("n"), corr.alias("correlation"), slope.alias("slope"), intercept.alias("intercept")]


def linear_fit(rows: DataFrame, by: str, x: str, y: str, min_rows: int) -> DataFrame:
    """Per-group least-squares line y = intercept + slope * x and its r2."""
    fit = rows.groupBy(by).agg(*pair_fit(x, y), F.var_pop(F.col(y).cast("double")).alias("_vy"))
    r2 = F.when(F.col("_vy") > 0, F.pow(F.col("correlation"), 2))
    return fit.filter(F.col("n") >= min_rows).select(by, "n", "slope", "intercept", r2.alias("r2"))


def b_values(rows: DataFrame, by: str, completeness: float = 3.0, bin_width: float = 0.1, min_rows: int = 50):
    """Gutenberg-Richter b-value by maximum likelihood (Aki, with Utsu's bin correction)."""
    kept = rows.filter(nan_to_null(F.col("magnitude")) >= completeness)
    agg = kept.groupBy(by).agg(F.count("*").alias("n"), F.avg("magnitude").alias("mean_mag"))
    b = F.lit(LOG10_E) / (F.col("mean_mag") - F.lit(completeness - bin_width / 2))
    return agg.filter(F.col("n") >= min_rows).select(by, "n", "mean_mag", b.alias("b_value"))


def magnitude_bins(events: DataFrame, width_tenths: int = 1) -> DataFrame:
    """Counts per 0.1 magnitude bin and the number of events at or above each bin."""
    m = nan_to_null(F.col("magnitude"))
    binned = events.filter(m.isNotNull()).select(F.floor(F.round(m * 10, 6)).cast("bigint").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("events"))
    # One row per bin: the global window runs over a few dozen rows.
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        (F.col("bin") / 10.0).alias("bin_low"), "events", F.sum("events").over(w).alias("cumulative")
    )
