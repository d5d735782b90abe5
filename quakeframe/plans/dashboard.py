"""Dashboard queries over the detail table of landed history.

Figures that span countries count each earthquake once (its row with the
smallest country); per-country figures count an event under each country it
was tagged with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.functions.levels import LEVELS
from quakeframe.functions.timeparts import month_start
from quakeframe.operators import stats, windows
from quakeframe.operators.events import in_period, one_row_per_event
from quakeframe.operators.rollups import rollup
from quakeframe.plans.common import boxes, detail
from quakeframe.plans.history import DETAIL_SQL as _D, ROLLUP_DAILY_SQL, ROLLUP_MONTHLY_SQL

HISTORY_START, HISTORY_END = "1989-01-01", "2024-04-01"


def period_summary(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Headline figures for a period, each event counted once."""
    events = one_row_per_event(in_period(detail(spark, tables_dir), start, end))
    return events.agg(*stats.headline(distinct_events=False))


def country_period_summary(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Headline figures per country for a period; an event counts in each of its countries."""
    return in_period(detail(spark, tables_dir), start, end).groupBy("country").agg(*stats.headline())


def frequency_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per year and magnitude level."""
    d = detail(spark, tables_dir)
    return d.groupBy(F.year("date").alias("year"), "level").agg(F.count_distinct("event_id").alias("events"))


def frequency_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events and landed rows per country and year."""
    d = detail(spark, tables_dir)
    return d.groupBy("country", F.year("date").alias("year")).agg(
        F.count_distinct("event_id").alias("events"), F.count("*").alias("rows")
    )


def approx_distinct_events(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct events per country and year."""
    d = detail(spark, tables_dir)
    return d.groupBy("country", F.year("date").alias("year")).agg(
        F.approx_count_distinct("event_id", rsd).cast("double").alias("events_approx")
    )


def frequency_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worldwide distinct events and countries per month."""
    d = detail(spark, tables_dir)
    return d.groupBy(month_start("date").alias("month")).agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("country").alias("countries")
    )


def hour_of_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per UTC hour of day."""
    events = one_row_per_event(detail(spark, tables_dir))
    return events.groupBy(F.hour("datetime").alias("hour")).agg(F.count("*").alias("events"))


def occurrence_heatmap(spark: SparkSession, tables_dir: str, cell: float = 1.0) -> DataFrame:
    """Distinct events and largest magnitude per latitude-longitude cell."""
    d = detail(spark, tables_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    events = one_row_per_event(d)
    return events.groupBy(
        F.floor(F.col("latitude") / cell).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell).cast("int").alias("cell_lon"),
    ).agg(F.count("*").alias("events"), F.max("magnitude").alias("max_mag"))


def top_countries(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END, k: int = 10):
    """The k countries with the most distinct events in a period."""
    counts = in_period(detail(spark, tables_dir), start, end).groupBy("country").agg(
        F.count_distinct("event_id").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("country").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "events")


def strongest_per_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest event of each country and month (ties: smallest event_id, then earliest)."""
    d = detail(spark, tables_dir).filter(F.col("magnitude").isNotNull())
    best = F.min(F.struct((-F.col("magnitude")).alias("m"), F.col("event_id").alias("e"), F.col("datetime").alias("t")))
    return d.groupBy("country", month_start("date").alias("eq_month")).agg(best.alias("_b")).select(
        "country", "eq_month", F.col("_b.e").alias("event_id"), (-F.col("_b.m")).alias("magnitude"),
        F.col("_b.t").alias("datetime"),
    )


def level_pivot_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per country in each magnitude level, and without one."""
    pairs = detail(spark, tables_dir).select("country", "level", "event_id").distinct()
    aggs = [F.count_if(F.col("level") == lv).alias(lv) for lv in LEVELS]
    aggs.append(F.count_if(F.col("level").isNull()).alias("no_level"))
    return pairs.groupBy("country").agg(*aggs)


def longest_quiet_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest stretch between consecutive event dates per country."""
    return windows.longest_gap(detail(spark, tables_dir))


def country_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of countries within each month by event count."""
    monthly = rollup(detail(spark, tables_dir), "month").select("eq_month", "country", "events_occ")
    return windows.dense_rank_within(monthly, "eq_month", "events_occ")


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's monthly count against the calendar month before."""
    return windows.previous_month_change(rollup(detail(spark, tables_dir), "month"))


def rolling_30_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day with events, the events of the trailing 30 days."""
    return windows.trailing_days_sum(rollup(detail(spark, tables_dir), "day"), 30)


def running_totals_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative events per country, month by month."""
    monthly = rollup(detail(spark, tables_dir), "month").select("country", "eq_month", "events_occ")
    return windows.running_total(monthly, "events_occ", "eq_month", ["country"]).withColumnRenamed(
        "running_total", "cumulative")


def dense_monthly_counts(spark: SparkSession, tables_dir: str, first: str = "1989-01-01", last: str = "2024-03-01"):
    """Zero-filled monthly counts for every box country and every month of the span."""
    grid = windows.month_grid(boxes(spark, tables_dir), first, last)
    counts = detail(spark, tables_dir).groupBy("country", month_start("date").alias("eq_month")).agg(
        F.count("event_id").alias("n"))
    return grid.join(counts, ["country", "eq_month"], "left").select(
        "country", "eq_month", F.coalesce("n", F.lit(0)).cast("bigint").alias("events_occ"))


def magnitude_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of magnitude per country."""
    return stats.nearest_rank_percentiles(detail(spark, tables_dir), "country", "magnitude", [50, 90, 99])


def approx_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 of depth and magnitude per country."""
    return stats.approx_quantiles(detail(spark, tables_dir), "country", {"depth": "depth", "magnitude": "mag"},
                                  accuracy)


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation and least-squares line for each pair of event features and for frequency."""
    d = detail(spark, tables_dir)
    events = one_row_per_event(d)
    pairs = [("magnitude", "depth"), ("magnitude", "significance"), ("depth", "significance")]
    event_fits = events.agg(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), *stats.pair_fit(x, y)).alias(
        f"{x}_{y}") for x, y in pairs])
    event_rows = event_fits.select(F.explode(F.array(*[f"{x}_{y}" for x, y in pairs])).alias("r")).select("r.*")
    monthly = rollup(d, "month")
    freq = monthly.agg(F.lit("events_occ").alias("x"), F.lit("avg_mag_month").alias("y"),
                       *stats.pair_fit("events_occ", "avg_mag_month"))
    return event_rows.unionByName(freq)



def energy_release_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiated seismic energy per country and month, and the single-event magnitude it equals.

    Energy per event follows the Gutenberg-Richter energy relation
    log10 E = 1.5 M + 4.8 (E in joules); rows without a magnitude are skipped.
    """
    d = detail(spark, tables_dir).filter(F.col("magnitude").isNotNull())
    energy = F.pow(F.lit(10.0), F.col("magnitude") * 1.5 + 4.8)
    out = d.groupBy("country", month_start("date").alias("eq_month")).agg(
        F.count("*").alias("events_occ"), F.sum(energy).alias("energy_j"))
    return out.withColumn("equivalent_mag", (F.log10("energy_j") - 4.8) / 1.5)

# Reference SQL (DuckDB dialect) over landed_events and country_boxes views.

_ONE_PER_EVENT = """ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY country, datetime NULLS FIRST,
      location NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, depth NULLS FIRST,
      magnitude NULLS FIRST, significance NULLS FIRST, alert NULLS FIRST) AS rn
    FROM {src}) WHERE rn = 1
)"""
_PERIOD = "date >= DATE '1989-01-01' AND date < DATE '2024-04-01'"


def _headline(distinct: bool) -> str:
    ev = "count(DISTINCT event_id)" if distinct else "count(event_id)"
    parts = [f"{ev} AS events"]
    for c, s in (("magnitude", "mag"), ("depth", "depth"), ("significance", "sig")):
        parts.append(f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / nullif(count({c}), 0) AS avg_{s}")
        parts += [f"min({c}) AS min_{s}", f"max({c}) AS max_{s}"]
    return ", ".join(parts)


PERIOD_SUMMARY_SQL = (
    f"WITH {_D}, p AS (SELECT * FROM detail WHERE {_PERIOD}), {_ONE_PER_EVENT.format(src='p')} "
    f"SELECT {_headline(False)} FROM ev"
)
COUNTRY_PERIOD_SUMMARY_SQL = f"WITH {_D} SELECT country, {_headline(True)} FROM detail WHERE {_PERIOD} GROUP BY 1"
FREQUENCY_BY_LEVEL_SQL = f"WITH {_D} SELECT year(date) AS year, level, count(DISTINCT event_id) AS events FROM detail GROUP BY 1, 2"
FREQUENCY_BY_COUNTRY_SQL = (
    f"WITH {_D} SELECT country, year(date) AS year, count(DISTINCT event_id) AS events, count(*) AS rows "
    "FROM detail GROUP BY 1, 2"
)
FREQUENCY_BY_PERIOD_SQL = (
    f"WITH {_D} SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT event_id) AS events, "
    "count(DISTINCT country) AS countries FROM detail GROUP BY 1"
)
HOUR_OF_DAY_COUNTS_SQL = (
    f"WITH {_D}, {_ONE_PER_EVENT.format(src='detail')} SELECT hour(datetime) AS hour, count(*) AS events "
    "FROM ev GROUP BY 1"
)
OCCURRENCE_HEATMAP_SQL = (
    f"WITH {_D}, p AS (SELECT * FROM detail WHERE latitude IS NOT NULL AND longitude IS NOT NULL), "
    f"{_ONE_PER_EVENT.format(src='p')} SELECT CAST(floor(latitude / 1.0) AS INT) AS cell_lat, "
    "CAST(floor(longitude / 1.0) AS INT) AS cell_lon, count(*) AS events, max(magnitude) AS max_mag FROM ev GROUP BY 1, 2"
)
TOP_COUNTRIES_SQL = (
    f"WITH {_D}, c AS (SELECT country, count(DISTINCT event_id) AS events FROM detail WHERE {_PERIOD} GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY events DESC, country) AS INT) AS rank, country, events FROM c "
    "ORDER BY rank LIMIT 10"
)
STRONGEST_PER_COUNTRY_MONTH_SQL = (
    f"WITH {_D}, r AS (SELECT country, CAST(date_trunc('month', date) AS DATE) AS eq_month, event_id, magnitude, "
    "datetime, row_number() OVER (PARTITION BY country, date_trunc('month', date) ORDER BY magnitude DESC, "
    "event_id, datetime) AS rn FROM detail WHERE magnitude IS NOT NULL) "
    "SELECT country, eq_month, event_id, magnitude, datetime FROM r WHERE rn = 1"
)
LEVEL_PIVOT_BY_COUNTRY_SQL = (
    f"WITH {_D} SELECT country, "
    + ", ".join(f"count(DISTINCT event_id) FILTER (WHERE level = '{lv}') AS {lv}" for lv in LEVELS)
    + ", count(DISTINCT event_id) FILTER (WHERE level IS NULL) AS no_level FROM detail GROUP BY 1"
)
LONGEST_QUIET_GAP_SQL = (
    f"WITH {_D}, d AS (SELECT DISTINCT country, date FROM detail), "
    "g AS (SELECT country, lag(date) OVER (PARTITION BY country ORDER BY date) AS gap_start, date AS gap_end FROM d), "
    "r AS (SELECT country, CAST(gap_end - gap_start AS INT) AS gap_days, gap_start, gap_end, "
    "row_number() OVER (PARTITION BY country ORDER BY gap_end - gap_start DESC, gap_start) AS rn "
    "FROM g WHERE gap_start IS NOT NULL) SELECT country, gap_days, gap_start, gap_end FROM r WHERE rn = 1"
)
COUNTRY_RANK_BY_MONTH_SQL = (
    f"SELECT eq_month, country, events_occ, CAST(dense_rank() OVER (PARTITION BY eq_month ORDER BY events_occ DESC) "
    f"AS INT) AS rank FROM ({ROLLUP_MONTHLY_SQL})"
)
MONTH_OVER_MONTH_CHANGE_SQL = (
    f"WITH m AS ({ROLLUP_MONTHLY_SQL}) SELECT a.country, a.eq_month, a.events_occ, "
    "coalesce(b.events_occ, 0) AS prev_events_occ, a.events_occ - coalesce(b.events_occ, 0) AS change "
    "FROM m a LEFT JOIN m b ON a.country = b.country AND b.eq_month = CAST(a.eq_month - INTERVAL 1 MONTH AS DATE)"
)
ROLLING_30_DAY_COUNTS_SQL = (
    f"WITH dly AS ({ROLLUP_DAILY_SQL}) SELECT a.country, a.date, a.events_occ, CAST(sum(b.events_occ) AS BIGINT) "
    "AS events_30d FROM dly a JOIN dly b ON a.country = b.country AND b.date BETWEEN a.date - 29 AND a.date "
    "GROUP BY 1, 2, 3"
)
RUNNING_TOTALS_MONTHLY_SQL = (
    f"SELECT country, eq_month, events_occ, CAST(sum(events_occ) OVER (PARTITION BY country ORDER BY eq_month) "
    f"AS BIGINT) AS cumulative FROM ({ROLLUP_MONTHLY_SQL})"
)
DENSE_MONTHLY_COUNTS_SQL = (
    f"WITH {_D}, months AS (SELECT CAST(m AS DATE) AS eq_month FROM range(DATE '1989-01-01', DATE '2024-03-02', "
    "INTERVAL 1 MONTH) t(m)), c AS (SELECT country, CAST(date_trunc('month', date) AS DATE) AS eq_month, "
    "count(*) AS n FROM detail GROUP BY 1, 2) SELECT b.country, months.eq_month, coalesce(c.n, 0) AS events_occ "
    "FROM country_boxes b CROSS JOIN months LEFT JOIN c ON c.country = b.country AND c.eq_month = months.eq_month"
)
MAGNITUDE_PERCENTILES_SQL = (
    f"WITH {_D}, v AS (SELECT country, magnitude, count(*) OVER (PARTITION BY country) AS n, "
    "row_number() OVER (PARTITION BY country ORDER BY magnitude) AS r FROM detail WHERE magnitude IS NOT NULL) "
    "SELECT country, any_value(n) AS n, "
    + ", ".join(f"min(magnitude) FILTER (WHERE r * 100 >= n * {x}) AS p{x}" for x in (50, 90, 99))
    + " FROM v GROUP BY 1"
)
_PAIRS = [("magnitude", "depth"), ("magnitude", "significance"), ("depth", "significance")]


def _fit_sql(x: str, y: str, src: str) -> str:
    f = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    vx, vy, cxy = f"var_pop({x}) {f}", f"var_pop({y}) {f}", f"covar_pop({y}, {x}) {f}"
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, count(*) {f} AS n, "
        f"CASE WHEN count(*) {f} >= 2 AND {vx} > 0 AND {vy} > 0 THEN {cxy} / sqrt({vx} * {vy}) END AS correlation, "
        f"CASE WHEN {vx} > 0 THEN {cxy} / {vx} END AS slope, "
        f"avg({y}) {f} - CASE WHEN {vx} > 0 THEN {cxy} / {vx} END * avg({x}) {f} AS intercept FROM {src}"
    )


FEATURE_CORRELATIONS_SQL = (
    f"WITH {_D}, {_ONE_PER_EVENT.format(src='detail')}, m AS ({ROLLUP_MONTHLY_SQL}) "
    + " UNION ALL ".join(_fit_sql(x, y, "ev") for x, y in _PAIRS)
    + " UNION ALL " + _fit_sql("events_occ", "avg_mag_month", "m")
)

ENERGY_RELEASE_BY_COUNTRY_MONTH_SQL = (
    f"WITH {_D} SELECT country, CAST(date_trunc('month', date) AS DATE) AS eq_month, count(*) AS events_occ, "
    "sum(pow(10.0, 1.5 * magnitude + 4.8)) AS energy_j, (log10(sum(pow(10.0, 1.5 * magnitude + 4.8))) - 4.8) / 1.5 "
    "AS equivalent_mag FROM detail WHERE magnitude IS NOT NULL GROUP BY 1, 2"
)
