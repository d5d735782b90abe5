"""Jobs over the catalog feed: current events, tagging, search, revisions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeframe.functions.levels import magnitude_level as level_of
from quakeframe.functions.parsing import nan_to_null
from quakeframe.functions.timeparts import month_start
from quakeframe.operators import quality, stats, tagging
from quakeframe.operators.cleaning import in_magnitude
from quakeframe.operators.search import search
from quakeframe.plans.common import boxes, current, table
from quakeframe.plans.history import LEVEL_SQL
from quakeframe.session import materialize
from quakeframe.sources.catalog import current_catalog, distinct_versions

_TAG_COLS = ["event_id", "datetime", "latitude", "longitude", "depth", "magnitude"]


def event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event with the time it was valid, retractions included.

    A version is valid from its publication until the event's next one. Repeated deliveries are one version.
    """
    versions = distinct_versions(table(spark, tables_dir, "catalog_events"))
    by_time = Window.partitionBy("event_id").orderBy("updated")
    history = versions.withColumn("valid_to", F.lead("updated").over(by_time)).withColumnRenamed("updated", "valid_from")
    current_version = F.col("valid_to").isNull() & (F.col("status") != "deleted")
    return history.select(*[c for c in history.columns if c not in ("valid_from", "valid_to")], "valid_from", "valid_to",
                          current_version.alias("is_current"))


EVENT_HISTORY_SQL = """
SELECT * EXCLUDE (updated), updated AS valid_from, lead(updated) OVER v AS valid_to,
  lead(updated) OVER v IS NULL AND status <> 'deleted' AS is_current
FROM (SELECT DISTINCT ON (event_id, updated) * FROM catalog_events)
WINDOW v AS (PARTITION BY event_id ORDER BY updated)"""


def catalog_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2023-07-01 00:00:00") -> DataFrame:
    """The catalog as it stood at ``as_of``: newest version published by then, retractions removed."""
    return current(spark, tables_dir, as_of)


def magnitude_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current event with its magnitude band."""
    cur = current(spark, tables_dir, columns=["event_id", "magnitude"])
    m = nan_to_null("magnitude")
    return cur.select("event_id", m.alias("magnitude"), level_of(m).alias("level"))


def _tagged_current(spark, tables_dir, extra: list[str] | None = None) -> DataFrame:
    cur = current(spark, tables_dir, columns=_TAG_COLS + (extra or []))
    tagged = tagging.tag_country(cur, boxes(spark, tables_dir))
    return tagged.withColumns({"depth": nan_to_null("depth"), "magnitude": nan_to_null("magnitude")})


def tag_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events with every country whose box contains them."""
    return _tagged_current(spark, tables_dir).select(
        "event_id", "country", "datetime", "latitude", "longitude", "depth", "magnitude")


def untagged_events(spark: SparkSession, tables_dir: str, lo: float = 3.0, hi: float = 10.0) -> DataFrame:
    """Current events in the loaded magnitude range that lie in no box."""
    cols = ["event_id", "datetime", "latitude", "longitude", "magnitude"]
    cur = in_magnitude(current(spark, tables_dir, columns=cols), lo, hi)
    return tagging.untagged(cur, boxes(spark, tables_dir)).select(
        "event_id", "datetime", "latitude", "longitude", "magnitude")


def overlap_events(spark: SparkSession, tables_dir: str, lo: float = 3.0, hi: float = 10.0) -> DataFrame:
    """Events in the loaded range counted under several countries."""
    cur = in_magnitude(current(spark, tables_dir, columns=_TAG_COLS), lo, hi)
    return tagging.overlap_events(tagging.tag_country(cur, boxes(spark, tables_dir)))


def search_events(
    spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2024-01-01",
    sw_lat: float = 33.0, sw_lon: float = 135.0, ne_lat: float = 44.5, ne_lon: float = 146.0,
    min_mag: float = 3.0, max_mag: float = 10.0,
) -> DataFrame:
    """Time, rectangle and magnitude search over the current catalog.

    The scan first picks events with any version that matches. Only their versions are then compared, and
    an event whose newest version moved out of the search is left out.
    """
    catalog = table(spark, tables_dir, "catalog_events")

    def matching(rows: DataFrame) -> DataFrame:
        return search(rows, start, end, min_mag, max_mag, (sw_lat, sw_lon), (ne_lat, ne_lon))

    # Written once, so Spark knows how few they are and joins them without shuffling the feed.
    candidates = materialize(matching(catalog).select("event_id").distinct(), "search")
    return matching(current_catalog(catalog.join(candidates, "event_id", "left_semi")))


def largest_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k strongest current events worldwide (ties by event_id)."""
    cols = ["event_id", "datetime", "magnitude", "location"]
    cur = current(spark, tables_dir, columns=cols).filter(nan_to_null("magnitude").isNotNull())
    top = cur.orderBy(F.col("magnitude").desc(), F.col("event_id").asc()).limit(k)
    w = Window.orderBy(F.col("magnitude").desc(), F.col("event_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_id", "datetime", "magnitude",
                      "location")


def magnitude_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Magnitude-frequency distribution in 0.1 bins with counts at or above each bin."""
    return stats.magnitude_bins(current(spark, tables_dir, columns=["event_id", "magnitude"]))


def depth_magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current events per 10 km depth band and magnitude level."""
    cur = current(spark, tables_dir, columns=["event_id", "depth", "magnitude"]).filter(
        nan_to_null("depth").isNotNull())
    return cur.groupBy(
        (F.floor(F.col("depth") / 10) * 10).cast("int").alias("depth_bin_km"),
        level_of("magnitude").alias("level"),
    ).agg(F.count("*").alias("events"))


def b_value_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gutenberg-Richter b-value per country above magnitude 3 (at least 50 events)."""
    return stats.b_values(_tagged_current(spark, tables_dir), "country")


def significance_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the least-squares line of significance on magnitude and its r2."""
    tagged = _tagged_current(spark, tables_dir, ["significance"])
    rows = tagged.filter(F.col("magnitude").isNotNull() & F.col("significance").isNotNull())
    return stats.linear_fit(rows, "country", "magnitude", "significance", min_rows=3)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-column nulls and NaNs of the catalog feed."""
    return quality.null_profile(table(spark, tables_dir, "catalog_events"))


def duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully duplicated rows in the catalog feed and in landed history."""
    return quality.duplicate_counts(table(spark, tables_dir, "catalog_events"), "catalog_events").unionByName(
        quality.duplicate_counts(table(spark, tables_dir, "landed_events"), "landed_events"))


def revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with two or more versions: count, first and last magnitude, retraction."""
    feed = table(spark, tables_dir, "catalog_events").select(
        "event_id", "updated", nan_to_null("magnitude").alias("magnitude"), "status")
    per_event = feed.groupBy("event_id").agg(
        F.count_distinct("updated").alias("versions"),
        F.min(F.struct("updated", "magnitude")).alias("_first"),
        F.max(F.struct("updated", "magnitude", "status")).alias("_last"),
    )
    return per_event.filter(F.col("versions") >= 2).select(
        "event_id", "versions", F.col("_first.updated").alias("first_updated"),
        F.col("_last.updated").alias("last_updated"), F.col("_first.magnitude").alias("mag_first"),
        F.col("_last.magnitude").alias("mag_last"), (F.col("_last.status") == "deleted").alias("deleted"),
    )


def delivery_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late versions arrive after the event, per event month."""
    versions = distinct_versions(table(spark, tables_dir, "catalog_events").select("event_id", "updated", "datetime"))
    lag = F.timestamp_diff("MICROSECOND", F.col("datetime"), F.col("updated"))
    day = 86_400 * 1_000_000
    return versions.groupBy(month_start(F.to_date("datetime")).alias("month")).agg(
        F.count("*").alias("versions"),
        F.count_if(lag > day).alias("late_1d"),
        F.count_if(lag > 30 * day).alias("late_30d"),
        (F.max(lag) / 3.6e9).alias("max_lag_hours"),
    )



def completeness_magnitude(spark: SparkSession, tables_dir: str, min_rows: int = 50) -> DataFrame:
    """Magnitude of completeness per country by maximum curvature.

    Over the tagged current events, magnitudes are binned to 0.1 and Mc is the
    bin holding the most events (the lowest such bin on ties); countries with
    fewer than ``min_rows`` events with a magnitude are left out.
    """
    tagged = _tagged_current(spark, tables_dir).filter(F.col("magnitude").isNotNull())
    binned = tagged.select("country", F.floor(F.round(F.col("magnitude") * 10, 6)).cast("bigint").alias("bin"))
    counts = binned.groupBy("country", "bin").agg(F.count("*").alias("k"))
    best = F.max(F.struct(F.col("k"), (-F.col("bin")).alias("nb")))
    per = counts.groupBy("country").agg(F.sum("k").alias("n"), best.alias("_b"))
    return per.filter(F.col("n") >= min_rows).select(
        "country", "n", (-F.col("_b.nb") / 10.0).alias("mc"), F.col("_b.k").alias("events_at_mc"))

# Reference SQL (DuckDB dialect) over catalog_events, country_boxes and landed_events views.

CURRENT_SQL = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) AS rn FROM catalog_events
  ) WHERE rn = 1 AND status <> 'deleted'
)"""
_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
IN_BOX_SQL = """(e.latitude BETWEEN b.sw_lat AND b.ne_lat AND (
  (b.sw_lon <= b.ne_lon AND e.longitude BETWEEN b.sw_lon AND b.ne_lon)
  OR (b.sw_lon > b.ne_lon AND (e.longitude >= b.sw_lon OR e.longitude <= b.ne_lon))))"""
_IN_RANGE = "magnitude BETWEEN 3 AND 10 AND NOT isnan(magnitude)"

CATALOG_AS_OF_SQL = CURRENT_SQL.replace("FROM catalog_events", "FROM catalog_events WHERE updated <= TIMESTAMP '2023-07-01 00:00:00'")
CATALOG_AS_OF_SQL = f"WITH {CATALOG_AS_OF_SQL} SELECT * FROM cur"
MAGNITUDE_LEVEL_SQL = (
    f"WITH {CURRENT_SQL}, m AS (SELECT event_id, {_NN.format(c='magnitude')} AS magnitude FROM cur) "
    f"SELECT event_id, magnitude, {LEVEL_SQL.format(m='magnitude')} AS level FROM m"
)
TAG_COUNTRY_SQL = (
    f"WITH {CURRENT_SQL} SELECT e.event_id, b.country, e.datetime, e.latitude, e.longitude, "
    f"{_NN.format(c='e.depth')} AS depth, {_NN.format(c='e.magnitude')} AS magnitude "
    f"FROM cur e JOIN country_boxes b ON {IN_BOX_SQL}"
)
UNTAGGED_EVENTS_SQL = (
    f"WITH {CURRENT_SQL} SELECT event_id, datetime, latitude, longitude, magnitude FROM cur e "
    f"WHERE {_IN_RANGE} AND NOT EXISTS (SELECT 1 FROM country_boxes b WHERE {IN_BOX_SQL})"
)
OVERLAP_EVENTS_SQL = (
    f"WITH {CURRENT_SQL}, t AS (SELECT e.event_id, b.country FROM cur e JOIN country_boxes b ON {IN_BOX_SQL} "
    f"WHERE e.{_IN_RANGE}) SELECT event_id, list_sort(list(DISTINCT country)) AS countries, "
    "CAST(count(DISTINCT country) AS INT) AS n_countries FROM t GROUP BY 1 HAVING count(DISTINCT country) >= 2"
)
SEARCH_EVENTS_SQL = (
    f"WITH {CURRENT_SQL} SELECT * FROM cur WHERE datetime >= TIMESTAMP '2023-01-01' AND datetime < TIMESTAMP "
    "'2024-01-01' AND magnitude BETWEEN 3 AND 10 AND NOT isnan(magnitude) AND latitude BETWEEN 33 AND 44.5 "
    "AND longitude BETWEEN 135 AND 146"
)
LARGEST_EVENTS_SQL = (
    f"WITH {CURRENT_SQL} SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, event_id) AS INT) AS rank, "
    "event_id, datetime, magnitude, location FROM cur WHERE magnitude IS NOT NULL AND NOT isnan(magnitude) "
    "ORDER BY rank LIMIT 10"
)
MAGNITUDE_FREQUENCY_SQL = (
    f"WITH {CURRENT_SQL}, b AS (SELECT CAST(floor(round(magnitude * 10, 6)) AS BIGINT) AS bin FROM cur "
    "WHERE magnitude IS NOT NULL AND NOT isnan(magnitude)), c AS (SELECT bin, count(*) AS events FROM b GROUP BY 1) "
    "SELECT bin / 10.0 AS bin_low, events, CAST(sum(events) OVER (ORDER BY bin DESC) AS BIGINT) AS cumulative FROM c"
)
DEPTH_MAGNITUDE_HISTOGRAM_SQL = (
    f"WITH {CURRENT_SQL}, m AS (SELECT depth, {_NN.format(c='magnitude')} AS magnitude FROM cur "
    "WHERE depth IS NOT NULL AND NOT isnan(depth)) SELECT CAST(10 * floor(depth / 10) AS INT) AS depth_bin_km, "
    f"{LEVEL_SQL.format(m='magnitude')} AS level, count(*) AS events FROM m GROUP BY 1, 2"
)
_TAGGED_CUR = (
    f"{CURRENT_SQL}, t AS (SELECT b.country, {_NN.format(c='e.magnitude')} AS magnitude, e.significance "
    f"FROM cur e JOIN country_boxes b ON {IN_BOX_SQL})"
)
B_VALUE_BY_COUNTRY_SQL = (
    f"WITH {_TAGGED_CUR} SELECT country, count(*) AS n, avg(magnitude) AS mean_mag, "
    "log10(exp(1)) / (avg(magnitude) - 2.95) AS b_value FROM t WHERE magnitude >= 3.0 GROUP BY 1 HAVING count(*) >= 50"
)
SIGNIFICANCE_FIT_SQL = (
    f"WITH {_TAGGED_CUR}, r AS (SELECT * FROM t WHERE magnitude IS NOT NULL AND significance IS NOT NULL) "
    "SELECT country, count(*) AS n, CASE WHEN var_pop(magnitude) > 0 THEN covar_pop(significance, magnitude) / "
    "var_pop(magnitude) END AS slope, avg(significance) - CASE WHEN var_pop(magnitude) > 0 THEN "
    "covar_pop(significance, magnitude) / var_pop(magnitude) END * avg(magnitude) AS intercept, "
    "CASE WHEN var_pop(magnitude) > 0 AND var_pop(significance) > 0 THEN pow(covar_pop(significance, magnitude), 2) "
    "/ (var_pop(magnitude) * var_pop(significance)) END AS r2 FROM r GROUP BY 1 HAVING count(*) >= 3"
)
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in ("latitude", "longitude", "depth", "magnitude") else "0")
    + " AS nans FROM catalog_events"
    for c in ["event_id", "datetime", "location", "latitude", "longitude", "depth", "magnitude", "significance",
              "alert", "url", "eventtype", "net", "magtype", "status", "updated"]
)
DUPLICATE_CHECK_SQL = """
WITH c AS (SELECT 'catalog_events' AS table_name, (SELECT count(*) FROM catalog_events) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_events)) AS distinct_rows
UNION ALL SELECT 'landed_events', (SELECT count(*) FROM landed_events),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_events)))
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM c"""
REVISION_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT event_id, updated, CASE WHEN isnan(magnitude) THEN NULL ELSE magnitude END AS magnitude,
  status FROM catalog_events),
s AS (SELECT event_id, count(*) AS versions, min(updated) AS first_updated, max(updated) AS last_updated,
  arg_min(magnitude, updated) AS a, arg_max(status, updated) AS st FROM v GROUP BY 1 HAVING count(*) >= 2)
SELECT s.event_id, versions, first_updated, last_updated, f.magnitude AS mag_first, l.magnitude AS mag_last,
  l.status = 'deleted' AS deleted
FROM s JOIN v f ON f.event_id = s.event_id AND f.updated = s.first_updated
JOIN v l ON l.event_id = s.event_id AND l.updated = s.last_updated"""
DELIVERY_LAG_STATS_SQL = """
WITH v AS (SELECT DISTINCT event_id, updated, datetime FROM catalog_events),
l AS (SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, epoch_us(updated) - epoch_us(datetime) AS lag FROM v)
SELECT month, count(*) AS versions, count(*) FILTER (WHERE lag > 86400000000) AS late_1d,
  count(*) FILTER (WHERE lag > 30 * 86400000000) AS late_30d, max(lag) / 3.6e9 AS max_lag_hours FROM l GROUP BY 1"""

COMPLETENESS_MAGNITUDE_SQL = (
    f"WITH {_TAGGED_CUR}, b AS (SELECT country, CAST(floor(round(magnitude * 10, 6)) AS BIGINT) AS bin FROM t "
    "WHERE magnitude IS NOT NULL), c AS (SELECT country, bin, count(*) AS k FROM b GROUP BY 1, 2), "
    "r AS (SELECT country, bin, k, sum(k) OVER (PARTITION BY country) AS n, row_number() OVER (PARTITION BY "
    "country ORDER BY k DESC, bin) AS rn FROM c) SELECT country, CAST(n AS BIGINT) AS n, bin / 10.0 AS mc, "
    "k AS events_at_mc FROM r WHERE rn = 1 AND n >= 50"
)
