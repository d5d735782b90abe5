"""Jobs around the catalog searches: asking again, finding what was never covered, and loading just that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.operators.intervals import uncovered
from quakeframe.plans.catalog import CURRENT_SQL, IN_BOX_SQL
from quakeframe.plans.common import boxes, table
from quakeframe.plans.ingest import CLEAN_COLUMNS_SQL, country_counts, current_rows
from quakeframe.plans.responses import FETCH_OUTCOMES_SQL
from quakeframe.schemas import DETAIL, DETAIL_COLUMNS
from quakeframe.session import materialize, new_run_dir, read_or_empty
from quakeframe.sinks.files import append_new_rows
from quakeframe.sources import responses as rs
from quakeframe.sources.fetch import SEARCH, SearchService, search_in_rounds, stored_answers

SPAN = ("2019-01-01", "2024-04-01")


def catalog_fetch(spark: SparkSession, tables_dir: str, attempts: int = 3, service: SearchService | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Run every search of the responses table, ask failed ones again, and report how each ended.

    ``service`` answers the searches; by default the stored responses do. The events found are written to
    ``out_dir``/events, each with the country it was searched for, and searches that never succeeded to ``out_dir``/failed.
    """
    stored = table(spark, tables_dir, "catalog_responses")
    out_dir = out_dir or new_run_dir(spark, "searches")
    answers = search_in_rounds(stored.select(*SEARCH).distinct(), service or stored_answers(stored, attempts), attempts)
    rs.flatten(answers).write.mode("overwrite").parquet(f"{out_dir}/events")
    answers.filter("outcome <> 'ok'").select(*SEARCH, "asked").write.mode("overwrite").parquet(f"{out_dir}/failed")
    return answers.select(*SEARCH, "asked", "request_id", "outcome", "features")


def search_coverage_gaps(spark: SparkSession, tables_dir: str, start: str = SPAN[0], end: str = SPAN[1]) -> DataFrame:
    """Per country, the stretches of time that no successful search of the whole magnitude range covers."""
    stored = table(spark, tables_dir, "catalog_responses").filter("minmagnitude <= 3 AND maxmagnitude >= 10")
    covered = rs.fetch_outcomes(stored).filter("outcome = 'ok'")
    return uncovered(boxes(spark, tables_dir), covered, "country", start, end)


def catch_up_load(spark: SparkSession, tables_dir: str, start: str = SPAN[0], end: str = SPAN[1],
                  raw_dir: str | None = None) -> DataFrame:
    """Load the current events of exactly the stretches that no search has covered, and return them.

    They are added to the raw zone under ``raw_dir``, where rows landed earlier stay, and a rerun adds nothing. The rows per
    country and their running total are written beside it.
    """
    raw_dir = raw_dir or new_run_dir(spark, "catch-up") + "/raw"
    gaps = search_coverage_gaps(spark, tables_dir, start, end)
    found = current_rows(spark, tables_dir, F.to_date(F.lit(start)), F.date_add(F.to_date(F.lit(end)), 1))
    # A country's gaps don't overlap, so an event meets one of them at most.
    missing = found.join(gaps, "country").filter("gap_start <= datetime AND datetime < gap_end").select(*DETAIL_COLUMNS)
    rows = materialize(missing, "catch-up")
    append_new_rows(rows, raw_dir)
    country_counts(rows, boxes(spark, tables_dir)).coalesce(1).write.mode("overwrite").parquet(raw_dir.rstrip("/") + "_counts")
    return read_or_empty(spark, raw_dir, DETAIL).select(*DETAIL_COLUMNS).join(rows.select("event_id", "country").distinct(),
                                                                             ["event_id", "country"], "left_semi").select(*DETAIL_COLUMNS)


# Reference SQL (DuckDB dialect) over catalog_responses, country_boxes and catalog_events views.

_KEY = ", ".join(SEARCH)
CATALOG_FETCH_SQL = f"""
WITH o AS ({FETCH_OUTCOMES_SQL}), n AS (
  SELECT r.*, o.outcome, o.features, row_number() OVER (PARTITION BY {', '.join('r.' + c for c in SEARCH)}
    ORDER BY r.requested_at, r.request_id) AS nth FROM catalog_responses r JOIN o USING (request_id)),
s AS (SELECT {_KEY}, least(coalesce(min(nth) FILTER (WHERE outcome = 'ok'), 3), 3) AS asked, count(*) AS answers FROM n GROUP BY ALL)
SELECT {_KEY}, asked, request_id, outcome, features FROM n JOIN s USING ({_KEY}) WHERE nth = least(asked, answers)"""

# Gaps without any running maximum: an uncovered stretch begins where a window ends and lasts to the next window's start.
_GAPS = f"""o AS ({FETCH_OUTCOMES_SQL}), w AS (
  SELECT country, greatest(r.starttime, TIMESTAMP '{SPAN[0]}') AS a, least(r.endtime, TIMESTAMP '{SPAN[1]}') AS b
  FROM catalog_responses r JOIN (SELECT request_id, outcome FROM o) USING (request_id)
  WHERE outcome = 'ok' AND minmagnitude <= 3 AND maxmagnitude >= 10 AND r.endtime > r.starttime),
v AS (SELECT * FROM w WHERE b > a),
p AS (SELECT country, TIMESTAMP '{SPAN[0]}' AS t FROM country_boxes UNION SELECT country, b FROM v WHERE b < TIMESTAMP '{SPAN[1]}'),
gaps AS (SELECT p.country, p.t AS gap_start,
    coalesce((SELECT min(a) FROM v WHERE v.country = p.country AND v.a > p.t), TIMESTAMP '{SPAN[1]}') AS gap_end
  FROM p SEMI JOIN country_boxes b ON b.country = p.country
  WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.country = p.country AND v.a <= p.t AND p.t < v.b))"""
SEARCH_COVERAGE_GAPS_SQL = f"WITH {_GAPS} SELECT * FROM gaps"
CATCH_UP_LOAD_SQL = f"""WITH {_GAPS}, {CURRENT_SQL}
SELECT DISTINCT {CLEAN_COLUMNS_SQL} FROM cur e JOIN country_boxes b ON {IN_BOX_SQL}
JOIN gaps g ON g.country = b.country AND e.datetime >= g.gap_start AND e.datetime < g.gap_end
WHERE e.magnitude BETWEEN 3 AND 10 AND NOT isnan(e.magnitude)"""
