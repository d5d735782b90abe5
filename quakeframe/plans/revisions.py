"""Batch upserts of catalog deliveries into the table of current events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeframe.plans.catalog import CURRENT_SQL
from quakeframe.plans.common import table
from quakeframe.session import new_run_dir
from quakeframe.sinks.runlog import finished_items, record_finished
from quakeframe.sinks.upserts import CurrentEvents


def merge_revisions(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                    batch_format: str = "yyyy-MM", batches_per_job: int = 24) -> DataFrame:
    """Apply the feed in batches (default: one per calendar month of ``updated``) and return the current events.

    Batches are written side by side, ``batches_per_job`` at a time, and recorded once they are stored. A restart goes
    on with the next batch, and applying a batch again changes nothing. Retracted events are left out.
    """
    state_root = state_root or new_run_dir(spark, "current-events")
    feed = table(spark, tables_dir, "catalog_events")
    batch = F.date_format("updated", batch_format)
    # One row per batch: a few dozen calendar periods.
    periods = feed.groupBy(batch.alias("key")).agg(F.min("updated").alias("first"), F.max("updated").alias("last")).where("key IS NOT NULL")
    done, current = finished_items(spark, f"{state_root}/applied"), CurrentEvents(spark, state_root)
    todo = [p for p in periods.orderBy("key").collect() if p["key"] not in done]
    for i in range(0, len(todo), batches_per_job):
        part = todo[i:i + batches_per_job]
        # The range of publication times reaches the scan, which then skips other periods' row groups.
        first, last = min(p["first"] for p in part), max(p["last"] for p in part)
        rows = feed.filter(F.col("updated").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
        current.add(rows.withColumn("_batch", batch).filter(F.col("_batch").isin([p["key"] for p in part])))
        record_finished(spark, f"{state_root}/applied", {p["key"]: 0 for p in part})
    return current.read()


# Reference SQL (DuckDB dialect): the merged table equals the current catalog.

MERGE_REVISIONS_SQL = f"WITH {CURRENT_SQL} SELECT * FROM cur"
