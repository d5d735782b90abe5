"""A small log of finished work items (months, batches) for resumable jobs.

Each finished item is appended as its own Parquet file, so recording never
rewrites earlier entries and a job stopped half-way keeps what it finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from quakeframe.session import read_or_empty

LOG_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])


def finished_items(spark: SparkSession, log_dir: str) -> set[str]:
    """Items already recorded as finished (the log holds one row per item, never data)."""
    return {r["item"] for r in read_or_empty(spark, log_dir, LOG_SCHEMA).select("item").distinct().collect()}


def record_finished(spark: SparkSession, log_dir: str, items: dict[str, int]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(k, int(v), now) for k, v in sorted(items.items())]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_dir)
