"""Reductions from the (event, country) grain to one row per event.

An event in overlapping boxes is landed once per country, so figures that span
countries must first reduce to one row per ``event_id``. The representative row
is the one with the smallest country in binary order (ties broken by the other
values, so the choice is deterministic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_event(rows: DataFrame, key: str = "event_id", by: str = "country") -> DataFrame:
    """Keep per ``key`` the row with the smallest ``by``; one aggregation, no join back."""
    cols = rows.columns
    rest = [c for c in cols if c not in (key, by)]
    pick = F.min(F.struct(F.col(by).alias(by), *[F.col(c) for c in rest])).alias("_r")
    return rows.groupBy(key).agg(pick).select(key, *[F.col(f"_r.{c}").alias(c) for c in [by] + rest]).select(*cols)


def in_period(rows: DataFrame, start, end, col: str = "date") -> DataFrame:
    """Keep start <= date < end."""
    return rows.filter((F.col(col) >= F.lit(start).cast("date")) & (F.col(col) < F.lit(end).cast("date")))
