"""Catalog versions: the current catalog and the catalog as of a past moment.

The feed delivers several versions of an event, keyed by ``updated``; copies of
a version are identical rows. The newest version per ``event_id`` wins, and an
event whose newest version is a retraction (status 'deleted') is left out.

The newest version is found with one aggregation keyed by ``event_id``: the
maximum of a struct that leads with ``updated``. It shuffles each version once,
keeps one row per event in the aggregation buffer and needs no join back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeframe.schemas import CATALOG_COLUMNS


def latest_versions(catalog: DataFrame, key: str = "event_id", order: str = "updated") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns kept."""
    cols = catalog.columns
    rest = [c for c in cols if c not in (key, order)]
    newest = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_v")
    return (
        catalog.groupBy(key)
        .agg(newest)
        .select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in [order] + rest])
        .select(*cols)
    )


def current_catalog(catalog: DataFrame, as_of: datetime | str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """The catalog's current events, optionally as they stood at ``as_of``.

    ``columns`` limits the output (and so the scan) to what the caller needs;
    the newest-version struct would otherwise keep every column alive.
    """
    if as_of is not None:
        catalog = catalog.filter(F.col("updated") <= F.lit(as_of).cast("timestamp_ntz"))
    wanted = CATALOG_COLUMNS if columns is None else [
        c for c in CATALOG_COLUMNS if c in set(columns) | {"event_id", "updated", "status"}]
    out = columns or CATALOG_COLUMNS
    return latest_versions(catalog.select(*wanted)).filter(F.col("status") != "deleted").select(*out)


def distinct_versions(catalog: DataFrame) -> DataFrame:
    """One row per (event_id, updated): repeated deliveries of a version count once."""
    return latest_versions(catalog.withColumn("_k", F.struct("event_id", "updated")), key="_k").drop("_k")
