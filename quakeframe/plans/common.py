"""Inputs shared by many jobs, each read with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeframe.session import use_utc
from quakeframe.sources.catalog import current_catalog
from quakeframe.sources.landed import event_detail
from quakeframe.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the detail table over all landed history."""
    return event_detail(table(spark, tables_dir, "landed_events"))


def current(spark: SparkSession, tables_dir: str, as_of=None, columns: list[str] | None = None) -> DataFrame:
    """The current catalog (newest version per event, retractions removed), limited to ``columns``."""
    return current_catalog(table(spark, tables_dir, "catalog_events"), as_of, columns)


def boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "country_boxes")
