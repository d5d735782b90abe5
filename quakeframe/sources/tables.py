"""Read the project's Parquet tables from a folder, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeframe.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (for example ``catalog_events``) stored under ``tables_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
