"""Corpus tables as the operators of this subpackage read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeframe.sources.tables import table_path


def corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``embeddings``, ``pages``, ``conversations``) under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
