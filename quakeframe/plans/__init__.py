"""Whole jobs. Every public job takes ``(spark, tables_dir)`` plus keyword parameters.

``tables_dir`` is a folder holding the project's Parquet tables
(``catalog_events``, ``country_boxes``, ``landed_events``, ``catalog_responses``,
``ingest_runs``).
"""
