"""Structured Streaming jobs: continuous ingest, deduplication, upserts and rollups.

Every job reads deliveries with an explicit schema, keeps its progress in a
checkpoint under the shared folder and can be stopped and restarted: each
micro-batch is written idempotently, so a batch replayed after a failure
neither loses nor repeats rows.
"""
