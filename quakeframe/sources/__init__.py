"""Readers with explicit schemas, and the derived inputs most jobs start from."""

from quakeframe.sources.tables import read_table

__all__ = ["read_table"]
