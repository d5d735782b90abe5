"""Magnitude bands.

Bands are closed below and open above; magnitudes below 1, missing or NaN get
no band (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakeframe.functions.parsing import nan_to_null

# Magnitude band labels with their lower bounds, from weakest to strongest.
LEVEL_BOUNDS = [
    ("micro", 1.0),
    ("minor", 3.0),
    ("light", 4.0),
    ("moderate", 5.0),
    ("strong", 6.0),
    ("major", 7.0),
    ("great", 8.0),
]
LEVELS = [name for name, _ in LEVEL_BOUNDS]


def magnitude_level(magnitude: Column | str) -> Column:
    """Label a magnitude with its band, strongest band tested first."""
    m = nan_to_null(F.col(magnitude) if isinstance(magnitude, str) else magnitude)
    expr = None
    for name, low in reversed(LEVEL_BOUNDS):
        expr = F.when(m >= low, F.lit(name)) if expr is None else expr.when(m >= low, F.lit(name))
    return expr
