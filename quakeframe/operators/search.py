"""Search filters over events: run window, magnitude range and rectangle.

Each is a plain ``filter`` on bare columns against literals, so Catalyst pushes
it to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeframe.functions.geo import in_box
from quakeframe.functions.timeparts import window_end, window_start
from quakeframe.operators.cleaning import in_magnitude


def in_batch_window(df: DataFrame, run_date, col: str = "datetime") -> DataFrame:
    """Keep the events of a run's window: [first of the previous day's month, midnight of the run date)."""
    run = F.lit(run_date).cast("timestamp_ntz")
    return df.filter((F.col(col) >= window_start(run)) & (F.col(col) < window_end(run)))


def in_rectangle(df: DataFrame, sw: tuple[float, float], ne: tuple[float, float]) -> DataFrame:
    """Keep points in a closed rectangle given as (lat, lon) corners; date-line aware."""
    return df.filter(in_box("latitude", "longitude", F.lit(sw[0]), F.lit(sw[1]), F.lit(ne[0]), F.lit(ne[1])))


def search(df: DataFrame, start, end, lo: float, hi: float, sw: tuple[float, float], ne: tuple[float, float]):
    """Time range [start, end), magnitude range and rectangle in one conjunctive filter."""
    t = F.col("datetime")
    timed = df.filter((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))
    return in_magnitude(in_rectangle(timed, sw, ne), lo, hi)
