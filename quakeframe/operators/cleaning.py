"""The cleaning step of a tagged batch.

Typed columns with NaN as NULL, the date and time of day of ``datetime``, the
magnitude band, ``url``/``eventtype`` (and feed bookkeeping) dropped, and
identical rows removed. Text is kept exactly; nothing is trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeframe.functions.levels import magnitude_level
from quakeframe.functions.parsing import nan_to_null
from quakeframe.functions.timeparts import time_of_day
from quakeframe.schemas import CLEAN_COLUMNS

_DOUBLES = ["latitude", "longitude", "depth", "magnitude"]


def clean_columns(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 13 clean columns of each tagged row, without deduplication.

    ``keep`` names extra leading columns (such as a run id) carried through unchanged.
    """
    base = tagged.select(
        *[F.col(k) for k in keep],
        F.col("event_id").cast("string"),
        F.col("datetime").cast("timestamp_ntz"),
        F.col("location").cast("string"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in _DOUBLES],
        F.col("significance").cast("bigint"),
        F.col("alert").cast("string"),
        F.col("country").cast("string"),
    )
    return base.withColumns({
        "date": F.to_date("datetime"),
        "timestamp": time_of_day("datetime"),
        "level": magnitude_level("magnitude"),
    }).select(*keep, *CLEAN_COLUMNS)


def clean(tagged: DataFrame) -> DataFrame:
    """Clean a tagged batch: typed columns, date parts and level, identical rows collapsed."""
    return clean_columns(tagged).dropDuplicates()


def in_magnitude(df: DataFrame, lo: float = 3.0, hi: float = 10.0, col: str = "magnitude") -> DataFrame:
    """Keep lo <= magnitude <= hi; NULL and NaN fail."""
    m = nan_to_null(F.col(col))
    return df.filter(m.between(F.lit(lo), F.lit(hi)))
