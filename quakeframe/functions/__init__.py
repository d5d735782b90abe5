"""Column expressions shared by batch and streaming jobs."""

from quakeframe.functions.geo import great_circle_km, in_box
from quakeframe.functions.levels import LEVELS, magnitude_level
from quakeframe.functions.parsing import nan_to_null, parse_decimal, parse_integral, parse_datetime, placeholder_to_null
from quakeframe.functions.timeparts import (
    month_start, object_key, time_of_day, week_start, window_end, window_start, year_text, month_text,
)

__all__ = [
    "LEVELS", "great_circle_km", "in_box", "magnitude_level", "month_start", "month_text",
    "nan_to_null", "object_key", "parse_datetime", "parse_decimal", "parse_integral",
    "placeholder_to_null", "time_of_day", "week_start", "window_end", "window_start", "year_text",
]
