"""Date and time parts, period starts, batch windows and object keys.

All of these work on zone-less timestamps (TIMESTAMP_NTZ) and dates, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(ts: Column | str) -> Column:
    """Time of day as 'HH:mm:ss.SSSSSS', always with six fractional digits."""
    ts = _c(ts)
    # Seconds with fraction as DECIMAL(8,6), turned into whole microseconds.
    micros = (F.extract(F.lit("SECOND"), ts) * 1000000).cast("int")
    return F.format_string(
        "%02d:%02d:%02d.%06d", F.hour(ts), F.minute(ts), (micros / 1000000).cast("int"), micros % 1000000
    )


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_c(d), "week")


def month_start(d: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(_c(d), "month")


def year_text(d: Column | str) -> Column:
    return F.date_format(_c(d), "yyyy")


def month_text(d: Column | str) -> Column:
    return F.date_format(_c(d), "MM")


def window_end(execution: Column | str) -> Column:
    """End of a run's window (exclusive): midnight at the start of the run's day."""
    return F.to_date(_c(execution)).cast("timestamp_ntz")


def window_start(execution: Column | str) -> Column:
    """Start of a run's window: first day of the month holding the day before the end.

    A run on 1 March covers February; a run on 15 March covers 1 to 14 March.
    """
    return F.trunc(F.date_sub(F.to_date(_c(execution)), 1), "month").cast("timestamp_ntz")


def object_key(year: Column | str, month: Column | str) -> Column:
    """Raw-zone object key 'raw/eq_events_YYYY/eq_events_YYYY_MM.csv'."""
    y, m = _c(year), _c(month)
    return F.format_string("raw/eq_events_%s/eq_events_%s_%s.csv", y, y, m)
