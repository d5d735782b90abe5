"""Landed raw-zone history: typed detail rows and quarantine of bad rows.

Landed files keep every value as text. Parsing is strict and never fails a
batch: a malformed number becomes NULL, a row whose datetime does not parse is
dropped (and reported by :func:`quarantine`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeframe.functions.levels import magnitude_level
from quakeframe.functions.parsing import (
    parse_datetime, parse_decimal, parse_integral, placeholder_to_null,
)
from quakeframe.functions.timeparts import month_text, time_of_day, year_text
from quakeframe.schemas import CLEAN_COLUMNS, DETAIL_COLUMNS, LANDED_COLUMNS


def typed_rows(landed: DataFrame) -> DataFrame:
    """Parse landed text into the clean columns (before deduplication)."""
    ts = parse_datetime("datetime")
    typed = landed.select(
        F.col("event_id"),
        ts.alias("datetime"),
        placeholder_to_null("location").alias("location"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("depth").alias("depth"),
        parse_decimal("magnitude").alias("magnitude"),
        parse_integral("significance").alias("significance"),
        placeholder_to_null("alert").alias("alert"),
        F.col("country"),
    ).filter(F.col("datetime").isNotNull())
    return typed.select(
        *[c for c in typed.columns],
        F.to_date("datetime").alias("date"),
        time_of_day("datetime").alias("timestamp"),
        magnitude_level("magnitude").alias("level"),
    ).select(*CLEAN_COLUMNS)


def with_year_month(clean: DataFrame) -> DataFrame:
    """Add the zero-padded ``year`` and ``month`` texts of ``date``."""
    return clean.withColumns({"year": year_text("date"), "month": month_text("date")})


def event_detail(landed: DataFrame) -> DataFrame:
    """The detail table: typed rows with year and month, identical rows collapsed.

    A month landed twice therefore counts once, while an event tagged with
    several countries keeps one row per country.
    """
    return with_year_month(typed_rows(landed)).select(*DETAIL_COLUMNS).dropDuplicates()


def quarantine(landed: DataFrame) -> DataFrame:
    """Rows that fail validation, unchanged, with the first failing check as ``reason``.

    Checks in order: 'datetime' (text not in the landed format or impossible),
    'date' (date text differs from datetime's date), 'number' (a non-empty number, blanks
    included, that does not parse, or a non-integral significance), 'range' (coordinates
    outside the globe), 'file' (the object key's year and month differ from the
    datetime's).
    """
    ts = parse_datetime("datetime")

    def bad_number(c: str, integral: bool = False):
        present = F.col(c) != ""
        parsed = parse_integral(c) if integral else parse_decimal(c)
        return present & parsed.isNull()

    number_bad = (
        bad_number("latitude") | bad_number("longitude") | bad_number("depth")
        | bad_number("magnitude") | bad_number("significance", integral=True)
    )
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    range_bad = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    key_year = F.regexp_extract("object_key", r"eq_events_([0-9]{4})_([0-9]{2})\.csv$", 1)
    key_month = F.regexp_extract("object_key", r"eq_events_([0-9]{4})_([0-9]{2})\.csv$", 2)
    file_bad = F.coalesce(F.concat_ws("-", key_year, key_month) != F.date_format(F.to_date(ts), "yyyy-MM"), F.lit(True))
    reason = (
        F.when(ts.isNull(), "datetime")
        .when(F.coalesce(F.col("date") != F.to_date(ts).cast("string"), F.lit(True)), "date")
        .when(F.coalesce(number_bad, F.lit(False)), "number")
        .when(F.coalesce(range_bad, F.lit(False)), "range")
        .when(file_bad, "file")
    )
    return landed.select(*LANDED_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


__all__ = ["event_detail", "quarantine", "typed_rows", "with_year_month"]
