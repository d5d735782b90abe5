"""Parsing of landed text and normalisation of missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent numeral: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of one to six digits.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Texts that older landed files use for a missing value.
PLACEHOLDERS = ["None", "nan", ""]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and bands treat it as missing."""
    c = _c(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed decimal or exponent numeral as a double; anything else is NULL."""
    t = F.trim(_c(c))
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def parse_integral(c: Column | str) -> Column:
    """Like ``parse_decimal`` but NULL unless the value is a whole number."""
    d = parse_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_datetime(c: Column | str) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' text as TIMESTAMP_NTZ, else NULL.

    The pattern check runs first; ``try_cast`` then rejects impossible calendar
    values such as 30 February. The cast does not depend on the session zone.
    """
    t = _c(c)
    return F.when(t.rlike(DATETIME_PATTERN), t.try_cast("timestamp_ntz"))


def placeholder_to_null(c: Column | str) -> Column:
    """The texts 'None', 'nan' and '' become NULL; other text is kept exactly."""
    c = _c(c)
    return F.when(~c.isin(PLACEHOLDERS), c)
