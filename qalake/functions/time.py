"""Time and arithmetic expressions with the report semantics.

Day counts are whole 24-hour periods truncated toward zero, computed from the
microsecond difference so that they do not depend on the session zone. Rounding is
half away from zero (``F.round``), never banker's rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_time(text: Column) -> Column:
    """Raw time text to a UTC instant; unparseable text gives NULL. So does a clock time
    without a date, which a cast alone would place on the current day."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]{4}"), text.try_cast("timestamp"))


def month_key(ts: Column) -> Column:
    """The ``YYYY-MM`` text of an instant's UTC month."""
    return F.date_format(ts, "yyyy-MM")


def month_start(key: Column) -> Column:
    """``YYYY-MM`` text to midnight UTC on the first of that month."""
    return key.try_cast("timestamp")


def _truncating_div(diff: Column, unit: int) -> Column:
    # Long remainder keeps the dividend's sign, so this truncates toward zero exactly.
    return ((diff - diff % F.lit(unit)) / F.lit(unit)).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero (may be negative)."""
    return _truncating_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_DAY)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return _truncating_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def tenure_years(first_seen: Column, as_of: Column) -> Column:
    """Whole days from first_seen to as_of, divided by 365 and rounded to a whole year."""
    return F.round(elapsed_days(first_seen, as_of) / F.lit(365.0), 0)


def weekday(ts: Column) -> Column:
    """1 = Sunday to 7 = Saturday, in the session zone (UTC for every job)."""
    return F.dayofweek(ts)


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero, keeping a double."""
    return F.round(col.cast("double"), scale)
