"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone and give incorrect
results around daylight-saving transitions, so these helpers use only casts and intervals.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def timestamp_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def to_epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01 00:00:00."""
    return F.expr(f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)")


def to_time_slot(column: str, slot_seconds: int, offset_seconds: int = 0) -> Column:
    """Return a timestamp's fixed-width time slot index, after adding ``offset_seconds`` to it."""
    return F.floor((to_epoch_seconds(column) + offset_seconds) / slot_seconds)


def to_day(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.expr(f"CAST({column} AS DATE)")


def truncate_to_day(column: str) -> Column:
    """Return the start-of-day timestamp for a date or timestamp."""
    return F.expr(f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ)")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(column) + F.expr(f"make_dt_interval(0, hour({column}))")


def truncate_to_second(column: str) -> Column:
    """Drop fractional seconds without rounding, so a timestamp never rolls over to the next day."""
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) % 1)"
    )
