"""UTC date and time parts, computed from epoch time so that they are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


MICROS_PER_HOUR = to_micros(timedelta(hours=1))
MICROS_PER_DAY = to_micros(timedelta(days=1))


def floor_to_multiple(value: str, step: int) -> str:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return f"({value} - pmod({value}, {step}L))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    midnight = floor_to_multiple(f"unix_micros({timestamp})", MICROS_PER_DAY)
    return f"date_from_unix_date(int({midnight} div {MICROS_PER_DAY}L))"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        f"int(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}L) div {MICROS_PER_HOUR}L)"
    )


def utc_month_start(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"
