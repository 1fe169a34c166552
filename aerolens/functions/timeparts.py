"""Calendar parts and elapsed times of UTC timestamps.

All functions assume the session time zone is UTC (see ``aerolens.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_floor_sql(ts: str) -> str:
    """The timestamp truncated to its hour."""
    return f"date_trunc('HOUR', {ts})"


def hour_of_day_sql(ts: str) -> str:
    return f"CAST(hour({ts}) AS BIGINT)"


def day_of_week_sql(ts: str) -> str:
    """1 for Sunday to 7 for Saturday."""
    return f"CAST(dayofweek({ts}) AS BIGINT)"


def day_of_week(ts: str) -> Column:
    return F.expr(day_of_week_sql(ts))


def elapsed_minutes_sql(start: str, end: str) -> str:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return f"timestampdiff(MINUTE, {start}, {end})"


def elapsed_minutes(start: str, end: str) -> Column:
    return F.expr(elapsed_minutes_sql(start, end))


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; negative when end is earlier."""
    return f"timestampdiff(SECOND, {start}, {end})"


def elapsed_seconds(start: str, end: str) -> Column:
    return F.expr(elapsed_seconds_sql(start, end))


def week_start_sql(d: str) -> str:
    """The Monday on or before a date."""
    return f"date_sub({d}, (dayofweek({d}) + 5) % 7)"


def week_start(d: str) -> Column:
    return F.expr(week_start_sql(d))
