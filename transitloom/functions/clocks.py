"""Expressions for service dates and GTFS times (``HH:MM:SS`` from the start of the service date).

The hour can exceed 23, so GTFS times are never parsed as timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lpad

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# Exclusive upper bound in seconds, since a valid time has at most three hour digits.
TIME_LIMIT_SECS = 1_000 * SECONDS_PER_HOUR

_VALID_TIME_PATTERN = r"\A[0-9]{2,3}:[0-5][0-9]:[0-5][0-9]\z"


def to_date(col_name: str) -> Column:
    """Parse a ``YYYYMMDD`` string as a date. Invalid dates and year 0000 become null."""
    iso_date = f"concat_ws('-', left({col_name}, 4), substr({col_name}, 5, 2), right({col_name}, 2))"
    return expr(
        rf"if({col_name} RLIKE r'\A(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS DATE), NULL)"
    )


def time_to_seconds(col_name: str) -> Column:
    """Convert a cleaned GTFS time to seconds. Malformed times become null."""
    return expr(f"""
        CASE WHEN {col_name} RLIKE r'{_VALID_TIME_PATTERN}'
             THEN bigint(substring_index({col_name}, ':', 1)) * {SECONDS_PER_HOUR}
                  + bigint(substr({col_name}, -5, 2)) * 60 + bigint(substr({col_name}, -2, 2)) END
    """)


def hour_of_day(secs: str) -> Column:
    """Return the wall-clock hour, from 0 to 23."""
    return expr(f"{secs} DIV {SECONDS_PER_HOUR} % 24")


def format_time_of_day(secs: str) -> Column:
    """Format seconds as a wall-clock ``HH:MM:SS`` string, wrapping at 24:00:00."""
    parts = (hour_of_day(secs), expr(f"{secs} DIV 60 % 60"), expr(f"{secs} % 60"))
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def time_bucket(secs: str) -> str:
    """Return SQL for a time's 10-minute bucket, used as a join key to speed up range joins."""
    return f"floor(({secs}) / 600)"


def seconds_to_minutes(total_secs: str, count: str = "1") -> Column:
    """Return ``total_secs / count`` in minutes, rounded half away from zero to one decimal.

    Both arguments are SQL expressions. Integer division avoids floating-point error on ties such
    as 10.15.
    """
    rounding_offset = f"if({total_secs} < 0, -3, 3) * {count}"
    tenths = f"(CAST({total_secs} AS DECIMAL(37, 0)) + {rounding_offset}) DIV nullif(6 * {count}, 0)"
    return expr(f"({tenths}) / 10D")
