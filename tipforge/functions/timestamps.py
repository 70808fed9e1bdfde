"""Helpers for timezone-naive timestamps, independent of the session time zone and DST changes."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literal, quoted

TimestampLike = str | datetime.date | datetime.datetime

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def to_datetime(timestamp: TimestampLike) -> datetime.datetime:
    return datetime.datetime.fromisoformat(str(timestamp))


def timestamp_literal(timestamp: TimestampLike) -> str:
    return literal(to_datetime(timestamp))


def parse_timestamp(column: str) -> Column:
    """Parse strings in exactly the ``YYYY-MM-DD hh:mm:ss`` format; anything else becomes null.

    A plain cast would also accept padded or truncated strings, giving plausible but wrong results.
    """
    quoted_column = quoted(column)
    return F.expr(
        f"try_cast(if({quoted_column} RLIKE {literal(_TIMESTAMP_PATTERN)}, {quoted_column}, NULL) AS timestamp_ntz)"
    )


def minutes_between(start_column: str, end_column: str) -> str:
    """Build SQL for the fractional minutes between two timestamp columns."""
    return f"(double(CAST({quoted(end_column)} - {quoted(start_column)} AS decimal(20, 6))) / 60)"
