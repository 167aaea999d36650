"""UTC hour, day and week expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp_col) / 3600) * 3600)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86400).cast("int")
    )


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp_col), "week")


def in_date_range(
    timestamp_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a timestamp is in ``[start_date, end_date)``. Either bound may be ``None``.

    The column is compared directly so that predicate pushdown can skip files outside the range.
    """
    predicate = F.lit(True)
    if start_date:
        predicate &= F.col(timestamp_col) >= datetime(
            start_date.year, start_date.month, start_date.day, tzinfo=UTC
        )
    if end_date:
        predicate &= F.col(timestamp_col) < datetime(
            end_date.year, end_date.month, end_date.day, tzinfo=UTC
        )
    return predicate
