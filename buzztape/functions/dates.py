"""Date and time expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def add_seconds(instant: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)


def calendar_columns(prefix: str, date_col: Column) -> dict[str, Column]:
    """Derive ``<prefix>_date``, ``<prefix>_month`` (first day of the month) and ``<prefix>_year`` from a date."""
    return {
        f"{prefix}_date": date_col,
        f"{prefix}_month": F.trunc(date_col, "month"),
        f"{prefix}_year": F.year(date_col),
    }
