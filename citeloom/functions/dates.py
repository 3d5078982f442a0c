"""Publication date parsing, and UTC formatting that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import regexp_extract_or_null

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def derive_year(date_text: Column) -> Column:
    """Parse the first four characters as a year, or return null if they are not ASCII digits."""
    return regexp_extract_or_null(date_text, r"\A([0-9]{4})").cast("int")


def full_date(date_text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, or return null if it is incomplete or invalid."""
    return regexp_extract_or_null(
        date_text, r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
    ).try_cast("date")


def periods_since_epoch(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of whole ``period_seconds`` intervals from the Unix epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_utc_date(timestamp: Column) -> Column:
    """Format a timestamp as a UTC date, e.g. ``2026-09-01``."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, _SECONDS_PER_DAY).cast("int")
    ).cast("string")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 UTC, truncated to seconds, e.g. ``2026-09-01T08:05:00Z``."""
    hour = F.pmod(periods_since_epoch(timestamp, _SECONDS_PER_HOUR), F.lit(24))
    minute = F.pmod(periods_since_epoch(timestamp, 60), F.lit(60))
    second = F.pmod(F.unix_seconds(timestamp), F.lit(60))
    return F.concat(
        format_utc_date(timestamp),
        F.format_string("T%02d:%02d:%02dZ", hour, minute, second),
    )
