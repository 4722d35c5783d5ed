"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

BUSINESS_TIMEZONE = "America/Sao_Paulo"


def to_local_timestamp(timestamp: str, zone: str = BUSINESS_TIMEZONE) -> str:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    utc_timestamp = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    return f"convert_timezone('UTC', '{zone}', {utc_timestamp})"


def to_local_date(timestamp: str, zone: str = BUSINESS_TIMEZONE) -> str:
    return f"CAST({to_local_timestamp(timestamp, zone)} AS date)"


def format_month(date: str) -> str:
    return f"date_format({date}, 'yyyy-MM')"


def truncate_to_week(date: str) -> str:
    return f"trunc({date}, 'week')"


def floor_timestamp(timestamp: str, step: timedelta) -> str:
    """Round a timestamp down to a multiple of ``step`` since the epoch."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {_to_micros(step)}))"


def add_duration(timestamp: str, duration: timedelta) -> str:
    """Add a fixed duration. Adding an interval would count a day across a DST transition as 23 or 25 hours."""
    return f"timestamp_micros(unix_micros({timestamp}) + {_to_micros(duration)})"


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
