"""Date and hour expressions for TIMESTAMP_NTZ columns. None of them depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr


def day_token(day: Column | str) -> Column:
    """Format a date as yyyyMMdd, as used in dated folder names."""
    return date_format(day, "yyyyMMdd")


def crawl_day() -> Column:
    """Return the date on which a playlist page was crawled."""
    return expr("date(crawled_at) AS crawl_day")


def on_or_after_day(day: date, timestamp_col: str) -> Column:
    """Return true if the timestamp is on or after `day`."""
    return expr(f"{timestamp_col} >= TIMESTAMP_NTZ '{day.isoformat()}'")


def on_or_before_day(day: date, timestamp_col: str) -> Column:
    """Return true if the timestamp is on or before `day`."""
    return expr(f"{timestamp_col} < TIMESTAMP_NTZ '{day.isoformat()}' + INTERVAL 1 DAY")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which shifts hours in a daylight saving gap."""
    parts = ", ".join(
        f"{part}({timestamp_col})" for part in ("year", "month", "day", "hour")
    )
    return expr(f"make_timestamp_ntz({parts}, 0, 0)")
