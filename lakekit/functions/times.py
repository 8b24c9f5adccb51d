"""Date and time arithmetic on `TIMESTAMP_NTZ` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    greatest,
    hour,
    lit,
    make_dt_interval,
    sequence,
    timestamp_seconds,
    trunc,
)

from lakekit.functions.columns import as_column


def moment(value: date | str) -> Column:
    """Return a `TIMESTAMP_NTZ` literal. A date is interpreted as midnight at the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_sql(delta: timedelta) -> str:
    return f"INTERVAL '{delta.total_seconds():f}' SECOND"


def duration(delta: timedelta) -> Column:
    return expr(interval_sql(delta))


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def hour_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`. `width` is truncated to whole seconds."""
    seconds = (as_column(timestamp).cast("timestamp_ntz") - moment(date.min)).cast(
        "long"
    )
    return floor(seconds / int(width.total_seconds()))


def to_event_timestamp(timestamp: Column | str) -> Column:
    """Convert a UTC wall-clock time to `TIMESTAMP`, the type watermarks require, truncated to whole seconds.

    A watermark starts at the Unix epoch and would drop earlier rows, so values are clamped to at least one
    second after the epoch.
    """
    return timestamp_seconds(
        greatest((as_column(timestamp) - moment("1970-01-01")).cast("long"), lit(1))
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per calendar day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))
