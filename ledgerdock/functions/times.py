"""Date and time arithmetic that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session time
zone, which shifts values around daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from ledgerdock.schemas import COUNT

# The high-water mark of an empty table, and the hour at which the daily run is scheduled.
EPOCH = datetime(1970, 1, 1)
RUN_HOUR = 6


def time_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def day_of(col_name: str) -> Column:
    """Extract the date from a timestamp column."""
    return expr(f"date({col_name})")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(col_name), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast(COUNT)


def scheduled_run_time(run_date: date) -> datetime:
    """Return the scheduled start time of the daily run on ``run_date``."""
    return datetime.combine(run_date, time(RUN_HOUR))


def batch_run_time() -> Column:
    """Return the scheduled run time for each record's ``batch_date``."""
    return expr(f"CAST(batch_date AS TIMESTAMP_NTZ) + INTERVAL {RUN_HOUR} HOURS")
