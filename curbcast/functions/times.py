"""Wall-clock time arithmetic that ignores the session's time zone.

``date_trunc`` and ``timestampdiff`` first convert to a time-zone-aware timestamp, which shifts
times that fall in a daylight-saving gap. These functions use ``timestamp_ntz`` throughout.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, timestamp_add, when

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 HOUR"))


def add_hours(moment: Column, hours: Column | int) -> Column:
    return timestamp_add("HOUR", lit(hours), moment)


def hour_number(moment: Column) -> Column:
    """Return the number of whole hours since ``datetime.min``.

    Prefer this as a grouping key: it costs about half as much as truncating the timestamp.
    """
    return hours_between(wall_clock(datetime.min), moment)


def hour_start(number: Column) -> Column:
    """Convert an :func:`hour_number` to the timestamp at the start of that hour."""
    return add_hours(wall_clock(datetime.min), number)


def day_start(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse ``TIMESTAMP_FORMAT`` strictly, returning null for other formats or invalid dates."""
    return when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
