"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition dates are clamped to this range so that corrupt dates cannot split a table into
# thousands of tiny partitions.
MIN_PARTITION_DATE = date(2000, 1, 1)
MAX_PARTITION_DATE = date(2060, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that can be compared with arrival times."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return F.lit(value.isoformat()).cast("date")


def truncate_to_day(column: Column | str) -> Column:
    """Truncate a date or timestamp to its calendar day, without time zone conversion."""
    return F.to_date(column)


def truncate_to_week(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return F.trunc(truncate_to_day(column), "week")


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(column), "month")


def partition_date_column(column: str) -> Column:
    """Return a row's partition date by clamping a date column to the supported range."""
    return F.expr(
        f"least(greatest({column}, date'{MIN_PARTITION_DATE}'), date'{MAX_PARTITION_DATE}')"
    )


def get_partition_date(day: date) -> date:
    """Clamp a Python date to the same range as ``partition_date_column``."""
    return min(max(day, MIN_PARTITION_DATE), MAX_PARTITION_DATE)


def explode_day_offsets(first: int, last: int) -> Column:
    """Generate one row per integer offset from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(1)))
