"""Calendar arithmetic as Column expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> Column:
    """A literal date from ``'yyyy-MM-dd'`` text, or a Column passed through."""
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _forward_months(start: Column, end: Column) -> Column:
    index = (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    return index - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def whole_months(start: Column, end: Column) -> Column:
    """Whole months from start to end: the month difference, less one when the
    end's day of month is smaller than the start's; negative, counted the same
    way backwards, when end precedes start."""
    return F.when(start <= end, _forward_months(start, end)).otherwise(
        -_forward_months(end, start)).cast("int")


def whole_years(start: Column, end: Column) -> Column:
    """Whole years from start to end: a year counts once the end's (month, day)
    reaches the start's, so a 29 February start is reached on 1 March."""
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier).cast("int")
