"""Calendar attributes of dates and half-hour timestamps.

Dates and times are wall-clock values without a time zone, so nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_no(day: Column) -> Column:
    """ISO 8601 week number, 1 to 53, without the year (2012-12-31 is week 1)."""
    return F.weekofyear(day).cast("int")


def iso_year(day: Column) -> Column:
    """ISO 8601 week-numbering year (2022-01-02 belongs to 2021)."""
    return F.date_part(F.lit("YEAROFWEEK"), day).cast("int")


def month_no(day: Column) -> Column:
    return F.month(day).cast("int")


def month_start(day: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(day, "month")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday; never NULL."""
    return F.coalesce(F.weekday(day).isin(5, 6), F.lit(False))


def day_type(day: Column, is_holiday: Column) -> Column:
    """'holiday' on a bank holiday, else 'weekend' on Saturday or Sunday, else 'workday'."""
    return (F.when(is_holiday, F.lit("holiday"))
            .when(is_weekend(day), F.lit("weekend"))
            .otherwise(F.lit("workday")))


def slot_start(day: Column, slot: Column) -> Column:
    """Start of half-hour ``slot`` of ``day``: midnight plus 30 * slot minutes, TIMESTAMP_NTZ."""
    return F.timestamp_add("MINUTE", slot * 30, day.cast("timestamp_ntz"))


def slot_starts(day: Column) -> Column:
    """The start times of all half-hour slots of ``day`` as an array: cheaper than ``slot_start`` for each where most are wanted."""
    midnight = day.cast("timestamp_ntz")
    return F.sequence(midnight, midnight + F.expr("INTERVAL '23:30' HOUR TO MINUTE"), F.expr("INTERVAL '30' MINUTE"))


def epoch_day(day: Column) -> Column:
    """Days since 1970-01-01; an integer axis for range windows over dates."""
    return F.unix_date(day)
