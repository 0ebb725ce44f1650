"""Joins to the small dimensions: households, bank holidays and daily weather.

Dimensions tied to the calendar (holidays, daily weather) hold at most one row
per date, so they are broadcast after a row-count check; beyond the limit the
join falls back to a shuffle join.  The household register grows with the
readings, so it is never hinted: adaptive execution turns it into a broadcast
only when its runtime size allows, and splits skewed household keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` only if a count proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates (one column ``holiday``); names and repeats are irrelevant."""
    return (holidays.where(F.col("holiday_date").isNotNull())
            .select(F.col("holiday_date").alias("holiday")).distinct())


def with_holiday_flag(df: DataFrame, holidays: DataFrame, day_col: str, name: str = "is_holiday") -> DataFrame:
    """Add a never-NULL boolean: the day equals a listed holiday date."""
    dates = bounded_broadcast(holiday_dates(holidays))
    joined = df.join(dates, F.col(day_col) == F.col("holiday"), "left")
    return joined.withColumn(name, F.col("holiday").isNotNull()).drop("holiday")


def household_attributes(households: DataFrame) -> DataFrame:
    """The register with the enriched table's names; every line kept."""
    return households.select(
        F.col("LCLid"),
        F.col("stdorToU").alias("tariff"),
        F.col("Acorn").alias("acorn_group"),
        F.col("Acorn_grouped").alias("acorn_group_high_level"),
    )


def with_households(df: DataFrame, households: DataFrame) -> DataFrame:
    """Left join every register line with exactly equal ``LCLid``.

    A row without a line keeps NULL attributes; a household listed on two
    lines yields two rows, as a plain join does.
    """
    return df.join(household_attributes(households), "LCLid", "left")


def line_counts(households: DataFrame, attrs: list[str]) -> DataFrame:
    """Register lines per (LCLid, attributes...), with the count in ``lines``.

    Joining pre-aggregated readings to this and weighting by ``lines`` equals
    joining every reading to every line, with far fewer rows in the join.
    """
    return household_attributes(households).groupBy("LCLid", *attrs).agg(F.count(F.lit(1)).alias("lines"))
