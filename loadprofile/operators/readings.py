"""Cleaning-free views of the readings that most reports start from.

Readings arrive with exact repeats: the same household day delivered twice
with identical values.  Reports count such copies once, but keep differing
versions of one household day, so ``distinct_rows`` removes only rows equal in
every column.  Spark plans it as a hash aggregate with a map-side partial step,
so repeated copies collapse before the shuffle, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.schemas import SLOTS


def distinct_rows(readings: DataFrame) -> DataFrame:
    """Rows equal in all columns count once (NULL equals NULL)."""
    return readings.distinct()


def keyed(readings: DataFrame) -> DataFrame:
    """Rows with a household id and a day."""
    return readings.where(F.col("LCLid").isNotNull() & F.col("day").isNotNull())


def with_row_energy(readings: DataFrame, name: str = "row_kwh") -> DataFrame:
    """Add the row's energy: the sum of its non-NULL slots, NULL when all are NULL."""
    return readings.withColumn(name, S.slot_sum())


def daily_totals(readings: DataFrame) -> DataFrame:
    """One row per household and day: ``daily_kwh`` over the distinct rows of that key.

    Equal rows count once and differing rows all count; the total is NULL
    when every slot of every row is NULL.  Keys need a non-NULL id and day.
    Totals are exact, so days of equal energy compare as equal.
    """
    rows = with_row_energy(distinct_rows(keyed(readings)))
    return rows.groupBy("LCLid", "day").agg(S.total("row_kwh").alias("daily_kwh"))


def slot_sums(readings: DataFrame, keys: list[str], prefix_sum: str = "s_", prefix_count: str = "n_") -> DataFrame:
    """Per group, the sum and count of non-NULL values of each slot, plus the row count.

    A partial aggregate that later steps can combine across groups, so a mean
    profile over joined rows is computed from one small row per group.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in SLOTS:
        aggs.append(S.total(s).alias(prefix_sum + s))
        aggs.append(F.count(s).alias(prefix_count + s))
    return readings.groupBy(*keys).agg(*aggs)


def profile_means(grouped: DataFrame, keys: list[str], weight: str | None = None,
                  prefix_sum: str = "s_", prefix_count: str = "n_", extra=()) -> DataFrame:
    """Combine ``slot_sums`` rows per ``keys`` into slot means and a row count.

    ``weight`` names a column that multiplies each partial row (the number of
    matching dimension lines), so that joined-row semantics are preserved;
    ``extra`` adds further aggregate columns after ``rows``.
    """
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.sum(F.col("rows") * w).alias("rows"), *extra]
    for s in SLOTS:
        aggs.append((S.total(F.col(prefix_sum + s) * w) / F.sum(F.col(prefix_count + s) * w)).alias(s))
    return grouped.groupBy(*keys).agg(*aggs)
