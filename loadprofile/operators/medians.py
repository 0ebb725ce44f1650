"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.session import reliable_checkpoint

# Distinct values of one group that a task may sort, and ranges that a larger group is cut into at a time.
HELD = 100_000
BINS = 32


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(*keys, ``median``, ``values``): the exact median and the number of each group's non-NULL values.

    The two middle values are averaged.  Groups without values, and rows with a NULL key, are left out; NaN counts as
    the largest value.

    Equal values are counted before they are shuffled.  Of a group with many distinct values, a histogram tells
    which range holds the middle; that range is cut up again, until a task can sort what is left.  So no task ever holds a
    large group, and most groups need no histogram at all.
    """
    known = F.col(value).isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    counts = reliable_checkpoint(values.where(known).groupBy(*keys, F.col(value).alias("v")).agg(F.count("*").alias("n")))
    ranges = counts.groupBy(*keys).agg(F.sum("n").alias("values"), F.min("v").alias("low"), F.max("v").alias("high"),
                                       F.count("*").alias("distinct"), F.lit(0).cast("long").alias("below"))
    while True:
        ranges = reliable_checkpoint(ranges)
        large = ranges.where(F.col("distinct") > HELD)
        if large.isEmpty():
            break
        ranges = ranges.where(F.col("distinct") <= HELD).unionByName(_narrowed(counts, large, keys))
    rows = counts.join(ranges, keys).where(F.col("v").between(F.col("low"), F.col("high")))
    middle = _holding_middle(rows, keys, "v")
    return middle.groupBy(*keys).agg((F.min("v") * 0.5 + F.max("v") * 0.5).alias("median"), F.first("values").alias("values"))


def _narrowed(counts: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's range, cut down to the bins that hold its middle values."""
    rows = counts.join(bounded_broadcast(ranges.drop("distinct")), keys).where(F.col("v").between(F.col("low"), F.col("high")))
    # Sketched quantiles of the distinct values, so every bin has about as many of them, however they are spread.
    cuts = rows.groupBy(*keys).agg(F.percentile_approx("v", [i / BINS for i in range(1, BINS)], 50 * BINS).alias("cuts"))
    bins = (rows.join(bounded_broadcast(cuts), keys).withColumn("bin", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))))
            .groupBy(*keys, "values", "below", "bin")
            .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("distinct")))
    return _holding_middle(bins, keys, "bin").groupBy(*keys).agg(
        F.first("values").alias("values"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("distinct").alias("distinct"), F.min(F.col("upto") - F.col("n")).alias("below"))


def _holding_middle(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows that stand for the lower or upper middle value of their group, each row for ``n`` values."""
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys).orderBy(order))
    return rows.withColumn("upto", upto).where("upto >= (`values` + 1) div 2 AND upto - n < `values` div 2 + 1")
