"""Household load profiles: the mean of each half-hour slot over a household's readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.operators.readings import distinct_rows, keyed
from loadprofile.schemas import SLOTS


def mean_profiles(readings: DataFrame) -> DataFrame:
    """Per household: ``profile``, the 48 slot means over its distinct keyed rows.

    Households with a slot that has no value at all are left out.
    """
    rows = distinct_rows(keyed(readings))
    agg = rows.groupBy("LCLid").agg(*[S.mean(s).alias(s) for s in SLOTS])
    return agg.where(F.greatest(*[F.col(s).isNull() for s in SLOTS]) == F.lit(False)).select(
        "LCLid", S.values().alias("profile"))


def normalised(profiles: DataFrame) -> DataFrame:
    """Profiles divided by their sum (shape only); households with a non-positive sum are left out."""
    total = F.aggregate("profile", F.lit(0.0), lambda a, x: a + x)
    return (profiles.withColumn("_sum", total).where(F.col("_sum") > 0)
            .select("LCLid", F.transform("profile", lambda x: x / F.col("_sum")).alias("profile")))
