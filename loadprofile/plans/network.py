"""Whole-network load: the sum over all households per day and half hour.

All three reports start from the distinct readings and aggregate per day, so
the work is a map-side partial aggregate and a shuffle of one small row per
day and partition; the number of output rows is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.functions import calendar as C
from loadprofile.functions import slots as S
from loadprofile.operators.readings import distinct_rows
from loadprofile.plans import sqltext as Q
from loadprofile.schemas import SLOTS
from loadprofile.sources import tables


def load_curve(readings: DataFrame) -> DataFrame:
    """Per day: each slot's total over the day's distinct rows, households and rows.

    Sums are first taken per (day, household), then per day, which also counts
    the households as the non-NULL ids among the first level's groups; this
    avoids a distinct-count rewrite that would carry all 48 sums through extra
    aggregation stages.
    """
    rows = distinct_rows(readings).where(F.col("day").isNotNull())
    per_hh = rows.groupBy("day", "LCLid").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(S.exact(F.col(s))).alias(s)
                                                                                 for s in SLOTS])
    return per_hh.groupBy("day").agg(
        F.count("LCLid").alias("households"),
        F.sum("rows").alias("rows"),
        *[S.kwh(F.sum(s)).alias(s) for s in SLOTS],
    )


def network_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate demand curve: total load of all households per day and half hour."""
    return load_curve(tables.meter_days(spark, root))


NETWORK_LOAD_CURVE_SQL = f"""
SELECT day, count(DISTINCT LCLid) AS households, count(*) AS rows,
       {", ".join(f"{Q.total(s)} AS {s}" for s in SLOTS)}
FROM (SELECT DISTINCT * FROM meter_days) WHERE day IS NOT NULL GROUP BY day
"""


def network_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the half hour with the highest total household load and that load."""
    curve = load_curve(tables.meter_days(spark, root))
    slot = S.peak_slot()
    return (curve.select("day", slot.alias("peak_slot"), S.values().alias("v"))
            .where(F.col("peak_slot") >= 0)
            .select("day", "peak_slot",
                    F.element_at("v", F.col("peak_slot") + 1).alias("peak_kwh"),
                    C.slot_start(F.col("day"), F.col("peak_slot")).alias("peak_time")))


NETWORK_DAILY_PEAK_SQL = f"""
WITH curve AS (
  SELECT day, {", ".join(f"{Q.total(s)} AS {s}" for s in SLOTS)}
  FROM (SELECT DISTINCT * FROM meter_days) WHERE day IS NOT NULL GROUP BY day),
long AS (
  SELECT day, CAST(replace(slot, 'hh_', '') AS INTEGER) AS slot, total
  FROM curve UNPIVOT (total FOR slot IN ({Q.slot_list()})))
SELECT day, CAST(arg_max(slot, (total, -slot)) AS INTEGER) AS peak_slot, max(total) AS peak_kwh,
       CAST(day AS TIMESTAMP) + to_minutes(CAST(30 * arg_max(slot, (total, -slot)) AS BIGINT)) AS peak_time
FROM long WHERE total IS NOT NULL GROUP BY day
"""


def half_hour_totals(readings: DataFrame) -> DataFrame:
    """One row per (day, slot) with a non-NULL total: ``ts`` and ``total_kwh``."""
    curve = load_curve(readings)
    long = curve.select("day", F.inline(F.arrays_zip(
        F.sequence(F.lit(0), F.lit(len(SLOTS) - 1)).alias("slot"), S.values().alias("total"))))
    return (long.where(F.col("total").isNotNull())
            .select(C.slot_start(F.col("day"), F.col("slot")).alias("ts"), F.col("total").alias("total_kwh")))


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every half hour of the history ranked by total load, with its exceedance share.

    The ranking window spans the whole history, which is one row per half hour
    of the calendar (17,520 a year) however many households report, so the
    single ordered partition stays small as the readings grow.
    """
    totals = half_hour_totals(tables.meter_days(spark, root))
    order = Window.orderBy(F.col("total_kwh").desc(), F.col("ts").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("long"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return ranked.select("ts", "total_kwh", "rank", (F.col("rank") / n).alias("exceedance"))


LOAD_DURATION_CURVE_SQL = f"""
WITH curve AS (
  SELECT day, {", ".join(f"{Q.total(s)} AS {s}" for s in SLOTS)}
  FROM (SELECT DISTINCT * FROM meter_days) WHERE day IS NOT NULL GROUP BY day),
long AS (
  SELECT CAST(day AS TIMESTAMP) + to_minutes(CAST(30 * CAST(replace(slot, 'hh_', '') AS INTEGER) AS BIGINT)) AS ts,
         total AS total_kwh
  FROM curve UNPIVOT (total FOR slot IN ({Q.slot_list()})) WHERE total IS NOT NULL)
SELECT ts, total_kwh, row_number() OVER (ORDER BY total_kwh DESC, ts) AS rank,
       row_number() OVER (ORDER BY total_kwh DESC, ts) / count(*) OVER () AS exceedance
FROM long
"""
