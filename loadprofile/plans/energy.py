"""Per-household energy reports: daily statistics, periods, peaks and trends.

Most start from ``daily_totals`` (one row per household and day, computed
from the distinct rows with a map-side partial aggregate), so later shuffles
carry one small row per household day instead of 50-column readings.  Windows
are partitioned by household, whose rows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.functions import calendar as C
from loadprofile.functions import slots as S
from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.operators.medians import exact_medians
from loadprofile.operators.readings import daily_totals, distinct_rows, keyed, with_row_energy
from loadprofile.plans import sqltext as Q
from loadprofile.schemas import SLOTS
from loadprofile.sources import tables

_DISTINCT_KEYED = "(SELECT DISTINCT * FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL)"
_TOTALS = f"(SELECT LCLid, day, {Q.total(Q.row_sum())} AS daily_kwh FROM {_DISTINCT_KEYED} GROUP BY LCLid, day)"


def daily_energy_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct reading row: the day's energy and its half-hour statistics."""
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    base = rows.select("LCLid", "day", *SLOTS, S.slot_sum().alias("energy_sum"), S.present_count().alias("n"),
                       S.slot_mean().alias("m"))
    return base.select("LCLid", "day", "energy_sum",
                       (F.col("energy_sum") / F.col("n")).alias("energy_mean"),
                       S.slot_max().alias("energy_max"),
                       S.slot_min().alias("energy_min"),
                       S.slot_median().alias("energy_median"),
                       S.slot_std(F.col("m"), F.col("n")).alias("energy_std"),
                       F.col("n").cast("long").alias("energy_count"))


DAILY_ENERGY_STATS_SQL = f"""
SELECT LCLid, day, energy_sum, energy_sum / len(v) AS energy_mean,
       list_aggregate(v, 'max') AS energy_max, list_aggregate(v, 'min') AS energy_min,
       list_aggregate(v, 'median') AS energy_median, list_aggregate(v, 'stddev_samp') AS energy_std,
       CAST(len(v) AS BIGINT) AS energy_count
FROM (SELECT LCLid, day, {Q.row_sum()} AS energy_sum,
             list_filter({Q.slot_array()}, lambda x: x IS NOT NULL) AS v FROM {_DISTINCT_KEYED})
"""


def monthly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per household and calendar month, with the days it reported."""
    rows = with_row_energy(distinct_rows(keyed(tables.meter_days(spark, root))))
    return (rows.groupBy("LCLid", C.month_start(F.col("day")).alias("month"))
            .agg(S.total("row_kwh").alias("energy"), F.count_distinct("day").alias("days")))


MONTHLY_ENERGY_SQL = f"""
SELECT LCLid, CAST(date_trunc('month', day) AS DATE) AS month, {Q.total("row_kwh")} AS energy,
       count(DISTINCT day) AS days
FROM (SELECT *, {Q.row_sum()} AS row_kwh FROM {_DISTINCT_KEYED}) GROUP BY 1, 2
"""


def iso_week_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per household and ISO week (week-numbering year and week)."""
    totals = daily_totals(tables.meter_days(spark, root))
    return (totals.groupBy("LCLid", C.iso_year(F.col("day")).alias("iso_year"), C.week_no(F.col("day")).alias("iso_week"))
            .agg(S.total("daily_kwh").alias("week_kwh"), F.count(F.lit(1)).cast("int").alias("days")))


ISO_WEEK_ENERGY_SQL = f"""
SELECT LCLid, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       {Q.total("daily_kwh")} AS week_kwh, CAST(count(*) AS INTEGER) AS days
FROM {_TOTALS} GROUP BY 1, 2, 3
"""


def rolling_7day_energy(spark: SparkSession, root: str) -> DataFrame:
    """Per household day, the mean of the non-NULL daily totals of the trailing seven calendar days."""
    totals = daily_totals(tables.meter_days(spark, root))
    w = Window.partitionBy("LCLid").orderBy(C.epoch_day(F.col("day"))).rangeBetween(-6, 0)
    return totals.select(
        "LCLid", "day", "daily_kwh",
        (S.kwh(F.sum(S.exact(F.col("daily_kwh"))).over(w)) / F.count("daily_kwh").over(w)).alias("avg_7d"),
        F.count("daily_kwh").over(w).cast("int").alias("days_7d"))


ROLLING_7DAY_ENERGY_SQL = f"""
SELECT LCLid, day, daily_kwh,
       (sum(CAST(round(daily_kwh * 1000000) AS BIGINT)) OVER w / 1e6) / count(daily_kwh) OVER w AS avg_7d,
       CAST(count(daily_kwh) OVER w AS INTEGER) AS days_7d
FROM {_TOTALS}
WINDOW w AS (PARTITION BY LCLid ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Each household day against the same household seven days earlier."""
    totals = daily_totals(tables.meter_days(spark, root))
    w = Window.partitionBy("LCLid").orderBy(C.epoch_day(F.col("day"))).rangeBetween(-7, -7)
    prev = F.max("daily_kwh").over(w)
    out = totals.select("LCLid", "day", "daily_kwh", prev.alias("prev_week_kwh"))
    return out.select("*", (F.col("daily_kwh") - F.col("prev_week_kwh")).alias("change"),
                      F.when(F.col("prev_week_kwh") != 0, F.col("daily_kwh") / F.col("prev_week_kwh")).alias("ratio"))


WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH t AS {_TOTALS}
SELECT a.LCLid, a.day, a.daily_kwh, b.daily_kwh AS prev_week_kwh, a.daily_kwh - b.daily_kwh AS change,
       CASE WHEN b.daily_kwh <> 0 THEN a.daily_kwh / b.daily_kwh END AS ratio
FROM t a LEFT JOIN t b ON a.LCLid = b.LCLid AND b.day = a.day - INTERVAL 7 DAYS
"""


def household_peak_day(spark: SparkSession, root: str) -> DataFrame:
    """Each household's highest-energy day (earliest on ties), its total and its reporting days."""
    totals = daily_totals(tables.meter_days(spark, root))
    best = F.max(F.when(F.col("daily_kwh").isNotNull(),
                        F.struct(F.col("daily_kwh"), (-C.epoch_day(F.col("day"))).alias("neg_day"), F.col("day"))))
    agg = totals.groupBy("LCLid").agg(best.alias("p"), F.count(F.lit(1)).alias("days"))
    return agg.where(F.col("p").isNotNull()).select(
        "LCLid", F.col("p.day").alias("peak_day"), F.col("p.daily_kwh").alias("peak_kwh"), "days")


HOUSEHOLD_PEAK_DAY_SQL = f"""
SELECT LCLid, arg_max(day, (daily_kwh, -epoch(day))) FILTER (WHERE daily_kwh IS NOT NULL) AS peak_day,
       max(daily_kwh) AS peak_kwh, count(*) AS days
FROM {_TOTALS} GROUP BY LCLid HAVING count(daily_kwh) > 0
"""


def peak_slot_per_household_day(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct reading row, the half hour of highest use and its value."""
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    return (rows.select("LCLid", "day", S.peak_slot().alias("peak_slot"), S.values().alias("v"))
            .where(F.col("peak_slot") >= 0)
            .select("LCLid", "day", "peak_slot", F.element_at("v", F.col("peak_slot") + 1).alias("peak_kwh")))


PEAK_SLOT_PER_HOUSEHOLD_DAY_SQL = f"""
SELECT LCLid, day, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS peak_slot, list_max(v) AS peak_kwh
FROM (SELECT LCLid, day, {Q.slot_array()} AS v FROM {_DISTINCT_KEYED}) WHERE list_max(v) IS NOT NULL
"""


def top_households_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` households with the highest energy in each month (ties by id).

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``k`` rows per month.
    """
    rows = with_row_energy(distinct_rows(keyed(tables.meter_days(spark, root))))
    monthly = (rows.groupBy(C.month_start(F.col("day")).alias("month"), "LCLid")
               .agg(S.total("row_kwh").alias("energy")).where(F.col("energy").isNotNull()))
    w = Window.partitionBy("month").orderBy(F.col("energy").desc(), F.col("LCLid").asc())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "LCLid", "energy"))


TOP_HOUSEHOLDS_BY_MONTH_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, LCLid, energy FROM (
  SELECT month, LCLid, energy, row_number() OVER (PARTITION BY month ORDER BY energy DESC, LCLid) AS rank
  FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month, LCLid, {Q.total("row_kwh")} AS energy
        FROM (SELECT *, {Q.row_sum()} AS row_kwh FROM {_DISTINCT_KEYED}) GROUP BY 1, 2)
  WHERE energy IS NOT NULL)
WHERE rank <= 10
"""

# Overnight slots 01:00 to 04:59.
BASELOAD_SLOTS = [f"hh_{i}" for i in range(2, 10)]


def baseload_per_household(spark: SparkSession, root: str) -> DataFrame:
    """Each household's overnight baseload: exact median of its 01:00-05:00 half hours."""
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    vals = rows.select("LCLid", F.explode(S.values(BASELOAD_SLOTS)).alias("v")).where(F.col("v").isNotNull())
    return exact_medians(vals, ["LCLid"], "v").withColumnRenamed("median", "baseload_kwh")


BASELOAD_PER_HOUSEHOLD_SQL = f"""
SELECT LCLid, median(v) AS baseload_kwh, count(*) AS values
FROM (SELECT LCLid, unnest(list_filter({Q.slot_array(BASELOAD_SLOTS)}, lambda x: x IS NOT NULL)) AS v FROM {_DISTINCT_KEYED})
GROUP BY LCLid
"""


def unpivot_half_hours(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily rows to one row per household and non-NULL half hour, with its start time."""
    rows = tables.meter_days(spark, root).where(F.col("day").isNotNull())
    # The start times are made before the rows are multiplied, once per day.
    days = rows.select("LCLid", C.slot_starts(F.col("day")).alias("starts"), S.values().alias("energies"))
    long = days.select("LCLid", "starts", F.posexplode("energies").alias("slot", "energy"))
    return long.where(F.col("energy").isNotNull()).select("LCLid", F.get("starts", F.col("slot")).alias("ts"), "slot", "energy")


UNPIVOT_HALF_HOURS_SQL = f"""
SELECT LCLid, CAST(day AS TIMESTAMP) + to_minutes(CAST(30 * slot AS BIGINT)) AS ts, slot, energy FROM (
  SELECT LCLid, day, CAST(replace(s, 'hh_', '') AS INTEGER) AS slot, energy
  FROM (SELECT * FROM meter_days WHERE day IS NOT NULL) UNPIVOT (energy FOR s IN ({Q.slot_list()})))
"""


def hourly_energy_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly household energy beside the mean temperature observed at that exact hour."""
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    hours = [F.struct(F.lit(h).alias("h"), S.slot_sum([f"hh_{2 * h}", f"hh_{2 * h + 1}"]).alias("energy"))
             for h in range(24)]
    hourly = (rows.select("LCLid", C.slot_starts(F.col("day")).alias("starts"), F.array(*hours).alias("hours"))
              .select("LCLid", "starts", F.inline("hours"))
              .where(F.col("energy").isNotNull())
              .select("LCLid", F.get("starts", 2 * F.col("h")).alias("ts"), "energy"))
    temps = (tables.weather_hourly(spark, root).where(F.col("temperature").isNotNull())
             .groupBy(F.col("time").alias("ts")).agg(F.avg("temperature").alias("temperature")))
    return hourly.join(bounded_broadcast(temps), "ts", "left").select("LCLid", "ts", "energy", "temperature")


HOURLY_ENERGY_WITH_WEATHER_SQL = f"""
WITH h AS (
  SELECT LCLid, CAST(day AS TIMESTAMP) + to_hours(CAST(hr AS BIGINT)) AS ts,
         CASE WHEN a IS NOT NULL OR b IS NOT NULL THEN
           CAST(CAST(coalesce(a, 0) AS DECIMAL(18,9)) + CAST(coalesce(b, 0) AS DECIMAL(18,9)) AS DOUBLE) END AS energy
  FROM (SELECT LCLid, day, unnest(range(24)) AS hr, unnest([{", ".join(f"hh_{2*h}" for h in range(24))}]) AS a,
               unnest([{", ".join(f"hh_{2*h+1}" for h in range(24))}]) AS b FROM {_DISTINCT_KEYED})),
t AS (SELECT time AS ts, avg(temperature) AS temperature FROM weather_hourly WHERE temperature IS NOT NULL GROUP BY time)
SELECT h.LCLid, h.ts, h.energy, t.temperature FROM h LEFT JOIN t ON h.ts = t.ts WHERE h.energy IS NOT NULL
"""


def consumption_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Household days whose total lies more than ``threshold`` standard deviations from the household mean."""
    totals = daily_totals(tables.meter_days(spark, root))
    w = Window.partitionBy("LCLid")
    stats = totals.select("LCLid", "day", "daily_kwh",
                          F.avg("daily_kwh").over(w).alias("mean_kwh"),
                          F.stddev_samp("daily_kwh").over(w).alias("std_kwh"))
    z = (F.col("daily_kwh") - F.col("mean_kwh")) / F.col("std_kwh")
    return (stats.where(F.col("daily_kwh").isNotNull() & (F.col("std_kwh") > 0))
            .select("LCLid", "day", "daily_kwh", "mean_kwh", "std_kwh", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


CONSUMPTION_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT LCLid, day, daily_kwh, avg(daily_kwh) OVER w AS mean_kwh, stddev_samp(daily_kwh) OVER w AS std_kwh,
         (daily_kwh - avg(daily_kwh) OVER w) / stddev_samp(daily_kwh) OVER w AS z
  FROM {_TOTALS} WINDOW w AS (PARTITION BY LCLid))
WHERE daily_kwh IS NOT NULL AND std_kwh > 0 AND abs(z) > 3
"""


def daily_active_households(spark: SparkSession, root: str) -> DataFrame:
    """Per day: distinct households, rows, complete rows and empty rows."""
    rows = tables.meter_days(spark, root).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count_distinct("LCLid").alias("households"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(S.all_present()).alias("complete_rows"),
        F.count_if(S.all_null()).alias("empty_rows"))


DAILY_ACTIVE_HOUSEHOLDS_SQL = f"""
SELECT day, count(DISTINCT LCLid) AS households, count(*) AS rows,
       count(*) FILTER (WHERE {Q.present_count()} = 48) AS complete_rows,
       count(*) FILTER (WHERE {Q.present_count()} = 0) AS empty_rows
FROM meter_days WHERE day IS NOT NULL GROUP BY day
"""


def approx_daily_active_households(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of distinct households (relative standard error ``rsd``).

    The sketch is a fixed-size partial aggregate, so the shuffle carries a few
    kilobytes per day and task whatever the number of households.
    """
    rows = tables.meter_days(spark, root).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("LCLid", rsd).alias("households_est"),
                                   F.count(F.lit(1)).alias("rows"))


def monthly_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each household's load shape.

    A household's shape in a month is its mean half-hourly profile over the
    month's distinct rows, divided by the profile's sum; months with a slot
    lacking values or a non-positive sum have no shape.  ``drift`` is the L1
    distance (0 to 2 for non-negative shapes) between the shapes of two
    consecutive calendar months, found by an equi-join on (household, month).
    """
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    means = rows.groupBy("LCLid", C.month_start(F.col("day")).alias("month")).agg(*[S.mean(s).alias(s) for s in SLOTS])
    sized = means.where(S.all_present()).select("LCLid", "month", *SLOTS, S.slot_sum().alias("total"))
    shapes = (sized.where(F.col("total") > 0)
              .select("LCLid", "month", *[(F.col(s) / F.col("total")).alias(s) for s in SLOTS]))
    prev = shapes.select("LCLid", F.add_months("month", 1).alias("month"), F.col("month").alias("prev_month"),
                         *[F.col(s).alias("p_" + s) for s in SLOTS])
    joined = shapes.join(prev, ["LCLid", "month"])
    drift = sum((F.abs(F.col(s) - F.col("p_" + s)) for s in SLOTS[1:]), F.abs(F.col(SLOTS[0]) - F.col("p_" + SLOTS[0])))
    return joined.select("LCLid", "month", "prev_month", drift.alias("drift"))


MONTHLY_PROFILE_DRIFT_SQL = f"""
WITH m AS (
  SELECT LCLid, CAST(date_trunc('month', day) AS DATE) AS month,
         {", ".join(f"{Q.mean(s)} AS {s}" for s in SLOTS)}
  FROM {_DISTINCT_KEYED} GROUP BY 1, 2),
s AS (
  SELECT LCLid, month, {", ".join(f"{s} / ({' + '.join(SLOTS)}) AS {s}" for s in SLOTS)}
  FROM m WHERE {" AND ".join(f"{s} IS NOT NULL" for s in SLOTS)} AND {' + '.join(SLOTS)} > 0)
SELECT a.LCLid, a.month, b.month AS prev_month, {" + ".join(f"abs(a.{s} - b.{s})" for s in SLOTS)} AS drift
FROM s a JOIN s b ON a.LCLid = b.LCLid AND a.month = CAST(b.month + INTERVAL 1 MONTH AS DATE)
"""
