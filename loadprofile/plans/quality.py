"""Data-quality reports on the raw inputs: completeness, gaps, copies, orphans, stuck meters.

They read the tables as delivered (ids compared as exact text, NULLs kept) so
that problems are reported rather than hidden.  Aggregations are keyed by
household or household day, with map-side partial aggregation, so a household
holding a large share of the rows is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.operators.readings import distinct_rows, keyed
from loadprofile.operators.weather import hourly_dedup
from loadprofile.plans import sqltext as Q
from loadprofile.schemas import SLOTS
from loadprofile.sources import tables

_DISTINCT_KEYED = "(SELECT DISTINCT * FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL)"


def missing_slots_report(spark: SparkSession, root: str) -> DataFrame:
    """Per household: rows, days, span, missing days in the span, NULL slots, empty and complete rows."""
    rows = tables.meter_days(spark, root).where(F.col("LCLid").isNotNull())
    n = S.present_count()
    agg = rows.groupBy("LCLid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum(len(SLOTS) - n).cast("long").alias("null_slots"),
        F.count_if(n == 0).alias("empty_rows"),
        F.count_if(n == len(SLOTS)).alias("complete_rows"),
        F.count_if(F.col("day").isNull()).alias("null_day_rows"))
    span = F.datediff("last_day", "first_day") + 1
    return agg.select("LCLid", "rows", "days", "first_day", "last_day",
                      F.coalesce(span - F.col("days"), F.lit(0)).cast("long").alias("missing_days"),
                      "null_slots", "empty_rows", "complete_rows", "null_day_rows")


MISSING_SLOTS_REPORT_SQL = f"""
SELECT LCLid, count(*) AS rows, count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day,
       CAST(coalesce(datediff('day', min(day), max(day)) + 1 - count(DISTINCT day), 0) AS BIGINT) AS missing_days,
       CAST(sum(48 - ({Q.present_count()})) AS BIGINT) AS null_slots,
       count(*) FILTER (WHERE {Q.present_count()} = 0) AS empty_rows,
       count(*) FILTER (WHERE {Q.present_count()} = 48) AS complete_rows,
       count(*) FILTER (WHERE day IS NULL) AS null_day_rows
FROM meter_days WHERE LCLid IS NOT NULL GROUP BY LCLid
"""


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every run of consecutive missing days strictly inside each household's reporting span."""
    days = keyed(tables.meter_days(spark, root)).select("LCLid", "day").distinct()
    w = Window.partitionBy("LCLid").orderBy("day")
    prev = days.withColumn("prev", F.lag("day").over(w))
    gaps = prev.where(F.datediff("day", "prev") > 1)
    return gaps.select("LCLid", F.date_add("prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "prev") - 1).cast("int").alias("gap_days"))


COVERAGE_GAPS_SQL = """
SELECT LCLid, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', prev, day) - 1 AS INTEGER) AS gap_days
FROM (SELECT LCLid, day, lag(day) OVER (PARTITION BY LCLid ORDER BY day) AS prev
      FROM (SELECT DISTINCT LCLid, day FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL))
WHERE datediff('day', prev, day) > 1
"""


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Household days delivered more than once: copies, distinct versions and slots that disagree."""
    rows = keyed(tables.meter_days(spark, root))
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    aggs = [F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for s in SLOTS:
        aggs += [F.min(s).alias("mn_" + s), F.max(s).alias("mx_" + s), F.count(s).alias("n_" + s)]
    per_key = versions.groupBy("LCLid", "day").agg(*aggs).where(F.col("rows") > 1)
    differs = [F.coalesce((F.col("mn_" + s) != F.col("mx_" + s))
                          | ((F.col("n_" + s) > 0) & (F.col("n_" + s) < F.col("versions"))), F.lit(False)).cast("int")
               for s in SLOTS]
    return per_key.select("LCLid", "day", "rows", "versions", (F.col("versions") > 1).alias("conflicting"),
                          sum(differs[1:], differs[0]).cast("int").alias("differing_slots"))


DUPLICATE_READINGS_REPORT_SQL = f"""
SELECT LCLid, day, sum(copies) AS rows, count(*) AS versions, count(*) > 1 AS conflicting,
       CAST({" + ".join(f"CAST(count(DISTINCT coalesce(CAST({s} AS VARCHAR), 'null')) > 1 AS INTEGER)" for s in SLOTS)} AS INTEGER)
         AS differing_slots
FROM (SELECT *, count(*) AS copies FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL
      GROUP BY ALL) GROUP BY LCLid, day HAVING sum(copies) > 1
"""


def _normalised(c):
    return F.upper(F.trim(c))


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading ids with no household line, and whether a trimmed, upper-cased id would match."""
    per_id = (tables.meter_days(spark, root).where(F.col("LCLid").isNotNull())
              .groupBy("LCLid").agg(F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"),
                                    F.max("day").alias("last_day")))
    register = tables.households(spark, root).select("LCLid")
    orphans = per_id.join(register.distinct(), "LCLid", "left_anti")
    near = register.select(_normalised(F.col("LCLid")).alias("norm")).distinct().withColumn("near_match", F.lit(True))
    return (orphans.join(near, _normalised(orphans["LCLid"]) == near["norm"], "left")
            .select("LCLid", "rows", "first_day", "last_day", F.coalesce("near_match", F.lit(False)).alias("near_match")))


ORPHAN_READINGS_SQL = """
SELECT m.LCLid, count(*) AS rows, min(day) AS first_day, max(day) AS last_day,
       bool_or(upper(trim(m.LCLid)) IN (SELECT upper(trim(LCLid)) FROM households)) AS near_match
FROM meter_days m WHERE m.LCLid IS NOT NULL AND m.LCLid NOT IN (SELECT LCLid FROM households)
GROUP BY m.LCLid
"""


def households_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Register ids that never appear in the readings, with their number of lines."""
    lines = tables.households(spark, root).groupBy("LCLid").agg(F.count(F.lit(1)).alias("lines"))
    seen = tables.meter_days(spark, root).where(F.col("LCLid").isNotNull()).select("LCLid").distinct()
    return lines.join(seen, "LCLid", "left_anti")


HOUSEHOLDS_WITHOUT_READINGS_SQL = """
SELECT LCLid, count(*) AS lines FROM households
WHERE LCLid NOT IN (SELECT LCLid FROM meter_days WHERE LCLid IS NOT NULL) GROUP BY LCLid
"""


def household_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Per household id in the register or the readings: listed, first and last day, days and coverage."""
    listed = (tables.households(spark, root).select("LCLid", F.lit(True).alias("listed"),
                                                    F.lit(None).cast("date").alias("day")))
    seen = (tables.meter_days(spark, root).where(F.col("LCLid").isNotNull())
            .select("LCLid", F.lit(False).alias("listed"), "day"))
    agg = listed.unionByName(seen).groupBy("LCLid").agg(
        F.max("listed").alias("listed"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days"))
    span = F.datediff("last_day", "first_day") + 1
    return agg.select("LCLid", "listed", "first_day", "last_day", "days", (F.col("days") / span).alias("coverage"))


HOUSEHOLD_LIFESPAN_SQL = """
WITH ids AS (SELECT LCLid FROM households UNION SELECT LCLid FROM meter_days WHERE LCLid IS NOT NULL),
m AS (SELECT LCLid, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
      FROM meter_days WHERE LCLid IS NOT NULL GROUP BY LCLid)
SELECT ids.LCLid, ids.LCLid IN (SELECT LCLid FROM households) AS listed, m.first_day, m.last_day,
       coalesce(m.days, 0) AS days, coalesce(m.days, 0) / (datediff('day', m.first_day, m.last_day) + 1) AS coverage
FROM ids LEFT JOIN m ON ids.LCLid = m.LCLid
"""


def weather_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar date of the weather span: rows, whole hours present and missing, repeats, off-hour rows."""
    hourly = tables.weather_hourly(spark, root)
    on_hour = F.date_trunc("hour", F.col("time")) == F.col("time")
    per_time = hourly.groupBy("time").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("temperature").isNull()).alias("null_t"))
    per_day = per_time.groupBy(F.to_date("time").alias("date")).agg(
        F.sum("n").alias("rows"),
        F.count_if(on_hour).cast("int").alias("hours_present"),
        F.count_if(F.col("n") > 1).cast("int").alias("repeated_times"),
        F.sum(F.when(~on_hour, F.col("n")).otherwise(0)).cast("int").alias("off_hour_rows"),
        F.sum("null_t").cast("int").alias("null_temperature"))
    bounds = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    out = calendar.join(bounded_broadcast(per_day), "date", "left")
    return out.select(
        "date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("hours_present", F.lit(0)).alias("hours_present"),
        (24 - F.coalesce("hours_present", F.lit(0))).cast("int").alias("missing_hours"),
        F.coalesce("repeated_times", F.lit(0)).alias("repeated_times"),
        F.coalesce("off_hour_rows", F.lit(0)).alias("off_hour_rows"),
        F.coalesce("null_temperature", F.lit(0)).alias("null_temperature"))


WEATHER_COVERAGE_REPORT_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS date, count(*) AS rows,
         count(DISTINCT time) FILTER (WHERE date_trunc('hour', time) = time) AS hours_present,
         count(*) FILTER (WHERE date_trunc('hour', time) <> time) AS off_hour_rows,
         count(*) FILTER (WHERE temperature IS NULL) AS null_temperature
  FROM weather_hourly GROUP BY 1),
r AS (SELECT CAST(time AS DATE) AS date, count(*) AS repeated_times
      FROM (SELECT time FROM weather_hourly GROUP BY time HAVING count(*) > 1) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT cal.date, coalesce(d.rows, 0) AS rows, CAST(coalesce(d.hours_present, 0) AS INTEGER) AS hours_present,
       CAST(24 - coalesce(d.hours_present, 0) AS INTEGER) AS missing_hours,
       CAST(coalesce(r.repeated_times, 0) AS INTEGER) AS repeated_times,
       CAST(coalesce(d.off_hour_rows, 0) AS INTEGER) AS off_hour_rows,
       CAST(coalesce(d.null_temperature, 0) AS INTEGER) AS null_temperature
FROM cal LEFT JOIN d ON cal.date = d.date LEFT JOIN r ON cal.date = r.date
"""


def weather_hourly_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The hourly weather reduced to one reconciled row per observation time."""
    return hourly_dedup(tables.weather_hourly(spark, root))


WEATHER_HOURLY_DEDUP_SQL = """
SELECT time, avg(visibility) AS visibility, min(windBearing) AS windBearing, avg(temperature) AS temperature,
       avg(dewPoint) AS dewPoint, avg(pressure) AS pressure, avg(apparentTemperature) AS apparentTemperature,
       avg(windSpeed) AS windSpeed, min(precipType COLLATE C) AS precipType, min(icon COLLATE C) AS icon,
       avg(humidity) AS humidity, min(summary COLLATE C) AS summary
FROM weather_hourly GROUP BY time
"""


def flat_meter_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct household days whose 48 slots all hold one value: a stuck meter ('zero' or 'constant')."""
    rows = distinct_rows(keyed(tables.meter_days(spark, root)))
    v = S.values()
    flat = rows.where(S.all_present() & (F.array_min(v) == F.array_max(v)))
    return flat.select("LCLid", "day", F.col("hh_0").alias("value"),
                       F.when(F.col("hh_0") == 0, F.lit("zero")).otherwise(F.lit("constant")).alias("kind"))


FLAT_METER_DAYS_SQL = f"""
SELECT LCLid, day, hh_0 AS value, CASE WHEN hh_0 = 0 THEN 'zero' ELSE 'constant' END AS kind
FROM {_DISTINCT_KEYED}
WHERE {Q.present_count()} = 48 AND list_min({Q.slot_array()}) = list_max({Q.slot_array()})
"""


def fill_missing_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every reading row with interior NULL slots filled by straight-line interpolation."""
    return fill_gaps(tables.meter_days(spark, root))


def fill_gaps(rows: DataFrame) -> DataFrame:
    """Fill each row's interior NULL slots linearly; ``filled`` counts the filled slots."""
    filled = rows.select("LCLid", "day", S.interpolated().alias("f"), S.present_count().alias("n"))
    out = filled.select("LCLid", "day", *[F.col("f")[i].alias(s) for i, s in enumerate(SLOTS)], "n")
    return out.select("LCLid", "day", *SLOTS, (S.present_count() - F.col("n")).cast("int").alias("filled"))
