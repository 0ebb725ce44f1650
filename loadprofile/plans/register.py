"""The household register as it should be joined, and an audit of what joining it as delivered does.

The delivered register repeats lines and spells some ids with blanks or in
lower case.  Joined as it is, a repeated line multiplies its household's
readings.  ``household_register`` gives one row per real household instead;
``refresh_audit`` counts, per date, the readings that the daily enrichment
multiplies or leaves without a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.operators.lookups import bounded_broadcast, household_attributes
from loadprofile.sources import tables

ATTRIBUTES = {"tariff": "stdorToU", "acorn_group": "Acorn", "acorn_group_high_level": "Acorn_grouped"}


def clean_id(c: str | Column) -> Column:
    """A household id without blanks around it, in upper case."""
    return F.upper(F.trim(c))


def _usual_forms(lines: DataFrame, attribute: str) -> DataFrame:
    """(attribute, form): per text in lower case, the case form that most lines use; the first in byte order on ties."""
    forms = lines.where(F.col(attribute).isNotNull()).groupBy(attribute).count()
    best = F.min(F.struct(-F.col("count"), F.col(attribute).alias("form")))
    return forms.groupBy(F.lower(attribute).alias(attribute)).agg(best["form"].alias(f"{attribute}_form"))


def household_register(spark: SparkSession, root: str) -> DataFrame:
    """One row per real household, with the attributes its lines agree on and a flag where they contradict each other."""
    lines = household_attributes(tables.households(spark, root))
    lines = lines.select("LCLid", *[F.trim(a).alias(a) for a in ATTRIBUTES])
    agreed = []
    for a in ATTRIBUTES:
        low, high = F.min(F.lower(a)), F.max(F.lower(a))
        agreed += [F.when(low == high, low).alias(a), F.coalesce(low != high, F.lit(False)).alias(f"{a}_differs")]
    # Both sides shrink to one row per delivered id before they meet, however many readings a household has.
    listed = lines.groupBy(clean_id("LCLid").alias("household_id")).agg(F.count("*").alias("lines"), *agreed)
    ids = tables.meter_days(spark, root).select("LCLid").distinct().union(lines.select("LCLid")).where("LCLid IS NOT NULL")
    known = ids.distinct().groupBy(clean_id("LCLid").alias("household_id")).agg(F.count("*").alias("spellings"))
    register = known.join(listed, "household_id", "left")
    for a in ATTRIBUTES:
        register = register.join(_usual_forms(lines, a), a, "left")
    conflicts = [F.coalesce(f"{a}_differs", F.lit(False)) for a in ATTRIBUTES]
    return register.select(
        "household_id", *[F.col(f"{a}_form").alias(a) for a in ATTRIBUTES],
        F.coalesce("lines", F.lit(0)).alias("lines"), "spellings", (conflicts[0] | conflicts[1] | conflicts[2]).alias("conflicting"))


def _agreed_sql(name: str, column: str) -> str:
    return f"""(SELECT f.form FROM (
      SELECT trim({column}, ' ') AS form, row_number() OVER (
        PARTITION BY lower(trim({column}, ' ')) ORDER BY count(*) DESC, trim({column}, ' ')) AS place
      FROM households WHERE {column} IS NOT NULL GROUP BY 1) f
    WHERE f.place = 1 AND l.{name}s = 1 AND lower(f.form) = l.{name}) AS {name}"""


HOUSEHOLD_REGISTER_SQL = f"""
WITH ids AS (
  SELECT upper(trim(LCLid, ' ')) AS household_id, count(DISTINCT LCLid) AS spellings
  FROM (SELECT LCLid FROM households UNION ALL SELECT LCLid FROM meter_days) WHERE LCLid IS NOT NULL GROUP BY 1),
listed AS (
  SELECT upper(trim(LCLid, ' ')) AS household_id, count(*) AS lines,
         {", ".join(f"min(lower(trim({c}, ' '))) AS {a}, count(DISTINCT lower(trim({c}, ' '))) AS {a}s" for a, c in ATTRIBUTES.items())}
  FROM households GROUP BY 1)
SELECT i.household_id, {", ".join(_agreed_sql(a, c) for a, c in ATTRIBUTES.items())},
       coalesce(l.lines, 0) AS lines, i.spellings,
       coalesce(greatest({", ".join(f"l.{a}s" for a in ATTRIBUTES)}) > 1, false) AS conflicting
FROM ids i LEFT JOIN listed l USING (household_id)
"""


def refresh_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per date: readings, rows after enrichment, and readings multiplied or without household, weather or previous day."""
    days = tables.meter_days(spark, root).where("day IS NOT NULL").groupBy("LCLid", "day").agg(F.count("*").alias("n"))
    lines = tables.households(spark, root).groupBy("LCLid").agg(F.count("*").alias("lines"))
    previous = F.lag("day").over(Window.partitionBy("LCLid").orderBy("day"))
    # Rows without an id match nothing, so they need no window; it would put them all in one task.
    named = days.where("LCLid IS NOT NULL").withColumn("follows", F.coalesce(previous == F.date_sub("day", 1), F.lit(False)))
    rows = named.join(lines, "LCLid", "left").unionByName(
        days.where("LCLid IS NULL").withColumns({"follows": F.lit(False), "lines": F.lit(None).cast("long")}))
    some = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    per_day = rows.groupBy(F.col("day").alias("date")).agg(
        F.sum("n").alias("readings"), F.sum(F.col("n") * F.coalesce("lines", F.lit(1))).alias("enriched_rows"),
        some(F.col("lines").isNull()).alias("no_household"), some(F.col("lines") > 1).alias("multiplied"),
        some(~F.col("follows")).alias("no_previous_day"))
    weather = tables.weather_hourly(spark, root).select(F.to_date("time").alias("date"), F.lit(True).alias("seen")).distinct()
    return per_day.join(bounded_broadcast(weather), "date", "left").select(
        *per_day.columns, F.coalesce("seen", F.lit(False)).alias("has_weather"))


REFRESH_AUDIT_SQL = """
SELECT m.day AS date, count(*) AS readings, CAST(sum(greatest(coalesce(h.lines, 0), 1)) AS BIGINT) AS enriched_rows,
       count(*) FILTER (WHERE h.lines IS NULL) AS no_household, count(*) FILTER (WHERE h.lines > 1) AS multiplied,
       count(*) FILTER (WHERE p.day IS NULL) AS no_previous_day,
       m.day IN (SELECT CAST(time AS DATE) FROM weather_hourly) AS has_weather
FROM meter_days m
LEFT JOIN (SELECT LCLid, count(*) AS lines FROM households GROUP BY 1) h ON m.LCLid = h.LCLid
LEFT JOIN (SELECT DISTINCT LCLid, day FROM meter_days) p ON p.LCLid = m.LCLid AND p.day = m.day - 1
WHERE m.day IS NOT NULL GROUP BY m.day
"""
