"""Reports on late deliveries of household days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.operators.deliveries import KEY, apply_deliveries, latest_deliveries
from loadprofile.plans import sqltext as Q
from loadprofile.plans.register import clean_id
from loadprofile.schemas import SLOTS
from loadprofile.sources import tables


def resent_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """For each re-delivered household day, how the latest delivery differs from the first one.

    Only readings whose key was re-delivered take part: a semi join keyed by
    (household, day) filters them before they are de-duplicated, so the
    shuffle carries a few percent of the readings.
    """
    latest = latest_deliveries(tables.resent_days(spark, root))
    old = tables.meter_days(spark, root).join(latest.select(*KEY), KEY, "left_semi").distinct()
    new = latest.select(*KEY, *[F.col(s).alias("new_" + s) for s in SLOTS])
    pairs = old.join(new, KEY)
    agg = pairs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("old_rows"),
        S.total(S.slot_sum()).alias("old_kwh"),
        *[F.max(F.col(s).eqNullSafe(F.col("new_" + s)).cast("int")).alias("m_" + s) for s in SLOTS])
    matches = sum((F.col("m_" + s) for s in SLOTS[1:]), F.col("m_" + SLOTS[0]))
    out = latest.join(agg, KEY, "left")
    return out.select(
        *KEY, "sent_at", S.slot_sum().alias("new_kwh"),
        F.coalesce("old_rows", F.lit(0)).alias("old_rows"), "old_kwh",
        (F.lit(len(SLOTS)) - matches).cast("int").alias("changed_slots"),
        F.datediff(F.to_date("sent_at"), F.col("day")).cast("int").alias("delay_days"))


# Same tie-break as ``latest_deliveries``.
_TIE_BREAK = ", ".join(f"{s} ASC NULLS LAST" for s in SLOTS)

RESENT_CHANGES_REPORT_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LCLid, day ORDER BY sent_at DESC, {_TIE_BREAK}) AS rn FROM resent_days)
  WHERE rn = 1),
old AS (SELECT DISTINCT m.* FROM meter_days m JOIN latest l ON m.LCLid = l.LCLid AND m.day = l.day),
cmp AS (
  SELECT o.LCLid, o.day, count(*) AS old_rows, {Q.total(Q.row_sum(prefix="o."))} AS old_kwh,
         {" + ".join(f"max(CAST(o.{s} IS NOT DISTINCT FROM l.{s} AS INTEGER))" for s in SLOTS)} AS matches
  FROM old o JOIN latest l ON o.LCLid = l.LCLid AND o.day = l.day GROUP BY 1, 2)
SELECT l.LCLid, l.day, l.sent_at, {Q.row_sum(prefix="l.")} AS new_kwh, coalesce(c.old_rows, 0) AS old_rows, c.old_kwh,
       CAST(48 - c.matches AS INTEGER) AS changed_slots,
       CAST(datediff('day', l.day, CAST(l.sent_at AS DATE)) AS INTEGER) AS delay_days
FROM latest l LEFT JOIN cmp c ON l.LCLid = c.LCLid AND l.day = c.day
"""


def readings_with_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The readings after applying every late delivery (latest per household day wins)."""
    return apply_deliveries(tables.meter_days(spark, root), latest_deliveries(tables.resent_days(spark, root)))


READINGS_WITH_DELIVERIES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LCLid, day ORDER BY sent_at DESC, {_TIE_BREAK}) AS rn FROM resent_days)
  WHERE rn = 1)
SELECT LCLid, day, {Q.slot_list()} FROM meter_days m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.LCLid = m.LCLid AND l.day = m.day)
UNION ALL SELECT LCLid, day, {Q.slot_list()} FROM latest
"""


def trusted_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per real household and day: its latest delivery if there is one, else the mean of its versions.

    Ids are cleaned first, so one household's spellings meet.  ``versions`` counts the distinct sets of slots among the first
    readings, ``resent`` tells whether the day was delivered again.
    """
    cleaned = lambda df: df.where("LCLid IS NOT NULL AND day IS NOT NULL").withColumn("LCLid", clean_id("LCLid"))
    versions = cleaned(tables.meter_days(spark, root)).distinct().groupBy(*KEY).agg(
        F.count("*").alias("versions"), *[S.mean(s).alias(f"mean_{s}") for s in SLOTS])
    latest = latest_deliveries(cleaned(tables.resent_days(spark, root)))
    resent = F.col("sent_at").isNotNull()
    return versions.join(latest, KEY, "full").select(
        F.col("LCLid").alias("household_id"), "day", *[F.when(resent, F.col(s)).otherwise(F.col(f"mean_{s}")).alias(s) for s in SLOTS],
        F.coalesce("versions", F.lit(0)).alias("versions"), resent.alias("resent"))


TRUSTED_READINGS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT * REPLACE (upper(trim(LCLid, ' ')) AS LCLid), row_number() OVER (
      PARTITION BY upper(trim(LCLid, ' ')), day ORDER BY sent_at DESC, {_TIE_BREAK}) AS rn FROM resent_days) WHERE rn = 1),
versions AS (
  SELECT LCLid, day, count(*) AS versions, {", ".join(f"{Q.mean(s)} AS {s}" for s in SLOTS)}
  FROM (SELECT DISTINCT upper(trim(LCLid, ' ')) AS LCLid, day, {Q.slot_list()} FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL)
  GROUP BY 1, 2)
SELECT coalesce(v.LCLid, l.LCLid) AS household_id, coalesce(v.day, l.day) AS day,
       {", ".join(f"CASE WHEN l.rn = 1 THEN l.{s} ELSE v.{s} END AS {s}" for s in SLOTS)},
       coalesce(v.versions, 0) AS versions, l.rn IS NOT NULL AS resent
FROM versions v FULL JOIN latest l ON v.LCLid = l.LCLid AND v.day = l.day
"""
