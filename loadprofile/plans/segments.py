"""Reports by household segment: demographic group, tariff, day type, season and weather.

Readings are first reduced per household (and per day, month or day type) with
partial aggregation; the register is then joined as one row per household and
attribute combination with its number of lines, and sums are weighted by that
count.  This equals joining every reading to every matching register line, as
the reports define, while the join carries one small row per household
instead of every reading, and a household with a large share of the readings
is already combined before it reaches the join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.functions import calendar as C
from loadprofile.functions import slots as S
from loadprofile.operators.lookups import bounded_broadcast, household_attributes, line_counts, with_holiday_flag
from loadprofile.operators.readings import daily_totals, distinct_rows, keyed, profile_means, slot_sums, with_row_energy
from loadprofile.operators.weather import daily_summary
from loadprofile.plans import sqltext as Q
from loadprofile.plans.enrich import DEFAULT_DATE, processing_date
from loadprofile.schemas import SLOTS, WEATHER_FLAGS
from loadprofile.sources import tables

_DISTINCT_KEYED = "(SELECT DISTINCT * FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL)"
_TOTALS = f"(SELECT LCLid, day, {Q.total(Q.row_sum())} AS daily_kwh FROM {_DISTINCT_KEYED} GROUP BY LCLid, day)"
_HOLIDAYS = "(SELECT DISTINCT holiday_date FROM bank_holidays WHERE holiday_date IS NOT NULL)"


def _day_type(d: str) -> str:
    return (f"CASE WHEN {d} IN {_HOLIDAYS} THEN 'holiday' "
            f"WHEN dayofweek({d}) IN (0, 6) THEN 'weekend' ELSE 'workday' END")
_WEATHER_DAILY = """(SELECT CAST(time AS DATE) AS day, avg(temperature) AS temp_mean,
  """ + ", ".join(f"count(*) FILTER (WHERE icon = '{i}') > 0 AS \"{i}\"" for i in WEATHER_FLAGS) + """
  FROM weather_hourly GROUP BY 1)"""


def _weighted(df: DataFrame, households: DataFrame, attrs: list[str]) -> DataFrame:
    """Left join per-household partial rows to register line counts; unmatched rows weigh 1."""
    lines = line_counts(households, attrs)
    joined = df.join(lines, "LCLid", "left")
    return joined.withColumn("lines", F.coalesce("lines", F.lit(1)))


def acorn_load_share(spark: SparkSession, root: str) -> DataFrame:
    """Each demographic group's share of the day's total household energy."""
    rows = with_row_energy(distinct_rows(tables.meter_days(spark, root)).where(F.col("day").isNotNull()))
    per_hh = rows.groupBy("LCLid", "day").agg(S.total("row_kwh").alias("e"))
    joined = _weighted(per_hh, tables.households(spark, root), ["acorn_group"])
    per_group = joined.groupBy("day", "acorn_group").agg(S.total(F.col("e") * F.col("lines")).alias("energy"))
    day_total = F.sum("energy").over(Window.partitionBy("day"))
    return per_group.select("day", "acorn_group", "energy",
                            F.when(day_total != 0, F.col("energy") / day_total).alias("share"))


ACORN_LOAD_SHARE_SQL = f"""
WITH g AS (
  SELECT m.day, h.Acorn AS acorn_group, {Q.total("m.row_kwh")} AS energy
  FROM (SELECT *, {Q.row_sum()} AS row_kwh FROM (SELECT DISTINCT * FROM meter_days) WHERE day IS NOT NULL) m
  LEFT JOIN households h ON m.LCLid = h.LCLid GROUP BY 1, 2)
SELECT day, acorn_group, energy,
       CASE WHEN sum(energy) OVER (PARTITION BY day) <> 0 THEN energy / sum(energy) OVER (PARTITION BY day) END AS share
FROM g
"""


def load_profile_by_acorn(spark: SparkSession, root: str) -> DataFrame:
    """Mean energy in each half hour per demographic group and tariff."""
    rows = distinct_rows(tables.meter_days(spark, root))
    per_hh = slot_sums(rows, ["LCLid"])
    joined = _weighted(per_hh, tables.households(spark, root), ["acorn_group", "tariff"])
    return profile_means(joined, ["acorn_group", "tariff"], weight="lines",
                         extra=[F.count_distinct("LCLid").alias("households")])


LOAD_PROFILE_BY_ACORN_SQL = f"""
SELECT h.Acorn AS acorn_group, h.stdorToU AS tariff, count(*) AS rows, count(DISTINCT m.LCLid) AS households,
       {", ".join(f"{Q.mean('m.' + s)} AS {s}" for s in SLOTS)}
FROM (SELECT DISTINCT * FROM meter_days) m LEFT JOIN households h ON m.LCLid = h.LCLid GROUP BY 1, 2
"""


def load_profile_by_daytype(spark: SparkSession, root: str) -> DataFrame:
    """Mean half-hourly profile per tariff on workdays, weekends and bank holidays."""
    rows = distinct_rows(tables.meter_days(spark, root)).where(F.col("day").isNotNull())
    days = rows.select("day").distinct()
    typed = with_holiday_flag(days, tables.bank_holidays(spark, root), "day")
    typed = typed.select("day", C.day_type(F.col("day"), F.col("is_holiday")).alias("day_type"))
    per_hh = slot_sums(rows.join(bounded_broadcast(typed), "day"), ["LCLid", "day_type"])
    joined = _weighted(per_hh, tables.households(spark, root), ["tariff"])
    return profile_means(joined, ["tariff", "day_type"], weight="lines")


LOAD_PROFILE_BY_DAYTYPE_SQL = f"""
SELECT h.stdorToU AS tariff, {_day_type("m.day")} AS day_type,
       count(*) AS rows, {", ".join(f"{Q.mean('m.' + s)} AS {s}" for s in SLOTS)}
FROM (SELECT DISTINCT * FROM meter_days WHERE day IS NOT NULL) m LEFT JOIN households h ON m.LCLid = h.LCLid
GROUP BY 1, 2
"""


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean half-hourly profile per month of year and coarse demographic group."""
    rows = distinct_rows(tables.meter_days(spark, root)).where(F.col("day").isNotNull())
    per_hh = slot_sums(rows.withColumn("month_no", C.month_no(F.col("day"))), ["LCLid", "month_no"])
    joined = _weighted(per_hh, tables.households(spark, root), ["acorn_group_high_level"])
    return profile_means(joined, ["month_no", "acorn_group_high_level"], weight="lines")


SEASONAL_PROFILE_SQL = f"""
SELECT CAST(month(m.day) AS INTEGER) AS month_no, h.Acorn_grouped AS acorn_group_high_level, count(*) AS rows,
       {", ".join(f"{Q.mean('m.' + s)} AS {s}" for s in SLOTS)}
FROM (SELECT DISTINCT * FROM meter_days WHERE day IS NOT NULL) m LEFT JOIN households h ON m.LCLid = h.LCLid
GROUP BY 1, 2
"""


def _typed_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = daily_totals(tables.meter_days(spark, root)).where(F.col("daily_kwh").isNotNull())
    days = totals.select("day").distinct()
    typed = with_holiday_flag(days, tables.bank_holidays(spark, root), "day")
    typed = typed.select("day", C.day_type(F.col("day"), F.col("is_holiday")).alias("day_type"))
    return totals.join(bounded_broadcast(typed), "day")


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean household daily energy on bank holidays, weekends and workdays, per coarse group."""
    totals = _typed_totals(spark, root)
    per_hh = totals.groupBy("LCLid", "day_type").agg(S.total("daily_kwh").alias("e"), F.count(F.lit(1)).alias("n"))
    joined = _weighted(per_hh, tables.households(spark, root), ["acorn_group_high_level"])
    agg = joined.groupBy("acorn_group_high_level", "day_type").agg(
        S.total(F.col("e") * F.col("lines")).alias("e"), F.sum(F.col("n") * F.col("lines")).alias("household_days"))
    return agg.select("acorn_group_high_level", "day_type", (F.col("e") / F.col("household_days")).alias("mean_kwh"),
                      "household_days")


HOLIDAY_EFFECT_SQL = f"""
SELECT h.Acorn_grouped AS acorn_group_high_level, {_day_type("t.day")} AS day_type,
       {Q.mean("t.daily_kwh")} AS mean_kwh, count(*) AS household_days
FROM {_TOTALS} t LEFT JOIN households h ON t.LCLid = h.LCLid WHERE t.daily_kwh IS NOT NULL GROUP BY 1, 2
"""


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather: temperature and wind statistics and icon presence flags per calendar day."""
    return daily_summary(tables.weather_hourly(spark, root))


WEATHER_DAILY_SQL = """
SELECT CAST(time AS DATE) AS day,
       max(temperature) AS temp_max, min(temperature) AS temp_min, avg(temperature) AS temp_mean,
       median(temperature) AS temp_median,
       max(windSpeed) AS wind_speed_max, min(windSpeed) AS wind_speed_min, avg(windSpeed) AS wind_speed_mean,
       median(windSpeed) AS wind_speed_median,
       """ + ",\n       ".join(f"count(*) FILTER (WHERE icon = '{i}') > 0 AS \"{i}\"" for i in WEATHER_FLAGS) + """
FROM weather_hourly GROUP BY 1
"""


def weather_icon_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean household daily energy on days with and without each weather icon."""
    totals = daily_totals(tables.meter_days(spark, root)).where(F.col("daily_kwh").isNotNull())
    per_day = totals.groupBy("day").agg(S.total("daily_kwh").alias("e"), F.count(F.lit(1)).alias("n"))
    flags = daily_summary(tables.weather_hourly(spark, root)).select("day", *WEATHER_FLAGS)
    joined = per_day.join(bounded_broadcast(flags), "day")
    long = joined.select("e", "n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("icon"), F.col(f"`{i}`").alias("present")) for i in WEATHER_FLAGS])))
    agg = long.groupBy("icon", "present").agg(S.total("e").alias("e"), F.sum("n").alias("household_days"))
    return agg.select("icon", "present", (F.col("e") / F.col("household_days")).alias("mean_kwh"), "household_days")


WEATHER_ICON_EFFECT_SQL = f"""
WITH j AS (SELECT t.daily_kwh, w.* FROM {_TOTALS} t JOIN {_WEATHER_DAILY} w ON t.day = w.day
           WHERE t.daily_kwh IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{i}' AS icon, \"{i}\" AS present, {Q.mean('daily_kwh')} AS mean_kwh, count(*) AS household_days "
    f"FROM j GROUP BY 1, 2" for i in WEATHER_FLAGS)


def _temperature_pairs(spark: SparkSession, root: str) -> DataFrame:
    totals = daily_totals(tables.meter_days(spark, root)).where(F.col("daily_kwh").isNotNull())
    temps = (daily_summary(tables.weather_hourly(spark, root)).where(F.col("temp_mean").isNotNull())
             .select("day", "temp_mean"))
    return totals.join(bounded_broadcast(temps), "day")


def _fit(x: str, y: str):
    """Aggregates for a least-squares line of y on x: pairs, slope, intercept, correlation."""
    vx, vy = F.var_samp(x), F.var_samp(y)
    ok = (F.count(F.lit(1)) > 1) & (vx > 0)
    slope = F.when(ok, F.covar_samp(x, y) / vx)
    intercept = F.when(ok, F.avg(y) - F.covar_samp(x, y) / vx * F.avg(x))
    # ``F.corr`` divides by zero, which fails, where y doesn't vary; this is worked out only where both do.
    corr = F.when(ok & (vy > 0), F.covar_samp(x, y) / (F.sqrt(vx) * F.sqrt(vy)))
    return F.count(F.lit(1)), slope, intercept, corr


def temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and least-squares slope of household daily energy on daily mean temperature."""
    pairs = _temperature_pairs(spark, root)
    groups = household_attributes(tables.households(spark, root)).select("LCLid", "acorn_group")
    joined = pairs.join(groups, "LCLid", "left")
    n, slope, _, corr = _fit("temp_mean", "daily_kwh")
    ok = corr.isNotNull()
    return joined.groupBy("acorn_group").agg(n.alias("pairs"), corr.alias("correlation"),
                                             F.when(ok, slope).alias("slope"))


TEMPERATURE_CORRELATION_SQL = f"""
SELECT h.Acorn AS acorn_group, count(*) AS pairs,
       CASE WHEN count(*) > 1 AND var_samp(w.temp_mean) > 0 AND var_samp(t.daily_kwh) > 0
            THEN corr(t.daily_kwh, w.temp_mean) END AS correlation,
       CASE WHEN count(*) > 1 AND var_samp(w.temp_mean) > 0 AND var_samp(t.daily_kwh) > 0
            THEN regr_slope(t.daily_kwh, w.temp_mean) END AS slope
FROM {_TOTALS} t JOIN {_WEATHER_DAILY} w ON t.day = w.day LEFT JOIN households h ON t.LCLid = h.LCLid
WHERE t.daily_kwh IS NOT NULL AND w.temp_mean IS NOT NULL GROUP BY 1
"""


def heating_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per household, the least-squares change in daily energy per degree of daily mean temperature."""
    pairs = _temperature_pairs(spark, root)
    n, slope, intercept, corr = _fit("temp_mean", "daily_kwh")
    return pairs.groupBy("LCLid").agg(n.alias("pairs"), slope.alias("slope"), intercept.alias("intercept"),
                                      (corr * corr).alias("r2"))


HEATING_SENSITIVITY_SQL = f"""
SELECT t.LCLid, count(*) AS pairs,
       CASE WHEN count(*) > 1 AND var_samp(w.temp_mean) > 0 THEN regr_slope(t.daily_kwh, w.temp_mean) END AS slope,
       CASE WHEN count(*) > 1 AND var_samp(w.temp_mean) > 0 THEN regr_intercept(t.daily_kwh, w.temp_mean) END AS intercept,
       CASE WHEN count(*) > 1 AND var_samp(w.temp_mean) > 0 AND var_samp(t.daily_kwh) > 0
            THEN regr_r2(t.daily_kwh, w.temp_mean) END AS r2
FROM {_TOTALS} t JOIN {_WEATHER_DAILY} w ON t.day = w.day
WHERE t.daily_kwh IS NOT NULL AND w.temp_mean IS NOT NULL GROUP BY 1
"""

# Evening peak slots, 16:00 to 19:59.
EVENING_SLOTS = [f"hh_{i}" for i in range(32, 40)]


def tariff_monthly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per month and tariff: households, mean energy per reading row and the evening-peak share."""
    rows = distinct_rows(tables.meter_days(spark, root)).where(F.col("day").isNotNull())
    rows = rows.select("LCLid", C.month_start(F.col("day")).alias("month"),
                       S.slot_sum().alias("row_kwh"), S.slot_sum(EVENING_SLOTS).alias("peak_kwh"))
    per_hh = rows.groupBy("LCLid", "month").agg(
        S.total("row_kwh").alias("e"), F.count("row_kwh").alias("n"), S.total("peak_kwh").alias("p"))
    joined = _weighted(per_hh, tables.households(spark, root), ["tariff"])
    w = F.col("lines")
    agg = joined.groupBy("month", "tariff").agg(
        F.count_distinct("LCLid").alias("households"),
        S.total(F.col("e") * w).alias("e"), F.sum(F.col("n") * w).alias("n"), S.total(F.col("p") * w).alias("p"))
    return agg.select("month", "tariff", "households", (F.col("e") / F.col("n")).alias("mean_row_kwh"),
                      F.when(F.col("e") != 0, F.coalesce(F.col("p"), F.lit(0.0)) / F.col("e")).alias("peak_share"))


TARIFF_MONTHLY_COMPARISON_SQL = f"""
SELECT CAST(date_trunc('month', m.day) AS DATE) AS month, h.stdorToU AS tariff, count(DISTINCT m.LCLid) AS households,
       {Q.mean("m.row_kwh")} AS mean_row_kwh,
       CASE WHEN {Q.total("m.row_kwh")} <> 0 THEN coalesce({Q.total("m.peak_kwh")}, 0) / {Q.total("m.row_kwh")} END
         AS peak_share
FROM (SELECT LCLid, day, {Q.row_sum()} AS row_kwh, {Q.row_sum(EVENING_SLOTS)} AS peak_kwh
      FROM (SELECT DISTINCT * FROM meter_days WHERE day IS NOT NULL)) m
LEFT JOIN households h ON m.LCLid = h.LCLid GROUP BY 1, 2
"""


def approx_energy_quantiles_by_acorn(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of household daily energy per demographic group.

    ``percentile_approx`` keeps a fixed-size sketch per group and task, so a
    group with a third of all household days costs no more shuffle than any
    other; the rank error is at most 1/``accuracy`` of the group's count.
    """
    totals = daily_totals(tables.meter_days(spark, root)).where(F.col("daily_kwh").isNotNull())
    groups = household_attributes(tables.households(spark, root)).select("LCLid", "acorn_group")
    joined = totals.join(groups, "LCLid", "left")
    q = F.percentile_approx("daily_kwh", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = joined.groupBy("acorn_group").agg(F.count(F.lit(1)).alias("household_days"), q.alias("q"))
    return agg.select("acorn_group", "household_days", *[F.col("q")[i].alias(n) for i, n in
                                                          enumerate(["p25", "p50", "p75", "p90"])])


def acorn_categories(spark: SparkSession, root: str, date=DEFAULT_DATE) -> DataFrame:
    """Demographic groups among a date's readings, with joined row counts: the one-hot categories."""
    d = processing_date(date)
    rows = tables.meter_days(spark, root).where(F.col("day") == F.lit(d)).select("LCLid")
    joined = rows.join(tables.households(spark, root).select("LCLid", "Acorn"), "LCLid")
    return (joined.where(F.col("Acorn").isNotNull()).groupBy(F.col("Acorn").alias("acorn_group"))
            .agg(F.count(F.lit(1)).alias("readings")))


def sample_households_by_acorn(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Stratified random sample: exactly ceil(fraction * n) households of each demographic group.

    Each household gets a seeded 64-bit hash as its random key.  Instead of
    ranking a whole group in one task, keys are counted in 4,096 buckets per
    group; the bucket holding the group's cut-off is found from those counts,
    every household in a lower bucket is taken, and only the households of the
    cut-off bucket (about 1/4,096 of the group) are ranked to fill the rest.
    """
    frac = Decimal(str(fraction))
    hh = tables.households(spark, root).groupBy("LCLid").agg(F.min("Acorn").alias("acorn_group"))
    h = F.xxhash64(F.lit(seed), F.col("LCLid"))
    keyed_hh = hh.select("LCLid", "acorn_group", h.alias("h"), F.shiftrightunsigned(h, 52).alias("bucket"))
    counts = keyed_hh.groupBy("acorn_group", "bucket").agg(F.count(F.lit(1)).alias("c"))
    g = Window.partitionBy("acorn_group")
    counts = counts.select("*", F.sum("c").over(g.orderBy("bucket")).alias("upto"),
                           F.ceil(F.lit(frac) * F.sum("c").over(g)).alias("k"))
    cut = (counts.where((F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("c") < F.col("k")))
           .select(F.col("acorn_group").alias("cut_group"), F.col("bucket").alias("cut_bucket"),
                   (F.col("k") - F.col("upto") + F.col("c")).alias("need")))
    j = keyed_hh.join(bounded_broadcast(cut), F.col("acorn_group").eqNullSafe(F.col("cut_group")))
    below = j.where(F.col("bucket") < F.col("cut_bucket")).select("LCLid", "acorn_group")
    rank = F.row_number().over(Window.partitionBy("acorn_group").orderBy("h", "LCLid"))
    edge = (j.where(F.col("bucket") == F.col("cut_bucket")).select("LCLid", "acorn_group", "need", rank.alias("r"))
            .where(F.col("r") <= F.col("need")))
    return below.unionByName(edge.select("LCLid", "acorn_group"))


def peak_coincidence_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Per month and demographic group, the group's peak load against the sum of its households' own peaks."""
    readings = distinct_rows(keyed(tables.meter_days(spark, root)))
    # Versions of one household day are averaged; loads stay 48 columns wide until the groups are summed.
    loads = readings.groupBy("LCLid", "day").agg(*[S.mean(s).alias(s) for s in SLOTS])
    loads = loads.withColumn("month", F.trunc("day", "month")).where(~S.all_null())
    members = household_attributes(tables.households(spark, root)).select("LCLid", "acorn_group").distinct()
    loads = loads.join(members, "LCLid", "left")
    group = ["month", "acorn_group"]

    own = loads.groupBy(*group, "LCLid").agg(F.max(S.slot_max()).alias("own_peak"))
    own = own.groupBy(*group).agg(F.count("*").alias("households"), S.total("own_peak").alias("sum_of_peaks_kwh"))
    days = loads.groupBy(*group, "day").agg(*[S.total(s).alias(s) for s in SLOTS])
    peak = F.max(F.struct(S.slot_max().alias("kwh"), (-F.unix_date("day")).alias("earliest"), S.peak_slot().alias("slot")))
    peaks = days.groupBy(*group).agg(peak.alias("peak"))
    start = (F.date_from_unix_date(-F.col("peak.earliest")).cast("timestamp_ntz")
             + F.make_dt_interval(mins=F.col("peak.slot") * 30))
    same = (own["month"] == peaks["month"]) & own["acorn_group"].eqNullSafe(peaks["acorn_group"])
    return own.join(peaks, same).select(
        own["month"], own["acorn_group"], "households", F.col("peak.kwh").alias("group_peak_kwh"), start.alias("peak_time"),
        "sum_of_peaks_kwh", F.when(F.col("sum_of_peaks_kwh") > 0, F.col("peak.kwh") / F.col("sum_of_peaks_kwh")).alias("coincidence"))


PEAK_COINCIDENCE_BY_GROUP_SQL = f"""
WITH loads AS (
  SELECT LCLid, day, i, avg(v) AS kwh FROM (
    SELECT LCLid, day, unnest({Q.slot_array()}) AS v, unnest(range(48)) AS i FROM {_DISTINCT_KEYED})
  WHERE v IS NOT NULL GROUP BY 1, 2, 3),
grouped AS (
  SELECT CAST(date_trunc('month', l.day) AS DATE) AS month, h.Acorn AS acorn_group, l.*
  FROM loads l LEFT JOIN (SELECT DISTINCT LCLid, Acorn FROM households) h ON h.LCLid = l.LCLid),
own AS (
  SELECT month, acorn_group, count(*) AS households, sum(peak) AS sum_of_peaks_kwh
  FROM (SELECT month, acorn_group, LCLid, max(kwh) AS peak FROM grouped GROUP BY 1, 2, 3) GROUP BY 1, 2),
slots AS (
  SELECT month, acorn_group, day + to_minutes(CAST(30 * i AS BIGINT)) AS peak_time, round(sum(kwh), 6) AS group_peak_kwh
  FROM grouped GROUP BY month, acorn_group, day, i),
peaks AS (
  SELECT * FROM slots QUALIFY row_number() OVER (PARTITION BY month, acorn_group ORDER BY group_peak_kwh DESC, peak_time) = 1)
SELECT o.month, o.acorn_group, o.households, p.group_peak_kwh, p.peak_time, o.sum_of_peaks_kwh,
       CASE WHEN o.sum_of_peaks_kwh > 0 THEN p.group_peak_kwh / o.sum_of_peaks_kwh END AS coincidence
FROM own o JOIN peaks p ON o.month = p.month AND o.acorn_group IS NOT DISTINCT FROM p.acorn_group
"""
