"""Hourly weather rolled up to days, and hourly de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprofile.schemas import WEATHER_FLAGS


def daily_summary(hourly: DataFrame) -> DataFrame:
    """One row per calendar day of ``time``: temperature and wind statistics and icon flags.

    ``temp_*`` and ``wind_speed_*`` are the max, min, mean and exact median of
    the day's non-NULL values (NULL when there are none).  Each icon flag is
    true when some hour of the day has exactly that icon and false otherwise,
    so a day with weather never has a NULL flag; a day without weather rows has
    no row here, and a left join gives it NULL everywhere.  Every row of the
    day counts, repeated hours included.
    """
    aggs = []
    for src, name in (("temperature", "temp"), ("windSpeed", "wind_speed")):
        aggs += [
            F.max(src).alias(f"{name}_max"),
            F.min(src).alias(f"{name}_min"),
            F.avg(src).alias(f"{name}_mean"),
            F.median(src).alias(f"{name}_median"),
        ]
    aggs += [(F.count_if(F.coalesce(F.col("icon") == icon, F.lit(False))) > 0).alias(icon) for icon in WEATHER_FLAGS]
    return hourly.groupBy(F.to_date("time").alias("day")).agg(*aggs)


def hourly_dedup(hourly: DataFrame) -> DataFrame:
    """One row per distinct ``time``: measures averaged, bearing and texts take the smallest value.

    NULLs are skipped; a value is NULL only when every row of that time has it
    NULL.  Text is compared as stored, in byte order.
    """
    doubles = ["visibility", "temperature", "dewPoint", "pressure", "apparentTemperature", "windSpeed", "humidity"]
    aggs = {c: F.avg(c) for c in doubles}
    aggs["windBearing"] = F.min("windBearing")
    for c in ("precipType", "icon", "summary"):
        aggs[c] = F.min(c)
    order = ["visibility", "windBearing", "temperature", "dewPoint", "pressure", "apparentTemperature",
             "windSpeed", "precipType", "icon", "humidity", "summary"]
    return hourly.groupBy("time").agg(*[aggs[c].alias(c) for c in order])
