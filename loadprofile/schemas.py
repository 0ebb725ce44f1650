"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

N_SLOTS = 48
# The half-hour slots of a day: hh_0 covers 00:00-00:29, hh_47 covers 23:30-23:59.
SLOTS = [f"hh_{i}" for i in range(N_SLOTS)]
# Previous-day copies of the slots, as carried in the enriched and ML tables.
LAG_SLOTS = [f"{s}_tm1" for s in SLOTS]

# Weather icons that become daily presence flags, in output order.
WEATHER_FLAGS = ["rain", "snow", "partly-cloudy-night", "partly-cloudy-day", "fog", "cloudy", "clear-night"]
# Daily weather statistics, in output order.
WEATHER_STATS = [
    "temp_max", "temp_min", "temp_mean", "temp_median",
    "wind_speed_max", "wind_speed_min", "wind_speed_mean", "wind_speed_median",
]

READINGS = T.StructType(
    [T.StructField("LCLid", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(s, T.DoubleType()) for s in SLOTS]
)
HOUSEHOLDS = T.StructType([
    T.StructField("LCLid", T.StringType()),
    T.StructField("stdorToU", T.StringType()),
    T.StructField("Acorn", T.StringType()),
    T.StructField("Acorn_grouped", T.StringType()),
    T.StructField("file", T.StringType()),
])
BANK_HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])
WEATHER_HOURLY = T.StructType([
    T.StructField("visibility", T.DoubleType()),
    T.StructField("windBearing", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("dewPoint", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("apparentTemperature", T.DoubleType()),
    T.StructField("windSpeed", T.DoubleType()),
    T.StructField("precipType", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("summary", T.StringType()),
])
RESENT_DAYS = T.StructType(
    READINGS.fields + [T.StructField("sent_at", T.TimestampNTZType())]
)
# Archived CSV files as text: one row per line below the header.
RAW_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "meter_days": READINGS,
    "households": HOUSEHOLDS,
    "bank_holidays": BANK_HOLIDAYS,
    "weather_hourly": WEATHER_HOURLY,
    "resent_days": RESENT_DAYS,
    "raw_lines": RAW_LINES,
}

# Identity and calendar columns of the enriched table, in output order.
IDENTITY = ["lclid", "tariff", "acorn_group", "acorn_group_high_level", "date"]
CALENDAR = ["week_no", "month_no", "bank_holidays", "weekend"]

# The dashboard table: identity, calendar flags and the readings (57 columns).
ANALYTICS_COLUMNS = IDENTITY + CALENDAR + SLOTS
# The ML feature table: no week or month, weather, readings and lags (118 columns).
ML_COLUMNS = IDENTITY + ["bank_holidays", "weekend"] + WEATHER_STATS + WEATHER_FLAGS + SLOTS + LAG_SLOTS
