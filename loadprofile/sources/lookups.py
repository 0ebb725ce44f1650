"""The three lookup files as they are delivered: CSV with a header line.

Columns bind by name, in whatever order a file has them.  Texts may hold commas, doubled quotes and line breaks, and keep
their blanks; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadprofile.schemas import BANK_HOLIDAYS, HOUSEHOLDS, WEATHER_HOURLY
from loadprofile.sources.files import CSV_DOUBLED_QUOTES, read_csv

# The holiday file has its date under this name.
HOLIDAY_DATE = "Bank holidays"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = read_csv(spark, path, texts, multiLine=True, **CSV_DOUBLED_QUOTES)
    return raw.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_households(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, HOUSEHOLDS)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    named = {"holiday_date": HOLIDAY_DATE}
    schema = T.StructType([T.StructField(named.get(f.name, f.name), f.dataType) for f in BANK_HOLIDAYS.fields])
    return _read(spark, path, schema).withColumnRenamed(HOLIDAY_DATE, "holiday_date")


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, WEATHER_HOURLY)
