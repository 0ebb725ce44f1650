"""Load the input tables of a data folder by name.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Each loader reads with the table's declared schema, so columns bind by name,
extra source columns are ignored and a column stored with another type fails
the read instead of being silently retyped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadprofile.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of table ``name`` for a file stream: a one-choice glob, so a single file works as well as a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def meter_days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_days")


def households(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "households")


def bank_holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_holidays")


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_hourly")


def resent_days(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resent_days")
