"""Range refreshes, corrections and published changes against SQL over the same tables, and what they leave alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from loadprofile.schemas import READINGS


def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_previous_rows_across_partitions(spark, odd):
    # Many more partitions than households, so that most of them start within one.
    from loadprofile.operators.previous import with_previous_row
    raw = spark.read.parquet(f"{odd}/meter_days.parquet").select(*READINGS.fieldNames())
    want = with_previous_row(raw).select("LCLid", "day", "hh_0", "hh_0_tm1", "hh_47_tm1").collect()
    names = {"spark.sql.shuffle.partitions": "97", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    got = with_previous_row(raw.repartition(5)).select("LCLid", "day", "hh_0", "hh_0_tm1", "hh_47_tm1").collect()
    for k, v in before.items():
        spark.conf.set(k, v)
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    assert with_previous_row(raw.limit(0)).count() == 0


def small_inputs(spark, rows):
    """Made-up readings, all slots of a row equal, beside empty lookups."""
    readings = spark.createDataFrame([(i, d, *[v] * 48) for i, d, v in rows], READINGS)
    households = spark.createDataFrame([("a", "Std", "ACORN-A", "Affluent", "f")], "LCLid string, stdorToU string, Acorn string, Acorn_grouped string, file string")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    weather = spark.createDataFrame([], "time timestamp_ntz, temperature double, windSpeed double, icon string")
    return readings, households, holidays, weather
