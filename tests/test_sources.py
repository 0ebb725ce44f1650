"""CSV and Parquet sources: binding by header name, strict types, day partitions with a NULL day."""

from __future__ import annotations

import os
from datetime import date as D

import pytest
from loadprofile.schemas import SLOTS

ORDERED = f"SELECT LCLid, day, {', '.join(SLOTS)} FROM meter_days"


def test_lookup_files(spark, scratch):
    # Made-up files with every kind of text that CSV has to quote.
    from loadprofile.sources import lookups
    for name, text in {
        "households": 'file,Acorn,Acorn_grouped,LCLid,stdorToU\nb.csv," A, ""B""\n\\C ",,mac 1 ,""\n',
        "holidays": "holiday_name,Bank holidays\nNew Year,2024-01-01\nNone,\n",
        "weather": "time,icon,windBearing,temperature,visibility,dewPoint,pressure,apparentTemperature,windSpeed,precipType,humidity,summary\n"
                   "2024-03-31 02:30:00,rain,12,0.1,,,,,3,,,\n",
    }.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(text)
    assert [tuple(r) for r in lookups.read_households(spark, f"{scratch}/households.csv").collect()] == [
        ("mac 1 ", None, ' A, "B"\n\\C ', None, "b.csv")]
    assert [tuple(r) for r in lookups.read_holidays(spark, f"{scratch}/holidays.csv").collect()] == [
        (D(2024, 1, 1), "New Year"), (None, "None")]
    row = lookups.read_weather(spark, f"{scratch}/weather.csv").first()
    assert (str(row.time), row.icon, row.windBearing, row.temperature, row.visibility) == ("2024-03-31 02:30:00", "rain", 12, 0.1, None)
