"""Lines fitted to energy and temperature, for households whose energy never changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loadprofile.plans import segments
from loadprofile.schemas import HOUSEHOLDS, READINGS, WEATHER_HOURLY


def test_constant_energy_has_a_flat_line(spark, scratch):
    # Made-up readings: "flat" uses the same every day, "steady" twice its degrees.
    days = [1, 2, 3]
    readings = [("flat", date(2024, 1, d), *[0.5] * 48) for d in days]
    readings += [("steady", date(2024, 1, d), 2.0 * d, *[0.0] * 47) for d in days]
    weather = [(None, None, float(d), datetime(2024, 1, d), *[None] * 8) for d in days]
    groups = [(name, "Std", name, name, "f") for name in ("flat", "steady")]
    for name, rows, schema in (("meter_days", readings, READINGS), ("weather_hourly", weather, WEATHER_HOURLY), ("households", groups, HOUSEHOLDS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    fitted = {r.LCLid: tuple(r)[1:] for r in segments.heating_sensitivity(spark, scratch).collect()}
    assert fitted["flat"] == (3, 0.0, 24.0, None)
    assert fitted["steady"] == pytest.approx((3, 2.0, 0.0, 1.0))
    related = {r.acorn_group: tuple(r)[1:] for r in segments.temperature_correlation(spark, scratch).collect()}
    assert related["flat"] == (3, None, None)
    assert related["steady"] == pytest.approx((3, 1.0, 2.0))
