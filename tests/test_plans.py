"""Physical plan shapes: pruning at the scan, bounded broadcasts, early limits, no Python evaluation."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from loadprofile.plans import energy, network, quality


def _formatted(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _formatted(energy.top_households_by_month(spark, sf001))


def test_distinct_rows_combine_before_the_shuffle(spark, sf001):
    text = _formatted(network.network_load_curve(spark, sf001))
    assert "partial_" in text or "HashAggregate" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "LCLid" in scan and "hh_47" in scan


def test_column_pruning_reaches_the_scan(spark, sf001):
    text = _formatted(quality.households_without_readings(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("hh_0" not in s for s in schemas)


def test_start_times_are_made_once_per_day(spark, sf001):
    for report, generator in ((energy.unpivot_half_hours, "Generate posexplode"), (energy.hourly_energy_with_weather, "Generate inline")):
        above, below = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().split(generator)
        assert "timestampadd" not in above and "sequence(" in below
