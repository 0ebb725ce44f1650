"""Each report equals its expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from loadprofile.plans import deliveries, energy, network, quality, register, segments
from tests.compare import assert_same_rows

CASES = [
    (network.network_load_curve, network.NETWORK_LOAD_CURVE_SQL),
    (network.network_daily_peak, network.NETWORK_DAILY_PEAK_SQL),
    (network.load_duration_curve, network.LOAD_DURATION_CURVE_SQL),
]

CASES += [
    (energy.daily_energy_stats, energy.DAILY_ENERGY_STATS_SQL),
    (energy.monthly_energy, energy.MONTHLY_ENERGY_SQL),
    (energy.iso_week_energy, energy.ISO_WEEK_ENERGY_SQL),
    (energy.rolling_7day_energy, energy.ROLLING_7DAY_ENERGY_SQL),
    (energy.week_over_week_change, energy.WEEK_OVER_WEEK_CHANGE_SQL),
    (energy.household_peak_day, energy.HOUSEHOLD_PEAK_DAY_SQL),
    (energy.peak_slot_per_household_day, energy.PEAK_SLOT_PER_HOUSEHOLD_DAY_SQL),
    (energy.top_households_by_month, energy.TOP_HOUSEHOLDS_BY_MONTH_SQL),
    (energy.baseload_per_household, energy.BASELOAD_PER_HOUSEHOLD_SQL),
    (energy.unpivot_half_hours, energy.UNPIVOT_HALF_HOURS_SQL),
    (energy.hourly_energy_with_weather, energy.HOURLY_ENERGY_WITH_WEATHER_SQL),
    (energy.consumption_anomalies, energy.CONSUMPTION_ANOMALIES_SQL),
    (energy.daily_active_households, energy.DAILY_ACTIVE_HOUSEHOLDS_SQL),
    (energy.monthly_profile_drift, energy.MONTHLY_PROFILE_DRIFT_SQL),
]

CASES += [
    (quality.missing_slots_report, quality.MISSING_SLOTS_REPORT_SQL),
    (quality.coverage_gaps, quality.COVERAGE_GAPS_SQL),
    (quality.duplicate_readings_report, quality.DUPLICATE_READINGS_REPORT_SQL),
    (quality.orphan_readings, quality.ORPHAN_READINGS_SQL),
    (quality.households_without_readings, quality.HOUSEHOLDS_WITHOUT_READINGS_SQL),
    (quality.household_lifespan, quality.HOUSEHOLD_LIFESPAN_SQL),
    (quality.weather_coverage_report, quality.WEATHER_COVERAGE_REPORT_SQL),
    (quality.weather_hourly_dedup, quality.WEATHER_HOURLY_DEDUP_SQL),
    (quality.flat_meter_days, quality.FLAT_METER_DAYS_SQL),
]

CASES += [
    (segments.acorn_load_share, segments.ACORN_LOAD_SHARE_SQL),
    (segments.load_profile_by_acorn, segments.LOAD_PROFILE_BY_ACORN_SQL),
    (segments.load_profile_by_daytype, segments.LOAD_PROFILE_BY_DAYTYPE_SQL),
    (segments.seasonal_profile, segments.SEASONAL_PROFILE_SQL),
    (segments.holiday_effect, segments.HOLIDAY_EFFECT_SQL),
    (segments.weather_daily, segments.WEATHER_DAILY_SQL),
    (segments.weather_icon_effect, segments.WEATHER_ICON_EFFECT_SQL),
    (segments.temperature_correlation, segments.TEMPERATURE_CORRELATION_SQL),
    (segments.heating_sensitivity, segments.HEATING_SENSITIVITY_SQL),
    (segments.tariff_monthly_comparison, segments.TARIFF_MONTHLY_COMPARISON_SQL),
    (segments.peak_coincidence_by_group, segments.PEAK_COINCIDENCE_BY_GROUP_SQL),
    (deliveries.trusted_readings, deliveries.TRUSTED_READINGS_SQL),
    (register.household_register, register.HOUSEHOLD_REGISTER_SQL),
    (register.refresh_audit, register.REFRESH_AUDIT_SQL),
]

CASES += [
    (deliveries.resent_changes_report, deliveries.RESENT_CHANGES_REPORT_SQL),
    (deliveries.readings_with_deliveries, deliveries.READINGS_WITH_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, root), root, sql)
