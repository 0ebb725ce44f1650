"""Properties of reports whose result is not fixed exactly: sketches, samples, interpolation."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.plans import energy, quality, segments
from loadprofile.schemas import READINGS, SLOTS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_households_within_bound(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {r["day"]: (r["households_est"], r["rows"]) for r in energy.approx_daily_active_households(spark, root).collect()}
    exact = duckdb.sql(f"SELECT day, count(DISTINCT LCLid), count(*) FROM '{root}/meter_days.parquet' "
                       "WHERE day IS NOT NULL GROUP BY day").fetchall()
    assert len(got) == len(exact)
    for day, n, rows in exact:
        est, got_rows = got[day]
        assert got_rows == rows
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = segments.approx_energy_quantiles_by_acorn(spark, root).collect()
    totals = duckdb.sql(f"""
        WITH t AS (SELECT LCLid, day, sum({' + '.join(f'coalesce({s}, 0)' for s in SLOTS)}) AS v,
                          sum({' + '.join(f'CAST({s} IS NOT NULL AS INT)' for s in SLOTS)}) AS n
                   FROM (SELECT DISTINCT * FROM '{root}/meter_days.parquet' WHERE LCLid IS NOT NULL AND day IS NOT NULL)
                   GROUP BY 1, 2)
        SELECT h.Acorn, t.v FROM t LEFT JOIN '{root}/households.parquet' h ON t.LCLid = h.LCLid WHERE t.n > 0
    """).fetchall()
    groups = {}
    for g, v in totals:
        groups.setdefault(g, []).append(v)
    assert {r["acorn_group"] for r in out} == set(groups)
    for r in out:
        vals = sorted(groups[r["acorn_group"]])
        n = len(vals)
        assert r["household_days"] == n
        assert r["p25"] <= r["p50"] <= r["p75"] <= r["p90"]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = sum(1 for v in vals if v < r[name] - 1e-9)
            hi = sum(1 for v in vals if v <= r[name] + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("fraction", [0.1, 0.5])
def test_stratified_sample_sizes(spark, data_dir, folder, fraction):
    root = f"{data_dir}/{folder}"
    got = segments.sample_households_by_acorn(spark, root, fraction=fraction, seed=3).collect()
    again = segments.sample_households_by_acorn(spark, root, fraction=fraction, seed=3).collect()
    assert sorted(got) == sorted(again)
    ids = [r["LCLid"] for r in got]
    assert len(ids) == len(set(ids))
    groups = dict(duckdb.sql(f"SELECT LCLid, min(Acorn) FROM '{root}/households.parquet' GROUP BY 1").fetchall())
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    taken = {}
    for r in got:
        assert groups[r["LCLid"]] == r["acorn_group"]
        taken[r["acorn_group"]] = taken.get(r["acorn_group"], 0) + 1
    for g, n in sizes.items():
        assert taken.get(g, 0) == math.ceil(round(fraction * n, 9))


def _interpolate(values):
    out = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is None:
            before = [a for a in known if a < i]
            after = [b for b in known if b > i]
            if before and after:
                a, b = before[-1], after[0]
                out[i] = values[a] + (values[b] - values[a]) * (i - a) / (b - a)
    return out


def test_interpolation_equals_brute_force(spark):
    patterns = [
        [None] * 48,
        [1.0] + [None] * 46 + [3.0],
        [None, None, 2.0, None, 4.0] + [None] * 43,
        [float(i % 7) if i % 3 else None for i in range(48)],
        [0.5] * 48,
        [None] * 47 + [9.0],
        [-1.0, None, None, 5.0] + [None] * 40 + [2.0, None, 0.0, None],
    ]
    rows = [Row(LCLid="MAC000000001", day=None, **dict(zip(SLOTS, p))) for p in patterns]
    df = spark.createDataFrame(rows, READINGS)
    got = df.select(S.interpolated().alias("f")).collect()
    for p, r in zip(patterns, got):
        expected = _interpolate(p)
        assert all((e is None and g is None) or abs(e - g) < 1e-12 for e, g in zip(expected, r["f"]))


def test_fill_missing_slots_equals_brute_force(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/odd/meter_days.parquet").select(*READINGS.fieldNames())
    got = quality.fill_gaps(src).collect()
    expected = []
    for r in src.collect():
        raw = [r[s] for s in SLOTS]
        filled = _interpolate(raw)
        expected.append((r["LCLid"], r["day"], *filled, sum(1 for a, b in zip(raw, filled) if a is None and b is not None)))
    def key(row):
        return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)
    got = sorted((tuple(r) for r in got), key=key)
    expected.sort(key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all((a is None and b is None) or (a is not None and b is not None and
                   (a == b if not isinstance(a, float) else abs(a - b) < 1e-9)) for a, b in zip(g, e)), (g, e)


def test_days_of_equal_energy_have_equal_totals(spark):
    from loadprofile.operators.readings import daily_totals
    first, *others = SLOTS
    # Made-up readings: 0.3 kWh in one version, and 0.1 and 0.2 kWh in two.
    rows = [("M1", 1, 0.3), ("M1", 2, 0.1), ("M1", 2, 0.2)]
    days = spark.createDataFrame(rows, f"LCLid string, d int, {first} double").select(
        "LCLid", F.make_date(F.lit(2024), F.lit(1), "d").alias("day"), first, *[F.lit(None).cast("double").alias(s) for s in others])
    assert {r.daily_kwh for r in daily_totals(days).collect()} == {0.3}
