"""Exact medians of groups that no task may hold."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from loadprofile.operators import medians


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    groups = {
        "many": [rng.gauss(0, 1) for _ in range(3001)], "even": [rng.expovariate(1) for _ in range(2000)],
        "tied": [rng.choice([0.0, 0.5, 1.0]) for _ in range(500)] + [rng.random() for _ in range(100)],
        "halves": [1.0] * 50 + [2.0] * 50, "one": [7.5], "none": [None, None], "some": [None, 3.0, 1.0],
        "apart": [10.0**i for i in range(-300, 300)] + [-(10.0**i) for i in range(-300, 301)],
        "endless": [math.inf, -math.inf, math.nan] + [float(i) for i in range(60)], None: [1.0, 2.0],
    }
    rows = [(group, v) for group, group_values in groups.items() for v in group_values]
    return spark.createDataFrame(rows, "name string, kwh double").repartition(7)


@pytest.mark.parametrize("held, bins", [(100_000, 32), (100, 8)], ids=["sorted", "histograms"])
def test_medians_equal_those_of_whole_groups(values, monkeypatch, held, bins):
    monkeypatch.setattr(medians, "HELD", held)
    monkeypatch.setattr(medians, "BINS", bins)
    got = {r.name: (r.median, r["values"]) for r in medians.exact_medians(values, ["name"], "kwh").collect()}
    whole = values.where("name IS NOT NULL AND kwh IS NOT NULL").groupBy("name").agg(F.median("kwh").alias("m"), F.count("*").alias("n"))
    assert got == {r.name: (r.m, r.n) for r in whole.collect()}


def test_no_values(values):
    assert medians.exact_medians(values.where("false"), ["name"], "kwh").collect() == []
