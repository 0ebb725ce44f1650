"""Laws of the learning jobs, checked against brute-force computations in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadprofile.operators.profiles import mean_profiles, normalised
from loadprofile.plans import learning
from loadprofile.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_centres_are_member_means_and_nearest(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    out = learning.kmeans_load_profiles(spark, root).toPandas()
    shapes = normalised(mean_profiles(tables.meter_days(spark, root))).toPandas()
    df = shapes.merge(out, on="LCLid")
    assert len(df) == len(shapes) == len(out)
    assert set(df["cluster"]) <= set(range(8))
    x = np.stack(df["profile"].to_numpy())
    centres = {c: x[df["cluster"].to_numpy() == c].mean(axis=0) for c in sorted(df["cluster"].unique())}
    own = np.array([np.linalg.norm(x[i] - centres[c]) for i, c in enumerate(df["cluster"])])
    assert np.allclose(own, df["distance"].to_numpy(), atol=1e-6)
    for i in range(len(df)):
        for c, centre in centres.items():
            assert own[i] <= np.linalg.norm(x[i] - centre) + 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_households_equal_brute_force(spark, data_dir, folder, monkeypatch):
    root = f"{data_dir}/{folder}"
    monkeypatch.setattr(learning, "SIMILARITY_BLOCK", 7)
    got = learning.similar_households_topk(spark, root).toPandas()
    prof = mean_profiles(tables.meter_days(spark, root)).toPandas()
    x = np.stack(prof["profile"].to_numpy())
    keep = np.linalg.norm(x, axis=1) > 0
    ids, x = prof["LCLid"].to_numpy()[keep], x[keep]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    sims = u @ u.T
    expected = []
    for i, me in enumerate(ids):
        cands = sorted(((-sims[i, j], ids[j]) for j in range(len(ids)) if j != i))[:5]
        expected += [(me, r + 1, other, -s) for r, (s, other) in enumerate(cands)]
    got_rows = sorted(map(tuple, got[["LCLid", "rank", "other_lclid", "similarity"]].to_numpy().tolist()))
    expected.sort()
    assert len(got_rows) == len(expected)
    for g, e in zip(got_rows, expected):
        assert g[:2] == e[:2] and abs(g[3] - e[3]) < 1e-9
        assert g[2] == e[2] or abs(g[3] - e[3]) < 1e-12


def test_forecast_beats_previous_day(spark, sf001):
    pred = learning.forecast_next_day_energy(spark, sf001)
    feats = learning.daily_features(spark, sf001)
    row = (pred.join(feats, ["LCLid", "day"])
           .agg(F.avg(F.abs(F.col("predicted_kwh") - F.col("daily_kwh"))).alias("mae"),
                F.avg(F.abs(F.col("prev_1") - F.col("daily_kwh"))).alias("naive"),
                F.count(F.lit(1)).alias("n")).first())
    assert row["n"] == pred.count() > 0
    assert row["mae"] < row["naive"]
    assert pred.where(F.col("day") < F.lit(learning.FORECAST_CUT)).count() == 0


def test_tariff_classifier_scores_every_profiled_household(spark, sf001):
    out = learning.tariff_classifier(spark, sf001).toPandas()
    shapes = normalised(mean_profiles(tables.meter_days(spark, sf001))).count()
    assert len(out) == shapes == out["LCLid"].nunique()
    assert out["tou_probability"].between(0, 1).all()
    assert set(out["predicted_tariff"]) <= {"Std", "ToU"}


def test_kmeans_with_fewer_households_than_groups(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = learning.kmeans_load_profiles(spark, root).toPandas()
    n = normalised(mean_profiles(tables.meter_days(spark, root))).count()
    assert len(out) == n
    if n < 8:
        assert out["cluster"].nunique() == n and (out["distance"] < 1e-9).all()


def test_kmeans_fails_when_it_has_not_settled(spark, sf001):
    with pytest.raises(RuntimeError, match="still move"):
        learning.kmeans_load_profiles(spark, sf001, max_iter=1)
