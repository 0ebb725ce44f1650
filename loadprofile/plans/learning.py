"""Machine learning on load profiles and daily energy: clustering, similarity, forecasting, tariffs.

Models are trained with Spark MLlib on one row per household (or household
day), so training scales with the number of households, not readings.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.functions import calendar as C
from loadprofile.operators.lookups import bounded_broadcast, with_holiday_flag
from loadprofile.operators.profiles import mean_profiles, normalised
from loadprofile.operators.readings import daily_totals
from loadprofile.operators.weather import daily_summary
from loadprofile.session import reliable_checkpoint
from loadprofile.sources import tables


def _distance(profile: F.Column, centre: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(F.zip_with(profile, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))


def kmeans_load_profiles(spark: SparkSession, root: str, k: int = 8, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """Cluster households by the shape of their mean daily profile (k-means, k groups).

    Lloyd iterations run until no centre moves (tolerance 0), so each centre
    is the mean of its members and every household is nearest its own centre;
    the job fails if ``max_iter`` iterations do not get there.  With fewer households than groups, each household is its own group.
    """
    shapes = normalised(mean_profiles(tables.meter_days(spark, root)))
    data = reliable_checkpoint(shapes.select("LCLid", "profile", array_to_vector("profile").alias("features")))
    n = data.count()
    if n == 0:
        return spark.createDataFrame([], "LCLid string, cluster int, distance double")
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||").fit(data)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"centres still move after {max_iter} iterations; pass a larger max_iter")
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    assigned = model.transform(data)
    return assigned.select("LCLid", F.col("prediction").cast("int").alias("cluster"),
                           _distance(F.col("profile"), F.element_at(centres, F.col("prediction") + 1)).alias("distance"))


# Households per block when comparing profiles block against block.
SIMILARITY_BLOCK = 2048
_PAIR_SCHEMA = "LCLid string, other_lclid string, similarity double"


def _top_pairs(k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"LCLid": [], "other_lclid": [], "similarity": []})
        same = left["blk"].iloc[0] == right["blk"].iloc[0]
        lu = np.stack(left["unit"].to_numpy())
        ru = np.stack(right["unit"].to_numpy())
        sims = lu @ ru.T
        out = [_best(left["LCLid"].to_numpy(), right["LCLid"].to_numpy(), sims, k)]
        if not same:
            out.append(_best(right["LCLid"].to_numpy(), left["LCLid"].to_numpy(), sims.T, k))
        return pd.concat(out, ignore_index=True)
    return run


def _best(ids: np.ndarray, others: np.ndarray, sims: np.ndarray, k: int) -> pd.DataFrame:
    """For each row, the ``k`` other ids of highest similarity, ties by id ascending."""
    order_ids = np.argsort(others.astype(str), kind="stable")
    others_sorted = others[order_ids]
    sims = sims[:, order_ids]
    rows, cols, vals = [], [], []
    for i, me in enumerate(ids):
        s = sims[i].copy()
        s[others_sorted == me] = -np.inf
        take = min(k, int(np.isfinite(s).sum()))
        if take == 0:
            continue
        idx = np.argsort(-s, kind="stable")[:take]
        rows += [me] * take
        cols += list(others_sorted[idx])
        vals += list(s[idx])
    return pd.DataFrame({"LCLid": rows, "other_lclid": cols, "similarity": vals})


def similar_households_topk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each household, the ``k`` households whose mean daily profile has the highest cosine similarity.

    Households are hashed into blocks of about ``SIMILARITY_BLOCK``; each pair
    of blocks (i <= j) meets in one task, which multiplies the two blocks'
    unit profiles as matrices and keeps only each household's best ``k``
    partners from that block.  The per-household candidates (k per block) are
    then reduced to the final top ``k``.  The result is exact, memory per task
    is bounded by the block size, and pairs are never materialised as rows.
    """
    profiles = mean_profiles(tables.meter_days(spark, root))
    norm = F.sqrt(F.aggregate("profile", F.lit(0.0), lambda a, x: a + x * x))
    units = reliable_checkpoint(profiles.withColumn("_n", norm).where(F.col("_n") > 0)
                                .select("LCLid", F.transform("profile", lambda x: x / F.col("_n")).alias("unit")))
    n = units.count()
    blocks = max(1, math.ceil(n / SIMILARITY_BLOCK))
    units = units.withColumn("blk", F.pmod(F.xxhash64("LCLid"), F.lit(blocks)).cast("int"))
    seq = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = units.select("*", F.explode(F.filter(seq, lambda j: j >= F.col("blk"))).alias("other_blk")).select(
        "LCLid", "unit", "blk", F.col("blk").alias("bi"), F.col("other_blk").alias("bj"))
    right = units.select("*", F.explode(F.filter(seq, lambda i: i <= F.col("blk"))).alias("other_blk")).select(
        "LCLid", "unit", "blk", F.col("other_blk").alias("bi"), F.col("blk").alias("bj"))
    candidates = (left.groupBy("bi", "bj").cogroup(right.groupBy("bi", "bj"))
                  .applyInPandas(_top_pairs(k), _PAIR_SCHEMA))
    w = Window.partitionBy("LCLid").orderBy(F.col("similarity").desc(), F.col("other_lclid").asc())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("LCLid", "rank", "other_lclid", "similarity"))


# First day of the held-out period when the forecast is run without one.
FORECAST_CUT = date(2024, 1, 1)
_FORECAST_FEATURES = ["prev_1", "prev_7", "mean_7", "mean_28", "temp_mean", "weekend_f", "holiday_f"]


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Per household day with a non-NULL total: the total and features known the day before.

    Features: the previous day's total, the total a week earlier, the means of
    the previous 7 and 28 days' totals (absent days skipped), the day's mean
    temperature and its weekend and holiday flags.
    """
    totals = daily_totals(tables.meter_days(spark, root))
    order = Window.partitionBy("LCLid").orderBy(C.epoch_day(F.col("day")))
    temps = daily_summary(tables.weather_hourly(spark, root)).select("day", "temp_mean")
    feats = totals.select(
        "LCLid", "day", "daily_kwh",
        F.max("daily_kwh").over(order.rangeBetween(-1, -1)).alias("prev_1"),
        F.max("daily_kwh").over(order.rangeBetween(-7, -7)).alias("prev_7"),
        F.avg("daily_kwh").over(order.rangeBetween(-7, -1)).alias("mean_7"),
        F.avg("daily_kwh").over(order.rangeBetween(-28, -1)).alias("mean_28"))
    feats = feats.join(bounded_broadcast(temps), "day", "left")
    feats = with_holiday_flag(feats, tables.bank_holidays(spark, root), "day")
    return feats.where(F.col("daily_kwh").isNotNull() & F.col("prev_1").isNotNull()).select(
        "LCLid", "day", "daily_kwh", "prev_1",
        F.coalesce("prev_7", "mean_7", "prev_1").alias("prev_7"),
        F.coalesce("mean_7", "prev_1").alias("mean_7"),
        F.coalesce("mean_28", "mean_7", "prev_1").alias("mean_28"),
        F.coalesce("temp_mean", F.lit(10.0)).alias("temp_mean"),
        C.is_weekend(F.col("day")).cast("double").alias("weekend_f"),
        F.col("is_holiday").cast("double").alias("holiday_f"))


def forecast_next_day_energy(spark: SparkSession, root: str, cut: date = FORECAST_CUT) -> DataFrame:
    """Predict each household's daily energy from its recent days, weather and calendar.

    A linear model is fitted on days before ``cut`` and applied to every
    household day from ``cut`` on that has a total and a previous-day total.
    """
    feats = reliable_checkpoint(daily_features(spark, root))
    x = array_to_vector(F.array(*[F.col(c) for c in _FORECAST_FEATURES])).alias("features")
    train = feats.where(F.col("day") < F.lit(cut)).select(x, F.col("daily_kwh").alias("label"))
    model = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal").fit(train)
    test = feats.where(F.col("day") >= F.lit(cut)).select("LCLid", "day", x)
    return model.transform(test).select("LCLid", "day", F.col("prediction").alias("predicted_kwh"))


def tariff_features(spark: SparkSession, root: str) -> DataFrame:
    """Per household: its normalised mean profile as features and its tariff label when unambiguous."""
    shapes = normalised(mean_profiles(tables.meter_days(spark, root)))
    labels = (tables.households(spark, root).where(F.col("stdorToU").isin("Std", "ToU"))
              .groupBy("LCLid").agg(F.min("stdorToU").alias("lo"), F.max("stdorToU").alias("hi"))
              .select("LCLid", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("tariff")))
    return shapes.join(labels, "LCLid", "left")


def tariff_classifier(spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 11,
                      max_iter: int = 1000) -> DataFrame:
    """Score every household's probability of a time-of-use tariff from its load shape.

    A logistic regression is trained on the labelled households outside a
    seeded hold-out share; ``in_training`` marks them so accuracy can be
    measured on the rest.  Columns: LCLid, tariff (known label or NULL),
    tou_probability, predicted_tariff, in_training.
    """
    data = tariff_features(spark, root).select(
        "LCLid", "tariff", array_to_vector("profile").alias("features"),
        F.when(F.col("tariff") == "ToU", 1.0).when(F.col("tariff") == "Std", 0.0).alias("label"))
    bucket = (F.pmod(F.xxhash64(F.lit(seed), F.col("LCLid")), F.lit(1000)) >= int(holdout * 1000))
    data = reliable_checkpoint(data.withColumn("in_training", F.col("label").isNotNull() & bucket))
    model = LogisticRegression(regParam=0.001, maxIter=max_iter).fit(data.where("in_training"))
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the fit has not settled after {max_iter} iterations; pass a larger max_iter")
    scored = model.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("LCLid", "tariff", p.alias("tou_probability"),
                         F.when(p >= 0.5, F.lit("ToU")).otherwise(F.lit("Std")).alias("predicted_tariff"),
                         "in_training")
