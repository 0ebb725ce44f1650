"""Streaming jobs end equal to their batch definitions, across batches and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from loadprofile.schemas import READINGS, RESENT_DAYS, SLOTS
from loadprofile.streaming import readings as R
from tests.compare import assert_same_rows

CASES = [
    (R.stream_stage_readings, R.STREAM_STAGE_READINGS_SQL),
    (R.stream_daily_energy, R.STREAM_DAILY_ENERGY_SQL),
    (R.stream_network_load, R.STREAM_NETWORK_LOAD_SQL),
    (R.stream_late_readings_upsert, R.STREAM_LATE_READINGS_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, data_dir, query, sql):
    root = f"{data_dir}/odd"
    assert_same_rows(query(spark, root), root, sql)


def _split(spark, src, schema, dst, parts):
    """Write ``src`` as ``parts`` files under ``dst``/part=<i>; returns the folder of each part."""
    df = spark.read.schema(schema).parquet(src).withColumn("_p", F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(parts)))
    folders = []
    for i in range(parts):
        folder = f"{dst}/part={i}"
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _copy_into(spark, folder, schema, dst, name):
    """Deliver the rows of ``folder`` as one new file ``<name>.parquet`` in the watched folder ``dst``."""
    os.makedirs(dst, exist_ok=True)
    (part,) = glob.glob(f"{folder}/*.parquet")
    shutil.copy(part, f"{dst}/{name}.parquet")


def test_daily_energy_restart_neither_loses_nor_doubles(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    # The same rows, delivered twice in different files, must count once.
    parts = _split(spark, f"{root}/meter_days.parquet", READINGS, f"{scratch}/parts", 3)
    inbox, out, ck = f"{scratch}/inbox", f"{scratch}/totals", f"{scratch}/ck"
    _copy_into(spark, parts[0], READINGS, inbox, "a")
    _copy_into(spark, parts[1], READINGS, inbox, "b")
    R.start_daily_energy_stream(spark, inbox, out, ck, files_per_batch=1)
    _copy_into(spark, parts[2], READINGS, inbox, "c")
    _copy_into(spark, parts[0], READINGS, inbox, "a_again")
    R.start_daily_energy_stream(spark, inbox, out, ck, files_per_batch=1)
    got = R.read_changelog(spark, out, ["LCLid", "day"], ["daily_kwh", "rows"])
    assert_same_rows(got, root, R.STREAM_DAILY_ENERGY_SQL)


def test_network_load_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    parts = _split(spark, f"{root}/meter_days.parquet", READINGS, f"{scratch}/parts", 2)
    inbox, out, ck = f"{scratch}/inbox", f"{scratch}/curve", f"{scratch}/ck"
    _copy_into(spark, parts[0], READINGS, inbox, "a")
    R.start_network_load_stream(spark, inbox, out, ck)
    _copy_into(spark, parts[1], READINGS, inbox, "b")
    _copy_into(spark, parts[1], READINGS, inbox, "b_again")
    R.start_network_load_stream(spark, inbox, out, ck)
    got = R.read_changelog(spark, out, ["day"], ["rows", *SLOTS])
    assert_same_rows(got, root, R.STREAM_NETWORK_LOAD_SQL)


def test_stage_stream_appends_each_row_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    parts = _split(spark, f"{root}/meter_days.parquet", READINGS, f"{scratch}/parts", 3)
    inbox, staged, ck = f"{scratch}/inbox", f"{scratch}/staged", f"{scratch}/ck"
    _copy_into(spark, parts[0], READINGS, inbox, "a")
    R.start_stage_stream(spark, inbox, staged, ck)
    R.start_stage_stream(spark, inbox, staged, ck)
    _copy_into(spark, parts[1], READINGS, inbox, "b")
    _copy_into(spark, parts[2], READINGS, inbox, "c")
    R.start_stage_stream(spark, inbox, staged, ck, files_per_batch=1)
    assert_same_rows(R.read_staged(spark, staged), root, R.STREAM_STAGE_READINGS_SQL)


def test_upsert_ignores_arrival_order(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    staged = f"{scratch}/staged"
    R.stage(spark.read.schema(READINGS).parquet(f"{root}/meter_days.parquet"), staged)
    # Newest deliveries first, older ones later: the older ones must change nothing.
    resent = spark.read.schema(RESENT_DAYS).parquet(f"{root}/resent_days.parquet")
    lo, hi = resent.agg(F.min("sent_at"), F.max("sent_at")).first()
    cut = lo + (hi - lo) / 2
    inbox = f"{scratch}/inbox"
    resent.where(F.col("sent_at") >= cut).coalesce(1).write.parquet(f"{scratch}/newer")
    resent.where(F.col("sent_at") < cut).coalesce(1).write.parquet(f"{scratch}/older")
    _copy_into(spark, f"{scratch}/newer", RESENT_DAYS, inbox, "newer")
    R.start_upsert_stream(spark, inbox, staged, f"{scratch}/ck")
    _copy_into(spark, f"{scratch}/older", RESENT_DAYS, inbox, "older")
    R.start_upsert_stream(spark, inbox, staged, f"{scratch}/ck")
    assert_same_rows(R.read_staged(spark, staged), root, R.STREAM_LATE_READINGS_UPSERT_SQL)


def test_upsert_leaves_few_files_in_a_day(spark, scratch):
    staged, day = f"{scratch}/staged", F.lit("2023-04-01").cast("date").alias("day")
    slots = [F.lit(0.5).alias(s) for s in SLOTS]
    rows = spark.range(160).select(F.format_string("MAC%09d", "id").alias("LCLid"), day, *slots)
    rows.repartition(16).write.partitionBy("day").parquet(staged)
    sent = rows.limit(1).withColumn("sent_at", F.lit("2023-05-01").cast(RESENT_DAYS["sent_at"].dataType))
    sent.select(*RESENT_DAYS.fieldNames()).write.parquet(f"{scratch}/inbox")
    # Every file is read by a task of its own, as large ones are.
    small = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.maxPartitionBytes": "1000"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        R.start_upsert_stream(spark, f"{scratch}/inbox", staged, f"{scratch}/ck")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len([f for f in os.listdir(f"{staged}/day=2023-04-01") if f.endswith(".parquet")]) <= R.FILES_PER_DAY
    assert R.read_staged(spark, staged).count() == 160
