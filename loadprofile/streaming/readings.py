"""Streaming jobs over arriving reading files and late deliveries.

State: totals that late rows may update (any day, however old) need state for
every key ever seen, and removing exact repeats across batches needs every
distinct row ever seen, so no watermark applies.  The state is kept by Spark's
state store; ``use_rocksdb`` selects the RocksDB provider, which keeps it on
local disk with incremental checkpoints instead of in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.functions import slots as S
from loadprofile.operators.deliveries import apply_deliveries, latest_deliveries
from loadprofile.plans.staging import read_staged, stage
from loadprofile.schemas import READINGS, RESENT_DAYS, SLOTS
from loadprofile.session import run_folder
from loadprofile.sources import tables
from loadprofile.sources.files import committed

FILES_PER_DAY = 4
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a state store."""
    if not spark.conf.get(STATE_STORE, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_STORE):
        spark.conf.set(STATE_STORE, ROCKSDB)


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; new files are picked up as they arrive."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, once: bool):
    """Start a query; with ``once`` process what is available, then stop."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


# --- staging -----------------------------------------------------------------

def start_stage_stream(spark: SparkSession, source: str, staged: str, checkpoint: str,
                       once: bool = True, files_per_batch: int | None = None):
    """Append every arriving reading row to its day's folder of the staged table (exactly once).

    Each batch adds at most ``FILES_PER_DAY`` files to a day, however many files it read.
    """
    rows = read_stream(spark, source, READINGS, files_per_batch)
    rows = rows.repartition("day", F.pmod(F.xxhash64("LCLid", *SLOTS), F.lit(FILES_PER_DAY)))
    writer = rows.writeStream.format("parquet").partitionBy("day").option("path", staged).outputMode("append")
    return _run(writer, checkpoint, once)


def stream_stage_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stage the readings as a stream into a day-partitioned table; returns the table read back."""
    base = run_folder(spark, "stream-stage")
    start_stage_stream(spark, tables.stream_path(root, "meter_days"), f"{base}/staged", f"{base}/checkpoint")
    return read_staged(spark, f"{base}/staged")


# --- running totals ------------------------------------------------------------

def _changelog_writer(path: str):
    """foreachBatch sink: each batch's updated rows go to their own batch folder, replaced on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, key: list[str], values: list[str]) -> DataFrame:
    """The current value of each key: its row from the latest batch that updated it."""
    log = spark.read.parquet(path)
    latest = F.max(F.struct("batch_id", *values)).alias("v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def _distinct_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    use_rocksdb(spark)
    return read_stream(spark, source, READINGS, files_per_batch).dropDuplicates()


def start_daily_energy_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              once: bool = True, files_per_batch: int | None = None):
    """Maintain per household day the energy and row count over distinct rows; late rows update."""
    rows = _distinct_stream(spark, source, files_per_batch)
    rows = rows.where(F.col("LCLid").isNotNull() & F.col("day").isNotNull()).withColumn("row_kwh", S.slot_sum())
    totals = rows.groupBy("LCLid", "day").agg(S.total("row_kwh").alias("daily_kwh"), F.count(F.lit(1)).alias("rows"))
    writer = totals.writeStream.outputMode("update").foreachBatch(_changelog_writer(out))
    return _run(writer, checkpoint, once)


def stream_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Per-household daily energy maintained from the readings stream; returns the current totals."""
    base = run_folder(spark, "stream-daily")
    start_daily_energy_stream(spark, tables.stream_path(root, "meter_days"), f"{base}/totals", f"{base}/checkpoint")
    return read_changelog(spark, f"{base}/totals", ["LCLid", "day"], ["daily_kwh", "rows"])


def start_network_load_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              once: bool = True, files_per_batch: int | None = None):
    """Maintain per day each slot's total over distinct rows and the distinct row count."""
    rows = _distinct_stream(spark, source, files_per_batch).where(F.col("day").isNotNull())
    curve = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), *[S.total(s).alias(s) for s in SLOTS])
    writer = curve.writeStream.outputMode("update").foreachBatch(_changelog_writer(out))
    return _run(writer, checkpoint, once)


def stream_network_load(spark: SparkSession, root: str) -> DataFrame:
    """Total household load per day and half hour maintained from the readings stream."""
    base = run_folder(spark, "stream-network")
    start_network_load_stream(spark, tables.stream_path(root, "meter_days"), f"{base}/curve", f"{base}/checkpoint")
    return read_changelog(spark, f"{base}/curve", ["day"], ["rows", *SLOTS])


# --- late deliveries ------------------------------------------------------------

def _merge_into(staged: str, work: str, session: SparkSession | None = None):
    """foreachBatch sink: rewrite the touched day partitions with each key's latest delivery.

    The batch holds, per delivered key, the latest delivery seen so far (from
    the streaming state), so an older delivery arriving late never wins.  The
    merged days are written to a folder of the batch first, then replace the
    staged days.  A stop between the two can leave a staged day missing, so a
    replayed batch whose merged days are complete only stages them again.

    ``session`` does the merging.  A batch's own session has no adaptive execution,
    so it does not rebalance what is staged, and every task adds a file to every day.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = session or batch.sparkSession
        sent, merged = f"{work}/sent/batch_id={batch_id}", f"{work}/merged/batch_id={batch_id}"
        if not committed(spark, merged):
            batch.write.mode("overwrite").parquet(sent)
            latest = spark.read.schema(batch.schema).parquet(sent)
            # At most one value per calendar day; as literals they prune the staged folders.
            days = [r.day for r in latest.select("day").distinct().collect()]
            touched = F.col("day").isin([d for d in days if d is not None])
            if None in days:
                touched |= F.col("day").isNull()
            current = read_staged(spark, staged).where(touched)
            apply_deliveries(current, latest).write.mode("overwrite").parquet(merged)
        stage(spark.read.schema(READINGS).parquet(merged), staged, replace="partitions")
    return merge


def start_upsert_stream(spark: SparkSession, source: str, staged: str, checkpoint: str,
                        once: bool = True, files_per_batch: int | None = None):
    """Upsert arriving late deliveries into the staged readings by (household, day); latest ``sent_at`` wins."""
    use_rocksdb(spark)
    resent = read_stream(spark, source, RESENT_DAYS, files_per_batch)
    writer = latest_deliveries(resent).writeStream.outputMode("update").foreachBatch(_merge_into(staged, f"{checkpoint}/batches", spark))
    return _run(writer, checkpoint, once)


def stream_late_readings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stage the readings, then upsert the late-delivery stream into them; returns the staged readings."""
    base = run_folder(spark, "stream-upsert")
    stage(tables.meter_days(spark, root), f"{base}/staged")
    start_upsert_stream(spark, tables.stream_path(root, "resent_days"), f"{base}/staged", f"{base}/checkpoint")
    return read_staged(spark, f"{base}/staged")


# --- expected results in SQL----------------------------------------------------

_ROW_SUM = " + ".join(f"CAST(coalesce({s}, 0) AS DECIMAL(18,9))" for s in SLOTS)
_PRESENT = " + ".join(f"CAST({s} IS NOT NULL AS INTEGER)" for s in SLOTS)

STREAM_STAGE_READINGS_SQL = f"SELECT LCLid, day, {', '.join(SLOTS)} FROM meter_days"
STREAM_DAILY_ENERGY_SQL = f"""
SELECT LCLid, day,
       sum(CAST(round(CASE WHEN {_PRESENT} > 0 THEN CAST({_ROW_SUM} AS DOUBLE) END * 1000000) AS BIGINT)) / 1e6
         AS daily_kwh,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM meter_days WHERE LCLid IS NOT NULL AND day IS NOT NULL) GROUP BY LCLid, day
"""
STREAM_NETWORK_LOAD_SQL = f"""
SELECT day, count(*) AS rows, {", ".join(f"sum(CAST(round({s} * 1000000) AS BIGINT)) / 1e6 AS {s}" for s in SLOTS)}
FROM (SELECT DISTINCT * FROM meter_days WHERE day IS NOT NULL) GROUP BY day
"""
STREAM_LATE_READINGS_UPSERT_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY LCLid, day
                   ORDER BY sent_at DESC, {", ".join(f"{s} ASC NULLS LAST" for s in SLOTS)}) AS rn FROM resent_days)
  WHERE rn = 1)
SELECT LCLid, day, {", ".join(SLOTS)} FROM meter_days m
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.LCLid = m.LCLid AND l.day = m.day)
UNION ALL SELECT LCLid, day, {", ".join(SLOTS)} FROM latest
"""
