"""Keeping the staged readings up to date with an archive of CSV files that changes.

A ledger holds, for each file, a digest of its lines and the days it feeds.  A run compares it with the archive and writes
only the days that added, replaced or withdrawn files feed, or fed before.  What a run is about to write is noted first, so
that a run after a stop also puts right the days that the stopped one had begun.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.plans.archive import REJECTED_FOLDERS, parsed, rejected_bucket, write_rejected
from loadprofile.schemas import READINGS
from loadprofile.session import reliable_checkpoint, run_folder
from loadprofile.sources import tables
from loadprofile.sources.files import committed, write_partitioned

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for NULL
LEDGER = "file string, digest string, accepted bigint, rejected bigint, feeds array<string>, run bigint"
INTENT = "feed string, run bigint"


def _runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All runs written under ``path``, none if there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _day_name(day: str) -> Column:
    return F.coalesce(F.col(day).cast("string"), F.lit(NO_DAY))


def _digests(lines: DataFrame) -> DataFrame:
    """(file, digest): equal for the same headers and lines, in any order, each as often."""
    total = lambda *c: F.sum(F.xxhash64(*c).cast("decimal(38,0)")).cast("string")
    return lines.groupBy("file").agg(F.concat_ws(" ", F.count("*"), total("header", "line"), total("line", "header", F.lit(1))).alias("digest"))


def _of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files, read where they lie: a shuffle would send every line, and those of a large file to one task."""
    return lines.join(bounded_broadcast(files.select("file")), "file", "left_semi")


def _saved_rows(lines: DataFrame) -> DataFrame:
    """``parsed`` lines, written and read back, as parsing is most of a run's work; only rejected ones keep their text."""
    spark, path = lines.sparkSession, run_folder(lines.sparkSession, "parsed-lines")
    rows = parsed(lines)
    rows.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in ("header", "line")}).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_changes(lines: DataFrame, base: str) -> DataFrame:
    """Bring the staged table under ``base`` up to date with ``lines``, the archive's whole present content; returns the ledger.

    ``base`` holds ``staged`` (readings by day), ``rejected`` (lines that can't be read, with their file), ``ledger`` and ``intents``.
    Nothing is written when no file has changed.
    """
    spark = lines.sparkSession
    intents = _runs(spark, f"{base}/intents", INTENT)
    runs = sorted(r.run for r in intents.select("run").distinct().collect())
    last = max((r for r in runs if committed(spark, f"{base}/ledger/run={r}")), default=0)
    ledger = _runs(spark, f"{base}/ledger", LEDGER).where(F.col("run") == last)
    # Days that a stopped run noted may hold rows that no ledger knows of.
    begun = intents.where(F.col("run") > last)
    compared = ledger.select("file", F.col("digest").alias("old"), "feeds").join(_digests(lines), "file", "full")
    changed = reliable_checkpoint(compared.where(~F.col("old").eqNullSafe(F.col("digest"))))
    if changed.isEmpty() and begun.isEmpty():
        return ledger
    # Only changed files are read to see what they feed; of the others, the ledger knows.
    rows = _saved_rows(_of_files(lines, changed))
    feed = F.when(F.col("accepted"), _day_name("day"))
    fresh = rows.groupBy("file").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"),
                                     F.array_sort(F.collect_set(feed)).alias("feeds"))
    fresh = fresh.join(changed.select("file", "digest"), "file").select("file", "digest", "accepted", "rejected", "feeds")
    kept = ledger.join(changed.select("file"), "file", "left_anti").select(fresh.columns)
    present = reliable_checkpoint(kept.unionByName(fresh))

    feeds = changed.select("file", "feeds").union(present.join(changed, "file", "left_semi").select("file", "feeds"))
    feeds = feeds.select(F.explode("feeds").alias("feed")).union(begun.select("feed")).where("feed IS NOT NULL")
    days = sorted(r.feed for r in feeds.distinct().collect())  # one per calendar day at most
    run = max(runs, default=0) + 1
    spark.createDataFrame([(None,), *[(d,) for d in days]], "feed string").write.parquet(f"{base}/intents/run={run}")

    # A day may be fed by unchanged files too.
    feeding = kept.where(F.arrays_overlap("feeds", F.array(*map(F.lit, days)).cast("array<string>")))
    readings = rows.unionByName(parsed(_of_files(lines, feeding))).where("accepted").where(_day_name("day").isin(days))
    write_partitioned(readings.select(*READINGS.fieldNames()), f"{base}/staged", "day", covers=[f"day={d}" for d in days])
    # Rejected lines lie in a fixed number of folders; those of changed files, or of all after a stop, are written anew.
    bucket = rejected_bucket("file")
    buckets = list(range(REJECTED_FOLDERS)) if not begun.isEmpty() else [r[0] for r in changed.select(bucket).distinct().collect()]
    unread = parsed(_of_files(lines, kept.where("rejected > 0").where(bucket.isin(buckets))))
    unread = rows.unionByName(unread).where("NOT accepted").select(*lines.columns)
    write_rejected(unread, f"{base}/rejected", covers=[f"bucket={b}" for b in buckets])
    present.write.parquet(f"{base}/ledger/run={run}")
    return _runs(spark, f"{base}/ledger", LEDGER).where(F.col("run") == run)


def ledger_report(ledger: DataFrame) -> DataFrame:
    """Per file: its lines of either kind, and how many days it feeds from when to when."""
    days = F.filter("feeds", lambda d: d != NO_DAY)
    return ledger.select("file", "accepted", "rejected", F.size(days).cast("long").alias("days"),
                         F.array_min(days).cast("date").alias("first_day"), F.array_max(days).cast("date").alias("last_day"))


def stage_changed_files(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stage what has changed in the archived CSV files since the last run under ``base`` (by default a new folder)."""
    return ledger_report(stage_changes(tables.read_table(spark, root, "raw_lines"), base or run_folder(spark, "archive")))
