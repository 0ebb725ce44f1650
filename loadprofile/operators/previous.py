"""Each reading row beside its household's previous one, over a whole history of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadprofile.operators.lookups import bounded_broadcast
from loadprofile.schemas import LAG_SLOTS, READINGS, SLOTS
from loadprofile.session import run_folder

LAGGED = T.StructType(READINGS.fields + [T.StructField(s, T.DoubleType()) for s in LAG_SLOTS])
PLACED = T.StructType(LAGGED.fields + [
    T.StructField("part", T.IntegerType()), T.StructField("first", T.BooleanType()), T.StructField("last", T.BooleanType())])


def _shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every row the slots of the row before it, if it is of the same household, and mark the ends of the partition."""
    part, before, held = TaskContext.get().partitionId(), None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        head = batch.slice(0, 1)
        columns = [pa.concat_arrays([(before or head).column(i), c.slice(0, len(c) - 1)]) for i, c in enumerate(batch.columns)]
        same = pc.equal(columns[0], batch.column(0))
        if before is None:
            same = pa.concat_arrays([pa.array([False]), same.slice(1)])
        lags = [pc.if_else(same, c, pa.scalar(None, c.type)) for c in columns[2:]]
        first = pa.array([before is None] + [False] * (batch.num_rows - 1))
        if held is not None:
            yield _placed(held, part, False)
        held = [*batch.columns, *lags, first]
        before = batch.slice(batch.num_rows - 1)
    if held is not None:
        yield _placed(held, part, True)


def _placed(columns: list[pa.Array], part: int, ends: bool) -> pa.RecordBatch:
    n = len(columns[0])
    place = [pa.array([part] * n, pa.int32()), columns[-1], pa.array([False] * (n - 1) + [ends])]
    return pa.RecordBatch.from_arrays([*columns[:-1], *place], PLACED.fieldNames())


def with_previous_row(readings: DataFrame) -> DataFrame:
    """Add ``<slot>_tm1``: the slots of the household's previous row, however many days earlier.

    Rows are in the order of their day, those of one day by their slots, NULL first.  Rows without a household or day have no
    previous row and are nobody's.

    The rows are range-partitioned by household, day and slots, so a household with many rows fills many partitions, and
    repeated rows may be parted anywhere.  Within a partition each row takes over from the one before it; the first one
    takes over from the last row of the partition before.
    """
    spark = readings.sparkSession
    readings = readings.select(*READINGS.fieldNames())
    keyed = F.col("LCLid").isNotNull() & F.col("day").isNotNull()
    # The number parts equal rows; it is the same when a lost task runs again.
    order = ["LCLid", "day", *SLOTS, "number"]
    rows = readings.where(keyed).withColumn("number", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    path = run_folder(spark, "previous-rows")
    rows.drop("number").mapInArrow(_shifted, PLACED).write.parquet(path)
    saved = spark.read.schema(PLACED).parquet(path)

    # One row per partition: its last one, which goes before the next partition's first.
    ends = saved.where("last").select("part", F.struct("LCLid", *SLOTS).alias("end"))
    ends = ends.select(F.col("part").alias("next"), F.lag("end").over(Window.orderBy("part")).alias("before"))
    joined = saved.join(bounded_broadcast(ends), F.col("first") & (F.col("part") == F.col("next")), "left")
    takes = F.col("before.LCLid") == F.col("LCLid")
    out = joined.select(*READINGS.fieldNames(), *[
        F.when(takes, F.col(f"before.{s}")).otherwise(F.col(lag)).alias(lag) for s, lag in zip(SLOTS, LAG_SLOTS)])
    others = readings.where(~keyed).select("*", *[F.lit(None).cast("double").alias(c) for c in LAG_SLOTS])
    return out.unionByName(others)
