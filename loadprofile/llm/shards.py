"""Deal documents into shards of nearly equal bytes, tokens and rows.

Documents with the same text form a group and stay together.  Every group weighs a vector (bytes, tokens, rows), and the
next group goes to the shard whose remaining capacity has the highest dot product with it.  Only large groups are
placed one by one; all others are first gathered into a fixed number of bundles by a hash of their text, so what the
packing sees is bounded whatever the size of the collection.  A group too large for an even deal is cut into pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, saved

BUNDLES = 4096
WEIGHTS = ("size", "tokens", "rows")
ROWS_PER_RUN = 50_000  # rows numbered in one task


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given an array of (bytes, tokens, rows) per item; large items are placed first."""
    share = items / np.maximum(items.sum(0), 1) * shards  # in units of one shard's fair part
    left, placed = np.ones((shards, items.shape[1])), np.zeros(len(items), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        placed[i] = np.argmax(left @ share[i])
        left[placed[i]] -= share[i]
    return placed


def with_shards(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) to rows of doc_id, size, tokens and group.

    Rows of one group share a shard, unless the group holds more than half of a shard's fair part in any measure; then
    it is cut into pieces of at most a quarter by a hash of doc_id.
    """
    weigh = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = sized.agg(*weigh).first()
    part = lambda: F.greatest(*[F.col(w) / F.lit(max(total[w] or 0, 1) / shards) for w in WEIGHTS])
    # At most 3 * 64 * shards groups can be this large.
    large = F.broadcast(sized.groupBy("group").agg(*weigh).where(part() > 1 / 64).select(
        "group", F.when(part() > 0.5, F.ceil(4 * part())).otherwise(1).alias("pieces")))
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES))
    items = sized.join(large, "group", "left").select(
        "*", F.when(F.col("pieces").isNull(), bundle).otherwise(F.col("group")).alias("item"),
        F.when(F.col("pieces").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), "pieces")).alias("piece"))
    weights = items.groupBy("item", "piece").agg(*weigh).orderBy("item", "piece").toPandas()
    weights["shard"] = pack(weights[list(WEIGHTS)].to_numpy(float), shards)
    placed = sized.sparkSession.createDataFrame(
        weights[["item", "piece", "shard"]].values.tolist(), "item long, piece long, shard int")
    return items.join(F.broadcast(placed), ["item", "piece"]).select(*sized.columns, "shard")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps (column ``slot``), many runs of rows per shard at a time."""
    runs = rows.count() // ROWS_PER_RUN + 1
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy("shard", "run").agg(F.count("*").alias("n")).select("shard", "run", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id")) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "run"]).withColumn(
        "slot", F.col("start") + F.col("within")).drop("run", "within", "start")


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the text's UTF-8 bytes plus 1.  NULL texts count as empty and form one group.  ``docs`` has ``doc_id``
    (unique) and ``text``.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")
    return with_slots(saved(with_shards(sized, shards), "shards")).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place in it; shards have nearly equal bytes (law ``bytes``)."""
    return sharded(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
