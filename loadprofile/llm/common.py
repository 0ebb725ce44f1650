"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.session import reliable_checkpoint, run_folder

# Bits for each id in the bitmap that tells which texts to look at again, and the most bits in all (8 MB).
BITS_PER_ID, MOST_BITS = 32, 1 << 26
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])  # by byte: is it ASCII white space


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def spare_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has that name (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into slices of about ``size`` bytes of their ``text`` column.

    Yields the slice, its texts as one byte array, and the offsets of each text in it.  NULL texts are empty.  A text
    longer than ``size`` makes a slice of its own, so memory follows the longest text, never the number of rows.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            continue
        column = pa.concat_arrays([column])  # offsets from 0
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared checkpoint folder, and read back.

    Unlike a checkpoint, later readers load only the columns they use.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, Column]:
    """A small table to broadcast, and the condition on which ``docs`` match it: all whose id is in ``ids``, and a few others.

    Ids set bits of a bitmap by their hash.  It stays small, so it goes to every task; with very many ids more others match.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(min(BITS_PER_ID * ids.count() + 1, MOST_BITS)))
    part, bit = F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    place, bits = spare_name(docs, "part"), spare_name(docs, "bitmap")
    bitmaps = ids.groupBy(part.alias(place)).agg(F.bitmap_construct_agg(bit).alias(bits))
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.broadcast(bitmaps), (part == F.col(place)) & (F.getbit(byte, (bit % 8).cast("int")) == 1)


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and a few others, found without shuffling their texts."""
    return docs.join(*_bitmap(docs, ids), "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; only the texts of those that may be in it are shuffled."""
    ids = reliable_checkpoint(ids.select("doc_id"))
    bitmap = _bitmap(docs, ids)
    doubtful = docs.join(*bitmap, "left_semi").join(ids, "doc_id", "left_anti").select(*docs.columns)
    return docs.join(*bitmap, "left_anti").unionAll(doubtful)
