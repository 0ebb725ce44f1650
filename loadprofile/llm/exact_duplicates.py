"""Find documents with the same text, white space aside, by naming blocks of text with integers.

Each text, without its white space, is cut into blocks of a fixed size.  The distinct blocks are put in order and numbered,
so that equal blocks, and only they, have the same name.  Then adjacent names are paired and the distinct pairs numbered
in turn, until every document has one name left.  Two documents of the same number of blocks are equal exactly if that
name is; no hash decides it.

A block travels once, to be numbered.  Documents look their blocks up by a 64-bit key; where different blocks share a key,
by the block itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import BLANK, documents, saved, text_blocks

BLOCK = 4096  # bytes


def block_key(block: bytes) -> int:
    return xxhash.xxh64_intdigest(block) - 2**63


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, bytes]]:
    """(doc_id, code points, text without white space) of every row, a slice of rows at a time."""
    for batch, data, offsets in text_blocks(batches):
        keep = ~BLANK[data]
        raw = data[keep].tobytes()
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        for i, doc in enumerate(batch.column(0).to_pylist()):
            yield doc, int(points[i + 1] - points[i]), raw[ends[i]:ends[i + 1]]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]


def _cut(key: Callable[[bytes], int]):
    """Rows (doc_id, at, key, block): every block of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, _, text in _squeezed(batches):
            blocks = _blocks(text)
            if blocks:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int64()),
                     pa.array(map(key, blocks), pa.int64()), pa.array(blocks, pa.binary())], ["doc_id", "at", "key", "block"])
    return run


def _describe(key: Callable[[bytes], int]):
    """Rows (doc_id, points, sha256, keys): each document's size and digest, and the keys of its blocks in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc, points, text in _squeezed(batches):
            rows.append((doc, points, hashlib.sha256(text).hexdigest(), list(map(key, _blocks(text)))))
            if len(rows) == 1000:
                yield _described(rows)
                rows = []
        if rows:
            yield _described(rows)
    return run


def _described(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "points", "sha256", "keys"])


def _numbered(distinct: DataFrame, label: str) -> DataFrame:
    """Number the rows (column ``name``); saved at once, so that every reader sees the same numbers."""
    return saved(distinct.withColumn("name", F.monotonically_increasing_id()), label)


def named_texts(docs: DataFrame, key: Callable[[bytes], int] = block_key) -> DataFrame:
    """(doc_id, points, sha256, blocks, name): equal ``blocks`` and ``name`` mean equal texts without their white space.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``; NULL texts are empty.  ``points`` counts the code points of the text as
    it is, ``sha256`` is the digest of what is compared.
    """
    text = docs.select("doc_id", "text")
    described = saved(text.mapInArrow(_describe(key), "doc_id long, points long, sha256 string, keys array<long>"), "described")
    cut = text.mapInArrow(_cut(key), "doc_id long, at long, key long, block binary")
    # One block for each key, but for rare keys that several blocks share; only those keep their text.
    blocks = cut.groupBy("key").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    blocks = blocks.select("key", F.when(F.size("blocks") > 1, F.col("blocks")).otherwise(F.array(F.lit(None).cast("binary"))).alias("blocks"))
    names = _numbered(blocks.sortWithinPartitions("key").select("key", F.explode("blocks").alias("block")), "block-names")

    size = F.size("keys").cast("long")
    placed = described.select("doc_id", size.alias("blocks"), size.alias("left"), F.posexplode("keys").alias("at", "key"))
    rows = placed.join(names.where("block is null").select("key", "name"), "key").drop("key")
    shared = names.where("block is not null")
    if not shared.isEmpty():
        exact = cut.join(shared, ["key", "block"]).select("doc_id", "at", "name")
        rows = rows.union(placed.join(exact, ["doc_id", "at"]).select(rows.columns))
    done, left = [], described.agg(F.max(size)).first()[0] or 0
    while True:
        # Documents that are down to one name are done; the others' names are paired.
        done.append(rows.where("left = 1").select("doc_id", "blocks", "name"))
        if left <= 1:
            break
        side = lambda bit: F.max(F.when(F.col("at") % 2 == bit, F.col("name")))
        pairs = saved(rows.where("left > 1").groupBy("doc_id", "blocks", F.ceil(F.col("left") / 2).alias("left"), F.floor(F.col("at") / 2).alias("at"))
                      .agg(side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b")), "pairs")
        names = _numbered(pairs.select("a", "b").distinct().sortWithinPartitions("a", "b"), "pair-names")
        rows, left = pairs.join(names, ["a", "b"]).select(rows.columns), -(-left // 2)
    return described.drop("keys").join(reduce(DataFrame.union, done), "doc_id", "left").select(
        "doc_id", "points", "sha256", F.coalesce("blocks", F.lit(0)).alias("blocks"), F.coalesce("name", F.lit(0)).alias("name"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, text_sha256) of every document.

    Of documents whose texts are equal but for white space, ``keep_id`` is the one with the most code points, then the
    smallest id.  NULL, empty and blank texts are equal.  The digest is that of the text without white space.
    """
    named = saved(named_texts(docs), "named")
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("id")))
    groups = named.groupBy("blocks", "name").agg((-best["id"]).alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select("doc_id", "keep_id", "group_size", F.col("sha256").alias("text_sha256"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy that stays, how many copies there are, whether it stays itself, and a digest of its text."""
    return duplicate_groups(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
