"""Remove lines that repeat an earlier line of the collection, also when one word differs.

Lines are compared as sequences of words.  Two lines are within one edit (a word changed, added or missing) exactly if
they become equal by leaving out one word: of both at the same place, or of the longer one only.  So each line emits a
hashed key for itself and for each of its variants with one word left out, and equal keys meet.  A line stays if it is
the earliest wherever its keys meet others.  That needs a minimum per key only, never pairs, so a line with millions of
variants costs no more than its keys.

Lines of few words (headings, names, notices) are compared whole only.

Most lines have no such neighbour.  Two lines within one edit agree in their first or last half; only lines that share a
half with another line emit their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, saved, spare_name, text_blocks
from loadprofile.llm.common import perhaps_among as _perhaps_among
from loadprofile.llm.hashing import STEP, UNSTEP, mix, powers, running_sums, word_hashes
from loadprofile.session import reliable_checkpoint

# Shorter lines go only if an earlier one has all the same words: one word makes too much of them.
MIN_WORDS = 8


class _Lines:
    """The lines of a block of texts: ``doc`` and ``at`` (text and line number), words ``lo``..``hi``, and their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, words = word_hashes(data, offsets)
        breaks = np.flatnonzero(data == 10)
        begins = np.concatenate([offsets[:-1], breaks + 1])
        doc = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
        order = np.lexsort((begins, doc))
        self.doc, begins = doc[order], begins[order]
        first = np.searchsorted(self.doc, np.arange(len(offsets) - 1))
        self.at = np.arange(len(begins)) - first[self.doc]
        self.lo = np.searchsorted(starts, begins)
        self.hi = np.append(self.lo[1:], len(starts))
        self.sums, self.back = running_sums(words), powers(UNSTEP, len(words) + 1)

    def keep(self, which: np.ndarray) -> None:
        self.doc, self.at, self.lo, self.hi = self.doc[which], self.at[which], self.lo[which], self.hi[which]

    def span(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return (self.sums[hi] - self.sums[lo]) * self.back[lo]

    def whole(self) -> np.ndarray:
        return mix(self.span(self.lo, self.hi) + (self.hi - self.lo).astype(np.uint64))

    def halves(self) -> np.ndarray:
        """Four keys a line: its first and last half, as a line of its own length and as one word longer than another.

        They only tell which lines to look at, so 48 bits do, which take less room than 64.
        """
        keys = []
        for less in (0, 1):
            n = self.hi - self.lo - less
            for side, (lo, hi) in enumerate([(self.lo, self.lo + n // 2), (self.hi - (n - n // 2), self.hi)]):
                keys.append(mix(mix(self.span(lo, hi)) + (2 * n + side).astype(np.uint64)) >> np.uint64(16))
        return np.stack(keys, 1)

    def variants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, place, key): the line itself at place -1, and without the word at each place."""
        n = self.hi - self.lo
        line = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
        lo, cut, hi = self.lo[line], self.lo[line] + place, self.hi[line]
        rest = (self.sums[cut] - self.sums[lo] + (self.sums[hi] - self.sums[cut + 1]) * UNSTEP) * self.back[lo]
        keys = mix(rest + (n[line] - 1).astype(np.uint64))
        return np.append(np.arange(len(n)), line), np.append(np.full(len(n), -1), place), np.append(self.whole(), keys)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64).ravel())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        lines = _Lines(data, offsets)
        lines.keep(lines.hi > lines.lo)
        long = lines.hi - lines.lo >= MIN_WORDS
        ends = np.append(0, np.cumsum(4 * long)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(lines.doc)), pa.array(lines.at), _signed(lines.whole()),
             pa.ListArray.from_arrays(ends, _signed(lines.halves()[long]))], ["doc_id", "at", "line", "halves"])


def _vary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        lines = _Lines(data, offsets)
        wanted = batch.column(2)
        count = np.diff(np.asarray(wanted.offsets))
        asked = set(zip(np.repeat(np.arange(len(count)), count).tolist(), wanted.flatten().to_pylist()))
        lines.keep(np.array([pair in asked for pair in zip(lines.doc.tolist(), lines.at.tolist())], bool))
        line, place, keys = lines.variants()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(lines.doc[line])), pa.array(lines.at[line]), pa.array((lines.hi - lines.lo)[line]),
             pa.array(place), _signed(keys)], ["doc_id", "at", "n", "place", "key"])


def kept_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, at): the lines with a word that stay, by document and line number from 0.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``.  Earlier means in a document of smaller id, or further up
    in the same one.  A line goes if an earlier line has the same words, or if both have at least ``MIN_WORDS`` words and are
    within one edit, whether or not the earlier line stays.
    """
    text = docs.select("doc_id", "text")
    lines = text.mapInArrow(_read, "doc_id long, at long, line long, halves array<long>")
    lines = saved(lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.any_value("halves").alias("halves")).select("first", "halves"), "lines")
    halves = lines.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")  # a line's own four differ
    near = saved(halves.join(shared, "half").select("first.*").distinct().groupBy("doc_id").agg(F.collect_list("at").alias("wanted")), "near-lines")

    # Few documents have such lines, and only their texts are shuffled.
    keys = _perhaps_among(text, near).join(near, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _vary, "doc_id long, at long, n long, place long, key long")
    earliest = keys.groupBy("key", "place").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"))
    # Of a line and those that are one word longer, again only the earliest comes through.
    whole, longer = F.min(F.when(F.col("place") < 0, F.col("first"))), F.collect_list(F.when(F.col("place") >= 0, F.col("first")))
    met = earliest.groupBy("key").agg(whole.alias("whole"), longer.alias("longer"))
    least = F.array_min("longer")
    ahead = F.when(F.col("whole").isNull(), F.col("longer")).otherwise(F.concat(
        F.filter("longer", lambda x: x < F.col("whole")),
        F.when(least.isNull() | (F.col("whole") < least), F.array("whole")).otherwise(F.array().cast("array<struct<doc_id:bigint,at:bigint,n:bigint>>"))))
    wins = met.select(F.explode(ahead).alias("first")).groupBy("first").count()
    beaten = near.select("doc_id", F.explode("wanted").alias("at")).join(
        wins.where(F.col("count") == F.col("first.n") + 1).select("first.doc_id", "first.at"), ["doc_id", "at"], "left_anti")
    return lines.select("first.*").join(reliable_checkpoint(beaten), ["doc_id", "at"], "left_anti")


def _rebuild(column: int, stay: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, kept in zip(batch.column(column).to_pylist(), batch.column(stay).to_pylist()):
                kept = set(kept or ())
                texts.append(text and "\n".join(
                    [x for i, x in enumerate(text.split("\n")) if i in kept or _blank(x)]))
            arrays = [pa.array(texts, pa.string()) if i == column else c for i, c in enumerate(batch.columns) if i != stay]
            yield pa.RecordBatch.from_arrays(arrays, [n for i, n in enumerate(batch.schema.names) if i != stay])
    return run


def _blank(line: str) -> bool:
    return not line.encode().strip()  # of bytes, strip() knows just the six ASCII blanks


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines, with the columns they came with.

    A document that loses all its words that way is a copy of earlier text and goes; one that had none, or whose text is
    NULL, stays as it is.
    """
    stay = spare_name(docs, "_stay")
    places = kept_lines(docs).groupBy("doc_id").agg(F.collect_list("at").alias(stay))
    joined = docs.join(places, "doc_id", "left").select(*docs.columns, stay)
    had = spare_name(joined, "_had")
    joined = joined.select(*docs.columns, F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias(had), stay)
    schema = joined.drop(stay).schema
    rebuilt = joined.mapInArrow(_rebuild(docs.columns.index("text"), len(docs.columns) + 1), schema)
    return rebuilt.where(~F.col(had) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many lines have a word, and how many of them repeat an earlier one."""
    docs = documents(spark, root).select("doc_id", "text")
    filled = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x09-\x0D\x20]"))
    counts = docs.select("doc_id", F.coalesce(F.when(F.col("text").isNotNull(), F.size(filled)), F.lit(0)).cast("long").alias("n_lines"))
    kept = kept_lines(docs).groupBy("doc_id").agg(F.count("*").alias("n_kept"))
    return counts.join(kept, "doc_id", "left").select(
        "doc_id", "n_lines", (F.col("n_lines") - F.coalesce("n_kept", F.lit(0))).alias("n_removed"))
