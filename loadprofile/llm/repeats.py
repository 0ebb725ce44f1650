"""Remove long passages that already stand in an earlier document, byte by byte.

A byte goes if it lies in a string of 50 bytes that also occurs in a document of smaller id.  The search has three steps.

1. Every 50-byte window picks its anchor, the 20 bytes with the least hash in it, so equal windows have equal anchors.
   Anchors that only one document has rule out most of the text.
2. Stretches of windows with a shared anchor are sent to that anchor's partition.  There, the distinct stretches are
   indexed: their Burrows-Wheeler transform is kept as runs, and each run's end holds the smallest document id in it.
   Runs also end where the next 50 bytes change.
3. The stretches are streamed backwards through the index, all in step: from a position's row, its run gives the row
   of the position before.  Each row names the earliest document that has its next 50 bytes.

The collections this is for are repetitive, so there are far fewer distinct stretches than stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.common import documents, text_blocks
from loadprofile.llm.hashing import gram_hashes, mix

WINDOW, ANCHOR = 50, 20
MOST_WINDOWS = 64  # in one stretch
PART_BYTES = 32_000_000  # text per partition of anchors
INDEX_BYTES = 150_000  # distinct text in one index


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, anchor) of each run of windows with the same anchor; starts count from the text's own."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, size, wanted = gram_hashes(data, ANCHOR), 1, WINDOW - ANCHOR + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[wanted - size:][:n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + WINDOW <= offsets[1:][text]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, n))
    pieces = -(-lengths // MOST_WINDOWS)
    which = np.repeat(np.arange(len(starts)), pieces)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = starts[which] + nth * MOST_WINDOWS
    count = np.minimum(lengths[which] - nth * MOST_WINDOWS, MOST_WINDOWS)
    good = inside[at]
    at, count = at[good], count[good]
    return text[at], at - offsets[text[at]], count, mix(least[at])


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _anchors(parts: int):
    """Rows (part, anchors, doc_ids, counts): the upper halves of each document's anchors, packed per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            doc, anchor = (np.concatenate(x) for x in zip(*held))
            part = (anchor % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            doc, anchor, part = doc[order], (anchor[order] >> np.uint64(32)).astype("<u4"), part[order]
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])]))
            counts, rows = np.diff(np.append(new, len(doc))), _groups(part)
            cuts = np.append(rows, len(part))
            lists = np.searchsorted(new, cuts).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                pa.array(part[rows]), pa.array([anchor[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                pa.ListArray.from_arrays(lists, pa.array(doc[new])), pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32)))],
                ["part", "anchors", "doc_ids", "counts"])

        for batch, data, offsets in text_blocks(batches):
            text, _, _, anchor = _stretches(data, offsets)
            held.append((batch.column(0).to_numpy(zero_copy_only=False)[text], anchor))
            size += len(anchor)
            if size > 500_000:
                yield packed()
                held, size = [], 0
        if size:
            yield packed()
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, part, anchor) for every anchor that several documents have; gets whole partitions of anchors."""
    rows = [(np.full(len(a) // 4, p), np.frombuffer(a, "<u4"), np.repeat(d, c))
            for b in batches for p, a, d, c in zip(*(x.to_pylist() for x in b.columns))]
    if not rows:
        return
    part, anchor, doc = (np.concatenate(x) for x in zip(*rows))
    order = np.lexsort((anchor, part))
    part, anchor, doc = part[order], anchor[order], doc[order]
    starts = _groups(part.astype(np.uint64) << np.uint64(32) | anchor)
    several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    keep = np.repeat(several, np.diff(np.append(starts, len(doc))))
    key = (part[keep].astype(np.uint64) << np.uint64(32) | anchor[keep]).view(np.int64)
    doc = doc[keep]
    for i in range(0, len(doc), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(doc[i:i + 100_000]), pa.array(key[i:i + 100_000])], ["doc_id", "anchor"])


def _cut(parts: int):
    """Rows (part, doc_ids, starts, windows, anchors, text): the stretches with a shared anchor, packed per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            text, start, count, anchor = _stretches(data, offsets)
            part = anchor % np.uint64(parts)
            key = (part << np.uint64(32) | anchor >> np.uint64(32)).view(np.int64)
            wanted = batch.column(2).fill_null([])
            asked = mix(wanted.flatten().to_numpy().view(np.uint64)) ^ np.repeat(np.arange(len(wanted)), np.diff(np.asarray(wanted.offsets))).astype(np.uint64)
            keep = np.flatnonzero(np.isin(mix(key.view(np.uint64)) ^ text.astype(np.uint64), asked))
            keep = keep[np.argsort(part[keep], kind="stable")]
            if not len(keep):
                continue
            part, doc = part[keep].astype(np.int64), batch.column(0).to_numpy(zero_copy_only=False)[text[keep]]
            rows = _groups(part)
            cuts = np.append(rows, len(part))
            begin = (offsets[text] + start)[keep]
            length = count[keep] + WINDOW - 1
            raw = data.tobytes()
            texts = [raw[a:a + n] for a, n in zip(begin.tolist(), length.tolist())]
            as_list = lambda x: pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(x))
            yield pa.RecordBatch.from_arrays([
                pa.array(part[rows]), as_list(doc), as_list(start[keep]), as_list(count[keep].astype(np.int32)), as_list(key[keep]),
                pa.array([b"".join(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["part", "doc_ids", "starts", "windows", "anchors", "text"])
    return run


class RunIndex:
    """Run-length Burrows-Wheeler index of texts that each belong to a document."""

    def __init__(self, texts: list[bytes], owners: np.ndarray):
        m, sizes = len(texts), np.array([len(t) for t in texts])
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + m
        self.ends = np.cumsum(sizes + 1) - 1
        symbols[self.ends] = np.arange(m)  # each text ends with a symbol of its own, below all bytes
        n, rank, depth = len(symbols), symbols, 1
        ranks = {}
        while depth <= sizes.max():
            order, rank = self._refine(rank, depth)
            depth *= 2
            ranks[depth] = rank
        # Rows whose next 50 bytes are the same: equal first and last 32 of them.
        near = ranks[32]
        far = np.append(near, np.full(WINDOW, -1))[WINDOW - 32:][:n]
        changes = np.ones(n, bool)
        changes[1:] = (near[order][1:] != near[order][:-1]) | (far[order][1:] != far[order][:-1])
        before = symbols[order - 1]
        self.starts = np.flatnonzero(changes | np.concatenate([[True], before[1:] != before[:-1]]))
        char, length = before[self.starts], np.diff(np.append(self.starts, n))
        # The rows of all positions that follow one symbol keep their order when that symbol is put in front.
        by_char = np.argsort(char.astype(np.uint16) if m < 65_000 else char, kind="stable")  # short numbers sort much faster
        self.target = np.empty(len(char), np.int64)
        self.target[by_char] = np.cumsum(length[by_char]) - length[by_char]
        samples = np.minimum.reduceat(np.repeat(owners, sizes + 1)[order], self.starts)
        group = np.cumsum(changes[self.starts]) - 1
        self.earliest = np.minimum.reduceat(samples, np.flatnonzero(changes[self.starts]))[group]
        self.sizes = sizes
        self.run_of = np.repeat(np.arange(len(self.starts), dtype=np.int32), length)

    @staticmethod
    def _refine(rank: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Order and ranks by the first 2 * depth symbols, from the ranks by the first ``depth``."""
        n = len(rank)
        bits = int(max(rank.max() + 1, n)).bit_length()
        follow = np.zeros(n, np.int64)
        follow[:-depth or None] = rank[depth:] + 1 if depth < n else 0
        key = rank << (bits + 1) | follow
        if 3 * bits + 1 <= 63:  # key and position fit into one number, which sorts fastest
            both = np.sort(key << bits | np.arange(n))
            order, key = both & ((1 << bits) - 1), both >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        return order, new

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk all texts backwards in step; yields (text, position, smallest owner of the 50 bytes from there)."""
        texts, row = np.arange(len(self.sizes)), np.arange(len(self.sizes))
        left = self.sizes.copy()
        run, step = self.run_of[row], self.target - self.starts
        while len(texts):
            row = row + step[run]
            run = self.run_of[row]
            left = left - 1
            whole = left <= self.sizes[texts] - WINDOW
            yield texts[whole], left[whole], self.earliest[run[whole]]
            more = left > 0
            texts, row, run, left = texts[more], row[more], run[more], left[more]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, end) of bytes that an earlier document has; gets whole partitions of stretches."""
    places, texts = [], []
    for batch in filter(len, batches):
        places.append(np.stack([batch.column(i).flatten().to_numpy() for i in (1, 2, 3, 4)]))
        ends = np.concatenate([[0], np.cumsum(places[-1][2] + WINDOW - 1)])
        data = pa.py_buffer(b"".join(batch.column(5).to_pylist()))
        texts.append(pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data]))
    if not texts:
        return
    (doc, start, windows, anchor), texts = np.concatenate(places, 1), pa.chunked_array(texts).dictionary_encode().combine_chunks()
    code = texts.indices.to_numpy()
    order = np.lexsort((start, doc, code, anchor))  # copies of a stretch stand together, the earliest document first
    doc, start, length, anchor, code = doc[order], start[order], windows[order] + WINDOW - 1, anchor[order], code[order]
    new = _groups(code)
    number = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(code))))
    owners, size = doc[new], np.append(0, np.cumsum(length[new]))
    first, bounds = 0, np.append(_groups(anchor[new])[1:], len(new))  # an index holds all stretches of its anchors
    while first < len(new):
        last = bounds[min(np.searchsorted(size[bounds], size[first] + INDEX_BYTES), len(bounds) - 1)]
        rows = slice(new[first], new[last] if last < len(new) else len(code))
        own = doc[rows] == owners[number[rows]]
        index = RunIndex(texts.dictionary.take(pa.array(code[new[first:last]])).to_pylist(), owners[first:last])
        found = _found(index, owners[first:last], np.stack([number[rows] - first, start[rows]], 1)[own])
        copies = np.stack([doc[rows], start[rows], start[rows] + length[rows]])[:, ~own]
        for part in (found, copies):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, part)), ["doc_id", "start", "end"])
        first = last


def _found(index: RunIndex, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Rows doc_id, start and end: the runs of bytes in each text that smaller owners have, at each of its places.

    ``places`` has the text's number and where it starts in its document, in order of the former.
    """
    begin = np.append(0, index.ends[:-1] + 1)
    hit = np.zeros(index.ends[-1] + 2, np.int8)
    for text, position, earliest in index.stream():
        hit[begin[text] + position + 1] = earliest < owners[text]
    edges = np.flatnonzero(np.diff(hit))  # no run reaches the next text, as a text's last windows start 50 bytes before it
    text = np.searchsorted(begin, edges[::2], "right") - 1
    low, high = np.searchsorted(places[:, 0], text), np.searchsorted(places[:, 0], text, "right")
    run = np.repeat(np.arange(len(text)), high - low)
    at = places[low[run] + np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low), 1]
    start = at + (edges[::2] - begin[text])[run]
    return np.stack([owners[text][run], start, start + (edges[1::2] - edges[::2])[run] + WINDOW - 1])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(x.to_pylist() for x in batch.columns)):
            raw, kept, merged, at = (text or "").encode(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or merged == 0:
                    merged += 1
                    kept.append(raw[at:start])
                at = max(at, end)
            kept.append(raw[at:])
            kept = b"".join(kept)
            rows.append((doc, len(raw), len(raw) - len(kept), merged, kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])] if rows else [
            pa.array([], t) for t in [pa.int64()] * 4 + [pa.binary()]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` are the remaining bytes, joined.

    ``docs`` has ``doc_id`` (unique, not NULL) and ``text``; NULL texts are empty.  ``n_spans`` counts the maximal runs of
    removed bytes.  Strings are judged on the texts as they came.  A cut may fall inside a character of several bytes.
    """
    spark, text = docs.sparkSession, docs.select("doc_id", "text")
    total = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES + 1)
    found = (text.mapInArrow(_anchors(parts), "part long, anchors binary, doc_ids array<long>, counts array<int>")
             .repartitionById(parts, F.col("part").cast("int")).mapInArrow(_shared, "doc_id long, anchor long"))
    wanted = found.groupBy("doc_id").agg(F.collect_list("anchor").alias("wanted"))
    # Both joins with the texts are left joins on the same columns, so that Spark shuffles the texts once.
    spans = (text.join(wanted, "doc_id", "left").select("doc_id", "text", "wanted")
             .mapInArrow(_cut(parts), "part long, doc_ids array<long>, starts array<long>, windows array<int>, anchors array<long>, text binary")
             .repartitionById(parts, F.col("part").cast("int")).mapInArrow(_match, "doc_id long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return text.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and a digest of what stays."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
