"""Find stretches of text that repeat themselves: runs of words with a period.

The texts of a block are indexed by a suffix array over their words, with its inverse and the lengths of the prefixes that
neighbours share.  Each place in that array between two neighbours splits an interval of suffixes that share ``depth``
words.  Every suffix of the smaller part looks ``depth`` words ahead and back: if the suffix there lies in the other part,
the words in between stand twice in a row and what follows differs.  That finds the last square of each run once; it is then
moved left, word by word, for as long as the words agree.

A run has at least six words in a row that stand again one period later, so texts without a repeated sequence of six
words are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadprofile.llm.common import BLANK, text_blocks
from loadprofile.llm.hashing import STEP, mix, powers

LEAST_WORDS = 12  # in a run
REPEATED = LEAST_WORDS // 2  # words that a run has twice at least
CHUNK = 2_000_000  # suffixes that look around at a time


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``, its number among the block's distinct words, and each text's first word."""
    solid = np.concatenate([[False], ~BLANK[data], [False]])
    inside = solid[1:-1]
    # A text's end parts words too.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (~solid[2:] | edge[1:])) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[inside])])
    return starts, ends, words.dictionary_encode().indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets)


def _may_repeat(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which texts have some ``REPEATED`` words in a row twice."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(len(words) - REPEATED + 1, 0)
    grams = mix(text[:n].astype(np.uint64))
    for i, factor in enumerate(powers(STEP, REPEATED + 1)[1:]):
        grams = grams + mix(words[i:n + i].astype(np.uint64) + np.uint64(1)) * factor
    whole = text[:n] == text[len(text) - n:]
    order = np.argsort(grams[whole])
    grams, text = grams[whole][order], text[:n][whole][order]
    found = np.zeros(len(first) - 1, bool)
    found[text[1:][grams[1:] == grams[:-1]]] = True
    return found


class SuffixIndex:
    """Suffix array of a sequence of numbers, its inverse, and ranks by the first 1, 2, 4, ... of them.

    Every text in ``symbols`` ends with a number that stands nowhere else, so nothing matches across texts.
    """

    def __init__(self, symbols: np.ndarray):
        n, rank = len(symbols), np.unique(symbols, return_inverse=True)[1]
        self.ranks = [rank.astype(np.int32)]
        while True:
            depth = 1 << (len(self.ranks) - 1)
            key = rank * (n + 1)
            key[:n - depth] += rank[depth:] + 1
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            self.ranks.append(rank.astype(np.int32))
            if rank[order[-1]] == n - 1:
                break
        self.order, self.place = order, rank

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.ranks[level]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << level
        return length

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``; ``a`` is the smaller."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            rank, x, y = self.ranks[level], a - length - (1 << level), b - length - (1 << level)
            length += ((x >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)])).astype(np.int64) << level
        return length


def _split_intervals(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the nearest one before it that is no deeper, and the nearest after it that is less deep."""
    n = len(depth)
    before, after = np.arange(n) - 1, np.arange(n) + 1
    ends = np.concatenate([depth, [-1]])  # stands after the last place and, as index -1, before the first
    for near, deeper in ((before, np.greater), (after, np.greater_equal)):
        open_ = np.arange(n)
        while len(open_):
            open_ = open_[deeper(ends[near[open_]], depth[open_])]
            near[open_] = near[near[open_]]
    return before, after


def _squares(index: SuffixIndex) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose next symbol doesn't go on with the period."""
    n = len(index.order)
    depth = np.concatenate([[0], index.shared(index.order[:-1], index.order[1:])])
    before, after = _split_intervals(depth)
    at = np.flatnonzero(depth)
    low, high = np.maximum(before[at], 0), after[at]
    left = at - low <= high - at
    first, size = np.where(left, low, at), np.where(left, at - low, high - at)
    other, stop = np.where(left, at, low), np.where(left, high, at)
    starts, periods, ends = [], [], np.cumsum(size)
    a = 0
    while a < len(at):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - size[a] + CHUNK, "right")))
        k = np.repeat(np.arange(a, b), size[a:b])
        suffix = index.order[first[k] + np.arange(len(k)) - (ends[k] - size[k] - (ends[a] - size[a]))]
        period = depth[at[k]]
        for there in (suffix + period, suffix - period):
            place = index.place[np.clip(there, 0, n - 1)]
            hit = (there >= 0) & (there < n) & (place >= other[k]) & (place < stop[k])
            starts.append(np.minimum(suffix, there)[hit])
            periods.append(period[hit])
        a = b
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (np.zeros(0, np.int64),) * 2


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of the runs in ``symbols``, by start, then period; see ``SuffixIndex`` for its form."""
    index = SuffixIndex(symbols)
    start, period = _squares(index)
    end = start + 2 * period
    start = start - index.shared_before(start, start + period)
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    runs = np.stack([start, end, period], 1)[long]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a run's period give the same stretch again.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        starts, ends, words, first = _words(data, offsets)
        texts, count = np.flatnonzero(_may_repeat(words, first)), np.diff(first)
        runs, bounds = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        if len(texts):
            size = count[texts] + 1
            base = np.cumsum(size) - size
            symbols = np.arange(size.sum()) + len(words)  # the last one of each text stays as it is
            within = np.arange(count[texts].sum()) - np.repeat(np.cumsum(count[texts]) - count[texts], count[texts])
            symbols[np.repeat(base, count[texts]) + within] = words[np.repeat(first[texts], count[texts]) + within]
            runs = find_runs(symbols)
            owner = np.searchsorted(base, runs[:, 0], "right") - 1
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            runs[:, :2] -= base[owner][:, None]
            runs[:, :2] += first[texts[owner]][:, None]
        # Words after the first period of a run go.
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 1], -1)
        keep = np.cumsum(gone)[:-1] == 0
        # What stays, with one space after each word but a text's last.
        length = (ends - starts + 1)[keep]
        source = np.repeat(starts[keep], length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        joined = np.append(data, np.uint8(32))[source]
        spaces = np.cumsum(length) - 1
        joined[spaces] = 32
        to = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(keep)])[first]]
        raw = joined.tobytes()
        collapsed = [raw[a:max(a, b - 1)] for a, b in zip(to[:-1].tolist(), to[1:].tolist())]
        places = np.zeros(len(count) + 1, np.int64)
        if len(texts):
            places[texts + 1] = np.diff(bounds)
            runs[:, :2] -= np.repeat(first[texts], np.diff(bounds))[:, None]
        fields = [pa.array(runs[:, 0]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(np.ascontiguousarray(runs[:, 2]))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count), pa.ListArray.from_arrays(
                np.cumsum(places).astype(np.int32), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def with_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row.

    A run is a stretch of at least 12 words and two periods in which words one period apart are equal, and that no word
    beside it extends; its period is the smallest one.  ``runs`` holds start (word number from 0), length and period.
    ``collapsed`` is the text with only the first period of each run, its words joined by spaces.  ``docs`` has ``doc_id`` and
    ``text``; NULL and blank texts have no words and collapse to an empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
