"""Periodic runs against a search that tries every period at every place, on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from loadprofile.llm import periodic_runs


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(12, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_texts():
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "é x b\n" * 6, "ab " * 5 + "a b " * 6]
    for size in range(1, 120):
        letters = "ab" if size % 2 else "abcdefgh"
        words = rng.choices(letters, k=size)
        if size % 3:
            at, period = rng.randrange(size), rng.randrange(1, 9)
            words = words[:at] + words[at:at + period] * rng.randrange(1, 9) + words[at:]
        texts.append(rng.choice([" ", "\n", " \x0b\r"]).join(words))
    return dict(enumerate(texts))


def test_runs_and_collapsed_texts(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, runs int").repartition(3)
    rows = periodic_runs.with_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", texts[row.doc_id] or "") if w]
        runs = brute_runs(words)
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.with_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("text,runs", [
    ("word " * 400_000, [(0, 400_000, 1)]),
    (" ".join(map(str, range(150_000))) + " " + " ".join(map(str, range(150_000))), [(0, 300_000, 150_000)]),
])
def test_very_long_texts(spark, text, runs):
    row = periodic_runs.with_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == runs
