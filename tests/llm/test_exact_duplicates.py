"""Exact duplicates against a comparison of whole texts, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loadprofile.llm import exact_duplicates


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = ["".join(rng.choices("abcdeé ", k=n)) for n in (4095, 4096, 9000, 30_000, 700_000)]
    near = [t[:-1] + "X" for t in long] + ["X" + t[1:] for t in long]
    return dict(enumerate([None, "", " \n\t\v\f\r", "a b", "ab", "a b", "a b ", "é", "é", *long, *near, *[" ".join(t) for t in long[:4]], long[3]]))


# With a key of two bits, nearly all blocks share theirs with others.
@pytest.mark.parametrize("key", [exact_duplicates.block_key, lambda block: block[0] % 4])
def test_equal_names_mean_equal_texts(spark, texts, key):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, name string").repartition(3)
    rows = exact_duplicates.named_texts(docs, key).collect()
    names = {r.doc_id: (r.blocks, r.name) for r in rows}
    assert len(rows) == len(texts)
    for a in texts:
        for b in texts:
            assert (names[a] == names[b]) == (squeezed(texts[a]) == squeezed(texts[b])), (a, b)


def test_the_longest_copy_stays(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {}
    for i, text in texts.items():
        groups.setdefault(squeezed(text), []).append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates.duplicate_groups(docs).collect()}
    assert got == {i: (min(g, key=lambda j: (-len(texts[j] or ""), j)), len(g), hashlib.sha256(t.encode()).hexdigest())
                   for t, g in groups.items() for i in g}
    assert exact_duplicates.duplicate_groups(docs.where("false")).count() == 0
