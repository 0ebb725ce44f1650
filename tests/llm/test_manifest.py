"""The manifest against trees built in plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from loadprofile.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(leaves):
    """The root over a list of hashes, and each one's siblings on the way."""
    nodes, beside, where = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            beside[i] += [nodes[j] for j in (at - at % 2, at - at % 2 + 1) if j != at and j < len(nodes)]
            where[i] = at // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{None: 1}, {"en": 3, None: 2, "": 1, "é": 8, "de": 5}, {"en": 700, "fr": 257, "de": 256, "it": 3}])
def test_roots_and_proofs(spark, sizes):
    rows = [(7 * i + at, None if i % 3 == 0 else f"tëxt {i}", lang, "s", None if i % 5 == 0 else i)
            for at, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: digest(*map(field, (r[0], r[3], r[2], r[4], r[1]))) for r in rows}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        ids = sorted(r[0] for r in rows if r[2] == lang)
        trees[lang] = ids, *climb([leaf[i] for i in ids])
    root, above = climb([trees[lang][1] for lang in langs])
    want = {i: (leaf[i], trees[lang][1], root, trees[lang][2][k] + above[at])
            for at, lang in enumerate(langs) for k, i in enumerate(trees[lang][0])}
    proofs = manifest.with_proofs(docs).checkpoint()
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [h for s in r.path for h in s if h]) for r in proofs.collect()}
    assert got == want

    changed = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'other', text) as text", "lang", "source", "n_chars")
    for r in manifest.verified(changed, proofs).collect():
        assert r.verified == (r.doc_id % 4 != 0) == (r.folded_root == root)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert manifest.with_proofs(docs).count() == 0
