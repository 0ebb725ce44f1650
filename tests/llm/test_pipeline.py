"""The corpus pipeline over a small table: every stage keeps what it should, and the ids decode to the texts that are left."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from loadprofile.llm import tokens


def test_stages_in_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids = kept
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(texts) < spark.read.parquet(f"{root}/documents.parquet").count()
    tokenizer = Tokenizer.from_file(tokens.word_tokenizer())
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} == ids
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_odd_rows_pass_through(spark, data_dir, scratch):
    # Made up for the test: an empty table, and one with NULLs, repeated rows and blank texts.
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    long = " ".join(f"word{i}" for i in range(50))
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    for name, rows, want in (("none", [], set()), ("odd", [(1, long, None, None, None), (2, long, None, None, 3), (3, None, "en", None, 0), (4, " \n", None, "s", 1)], {1})):
        root = f"{scratch}/{name}"
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
        spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{root}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == want
