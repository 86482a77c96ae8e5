"""The whole corpus pipeline on a small table with odd rows and copies."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_all_stages_with_odd_rows(spark, scratch):
    documents = spark.read.parquet(data_dir("sf0.001/documents.parquet"))
    last = documents.agg(F.max("doc_id")).first()[0]
    longest = documents.orderBy(F.length("text").desc(), "doc_id").first()
    odd = [longest.text, None, "", " \n ", "12 34"]
    added = spark.createDataFrame(
        [(last + 1 + i, text, longest.lang, None, len(text or "")) for i, text in enumerate(odd)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.unionByName(added).write.parquet(f"{scratch}/documents.parquet")
    shutil.copy(data_dir("sf0.001/benchmark.parquet"), scratch)
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {row.doc_id for row in pieces.select("doc_id").distinct().collect()}
    assert kept and max(kept) <= last
