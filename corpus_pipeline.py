"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the folder of input
tables. All but the last return documents with the columns they came with. ``run`` stores
every stage's result before the next one reads it, so a lost executor or a failed stage never
repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import brief_shuffles, workspace
from ledgerlens.llm.contamination import drop_contaminated
from ledgerlens.llm.language_id import UNKNOWN, documents_with_language
from ledgerlens.llm.line_dedup import deduplicate_lines
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.packing import pack_documents

#: Documents whose likeliest language is less probable than this are in no known language.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those in no known language."""
    known = (F.col("predicted.lang") != UNKNOWN) & (F.col("predicted.score") >= LEAST_LANGUAGE_SCORE)
    return documents_with_language(docs).where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand in an earlier document or line, and documents left without text."""
    changed = F.col("lines_removed") > 0
    left = deduplicate_lines(docs).where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return left.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    return drop_contaminated(docs, items).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and cut them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results lie in a new folder of the
    session's checkpoint directory, which must be set."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    target = workspace(spark, "corpus")
    with brief_shuffles(spark):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{target}/{number}"
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
