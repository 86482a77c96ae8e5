"""Token counts of texts, kept in a cache that is read by content.

A text's digest covers its bytes (a null text counts as empty) and the tokenizer file, so a count
holds for all equal texts and never for another tokenizer. Texts are joined to the stored counts
by digest. Of the digests without a count, one text each is encoded, and the counts are added to
the cache. A second run over the same texts, or over a table that shares many of them, encodes
only what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import workspace
from ledgerlens.llm.text_arrays import text_slices
from ledgerlens.llm.tokens import SectionTokens, load_tokens, read_tokenizer, sections, sums_between

CACHE = "digest binary, tokenizer string, n_tokens long"
#: Bytes of text that a worker encodes at once, and sections whose counts it remembers.
SLICE_BYTES, KNOWN = 4 << 20, 300_000


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """``(digest, n_tokens)`` stored for a tokenizer's version; no rows if there is no cache yet. A
    digest that two runs added at once is given once."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE).select("digest", "n_tokens")
    stored = spark.read.schema(CACHE).parquet(path).where(F.col("tokenizer") == tokenizer)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


class Counter:
    """Token counts of texts by one tokenizer. Workers keep it between tasks."""

    def __init__(self, path: str, content: bytes):
        self.tokens = load_tokens(path, content)
        self.sections = SectionTokens(self.tokens)
        self.known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        if self.tokens.prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(self.tokens.prefix, texts, ""))
        whole = np.zeros(len(texts), dtype=bool)
        for mark in self.tokens.whole:
            whole |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        own = {row: len(self.tokens.encode([texts[row].as_py()])[0]) for row in np.flatnonzero(whole).tolist()}
        _, _, part = next(text_slices(pc.if_else(pa.array(whole), "", texts), 1 << 62))
        found, offsets = sections(part, self.tokens.splits_at_spaces)
        coded = found.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN:
            self.known.clear()
        # The sections that can be encoded as one text come first.
        new = sorted((text for text in distinct if text not in self.known), key=lambda text: text[0] != " " or text[-1].isspace())
        self.known.update(zip(new, self.sections.encode(new)[1].tolist(), strict=True))
        sizes = np.fromiter((self.known[text] for text in distinct), np.int64, len(distinct))
        counts = sums_between(sizes[coded.indices.to_numpy()], offsets)
        counts[list(own)] = list(own.values())
        return counts


@lru_cache(maxsize=2)
def _counter(path: str, content: bytes) -> Counter:
    return Counter(path, content)


def _count(path: str, content: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path, content)
        for batch in batches:
            for row, end, _ in text_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(row, end - row)
                yield pa.record_batch({"digest": part.column(0), "n_tokens": counter.count(part.column(1))})
    return count


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row, with the counts that are new added to ``cache``.

    Null and empty texts have no tokens. Ids are carried over as they are, null or repeated ones
    too. Only the two named columns are read.
    """
    spark = documents.sparkSession
    content = read_tokenizer(spark, tokenizer_file)
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"), text.alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    digests = rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").checkpoint()
    # One row stands for each digest, so a text with many copies is neither encoded nor sent twice.
    key = F.coalesce(F.xxhash64("doc_id", "digest"), F.lit(0))
    missing = digests.groupBy("digest").agg(F.min(key).alias("key")).join(
        read_cache(spark, cache, version), "digest", "left_anti")
    texts = rows.withColumn("key", key).join(missing.select("key"), "key", "left_semi").select("digest", "text")
    counted = texts.mapInArrow(_count(tokenizer_file, content), "digest binary, n_tokens long")
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return digests.join(read_cache(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def documents_with_token_counts(spark: SparkSession, folder: str, most: int = 512) -> DataFrame:
    """Token counts of the ``documents`` table, and which texts are over the limit of ``most`` tokens."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents, tokenizer, workspace(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > most)
