"""Benchmark passages in training documents, by a positional inverted index.

A benchmark item is every run of 10 consecutive words (an item of fewer words is one run).
The index stores a posting for each place in the corpus where a run's rarest word stands,
with the words around it. Only those postings are shuffled; they are joined with the runs on
the rarest word, and the neighbouring words, aligned by the word's offset in the run, decide.
So frequent words cost one count per document and never a posting, unless a run has no other.

Words are runs of digits, letters a-z and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import os
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 10
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FILTER_BITS = 1 << 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _may_be_in(terms: DataFrame, word: Column) -> Column:
    """Whether a word may be among the terms: a test of one bit in a table of fixed size,
    which spares the shuffle of most other words. A few other words pass; the joins behind
    it are exact."""
    def bit(term: Column) -> Column:
        return F.pmod(F.xxhash64(F.lower(term)), F.lit(_FILTER_BITS))
    rows = terms.select(bit(F.col("term")).alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits")).collect()
    table = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    for place, bits in rows:
        table[place] = bits
    at = bit(word)
    return F.bit_get(F.get(F.lit(table), F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1


def _runs(items: DataFrame) -> DataFrame:
    """``(run, phrase, length, item_ids)``: the distinct runs of words and the items that
    have them."""
    words = items.select("item_id", _words(_lower_ascii(F.col("text"))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), WINDOW).alias("run")).groupBy("run").agg(
        F.collect_set("item_id").alias("item_ids")).select(
        "run", F.array_join("run", " ").alias("phrase"), F.size("run").alias("length"), "item_ids")


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, start, length, item_ids, exact)``: where runs of the items occur.

    ``start`` counts words from 0. ``exact`` tells a phrase, word for word, from a proximity
    match, where all words of the run stand within 10 words of its rarest word in another
    order or with others between; ``start`` is then the place of the rarest word less its
    offset in the run. Texts without words match nothing.
    """
    runs = _runs(items).checkpoint()
    in_runs = runs.select("phrase", F.posexplode("run").alias("offset", "word")).withColumn("term", F.lower("word"))
    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    counts = texts.select(F.explode("words").alias("word")).where(
        _may_be_in(in_runs, F.col("word"))).groupBy(F.lower("word").alias("term")).count()
    rarest = in_runs.join(counts, "term", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest"))
    indexed = runs.join(rarest.where("rarest.count > 0"), "phrase").select(
        "*", "rarest.term", "rarest.offset").drop("rarest").checkpoint()

    place, first = F.col("place"), F.greatest(F.col("place") - WINDOW, F.lit(0))
    postings = texts.select("doc_id", "words", F.posexplode("words").alias("place", "word")).where(
        _may_be_in(indexed, F.col("word"))).select(
        "doc_id", "place", F.lower("word").alias("term"), (place - first).alias("before"),
        F.split(_lower_ascii(F.array_join(F.slice("words", first + 1, place - first + WINDOW + 1), " ")), " ").alias("around"))
    aligned = F.array_join(F.slice("around", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, F.col("length")), " ")
    exact = (F.col("before") >= F.col("offset")) & (aligned == F.col("phrase"))
    near = F.size(F.array_except("run", "around")) == 0
    return postings.join(indexed, (postings.term == indexed.term) & (exact | near)).select(
        "doc_id", (place - F.col("offset")).alias("start"), "length", "item_ids", exact.alias("exact"))


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside an exact match, and the items matched.

    Rows that share an id count as one document; for rows without an id, only the words are
    counted. Texts that are null have no words.
    """
    found = find_passages(documents.where("doc_id is not null"), items).where("exact").groupBy(
        "doc_id", "start", "length").agg(F.any_value("item_ids").alias("item_ids")).checkpoint()
    earlier = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    hits = found.withColumn("covered", F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))).groupBy(
        "doc_id").agg(F.sum(F.greatest(end - F.col("covered"), F.lit(0))).alias("n_hit"),
                      F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    return documents.select("doc_id", F.coalesce(F.size(_words(F.col("text"))), F.lit(0)).alias("n_words")).withColumn(
        "n_words", F.greatest("n_words", F.lit(0)).cast("long")).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no run of an item, with all their columns."""
    found = find_passages(documents.where("doc_id is not null"), items).where("exact").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    documents, items = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return contamination(documents, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
