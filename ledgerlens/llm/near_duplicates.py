"""Near-duplicate documents by word shingles: MinHash signatures joined by Hamming distance.

A document is its set of distinct 5-word shingles. Its signature has 32 symbols of 16 bits,
one for each of 32 hash functions; two documents differ in a symbol with the probability that
their sets differ. Signatures are cut into 8 chunks of 4 symbols. If two of them differ in at
most 15 symbols, some chunk differs in at most one (pigeonhole), so the chunk with that
position left out is equal on both sides. Each document is therefore filed under 8 x 4 keys,
and an equality join finds all pairs within distance 15, and most beyond. Pairs at a
similarity of exactly 0.75 are missed with a probability of about 2 in 100,000.

Links are confirmed on the full shingle sets. Documents with equal sets are one item in the
search, so copies cost nothing there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import brief_shuffles
from ledgerlens.llm.links import linked_groups, rare_keys
from ledgerlens.llm.text_arrays import Texts, mix, shingle_hashes, split_words, text_slices

SYMBOLS, CHUNK = 32, 4
#: Documents are linked from this similarity (intersection by union) on, in hundredths.
SIMILARITY = 75

_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols for each run of hashes that begins at ``starts``."""
    out = np.empty((len(starts), SYMBOLS), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = mix(np.minimum.reduceat(hashes * factor, starts)) & np.uint64(0xFFFF)
    return out


def _chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each chunk and each position left out, the chunk's other symbols as one number."""
    keys = []
    for chunk in range(SYMBOLS // CHUNK):
        for out in range(CHUNK):
            key = np.full(len(signatures), chunk * CHUNK + out, dtype=np.uint64)
            for place in range(CHUNK):
                if place != out:
                    key = (key << np.uint64(16)) | signatures[:, chunk * CHUNK + place]
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, texts in text_slices(batch.column(1)):
            hashes, offsets = shingle_hashes(split_words(texts))
            sizes = np.zeros(len(texts), dtype=np.int64)
            sums = np.zeros((2, len(texts)), dtype=np.uint64)
            for i in np.flatnonzero(np.diff(offsets)):
                own = np.unique(hashes[offsets[i]:offsets[i + 1]])
                sizes[i], sums[0, i], sums[1, i] = len(own), own.sum(), mix(own).sum()
            full = np.flatnonzero(sizes)
            keys = _chunk_keys(_signatures(hashes, offsets[:-1][full])) if len(full) else np.zeros((0, SYMBOLS), np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * keys.shape[1])]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(row, end - row), "n_shingles": sizes,
                "set_sum": sums[0].view(np.int64), "set_check": sums[1].view(np.int64),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))})


def _similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose shingle sets are similar enough."""
    for batch in batches:
        both = pa.concat_arrays([batch.column(2).slice(0, 0)] + [
            batch.column(c).slice(i, 1) for i in range(len(batch)) for c in (2, 3)])
        sets: list[np.ndarray] = []
        linked = []
        for _, _, texts in text_slices(both):
            hashes, offsets = shingle_hashes(split_words(texts))
            sets += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            while len(sets) > 1:
                left, right = sets.pop(0), sets.pop(0)
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= SIMILARITY * (len(left) + len(right) - common) > 0)
        yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(linked, pa.bool_()))


def _shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(split_words(texts))


def _rare_shingles(contents: DataFrame) -> DataFrame:
    """Similar sets share at least ``SIMILARITY`` hundredths of each, so one of any more than the
    rest is shared."""
    return rare_keys(contents, _shingles, lambda sizes: sizes - -(-SIMILARITY * sizes // 100) + 1)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included; ``kept`` marks the one document of each component that has it. Documents
    without text or words have no shingles and no links. Rows that share an id count as one
    document; a row without an id is linked with nothing and kept. Only the two named
    columns are read.
    """
    with brief_shuffles(documents.sparkSession):
        return _near_duplicates(documents.select(
            F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")))


def _near_duplicates(texts: DataFrame) -> DataFrame:
    described = texts.mapInArrow(
        _describe, "doc_id long, n_shingles long, set_sum long, set_check long, keys array<long>").checkpoint()
    same_set = ["set_sum", "set_check", "n_shingles"]
    sets = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys")).checkpoint()
    groups = linked_groups(
        sets.select(F.explode("keys").alias("key"), "id"),
        lambda ids: texts.select(F.col("doc_id").alias("id"), F.col("text").alias("content")).join(ids, "id"),
        lambda pairs: pairs.mapInArrow(_similar_sets, "a long, b long"), _rare_shingles,
        lambda size, most: (size + most) * SIMILARITY / (100 + SIMILARITY) - 1e-6)
    named = sets.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    return described.join(named.checkpoint(), same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.coalesce("component", "doc_id"))).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    copies = near_duplicates(documents).where("not kept").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(os.path.join(folder, "documents.parquet")))
