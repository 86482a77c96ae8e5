"""Approximate nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors get one more component that gives all of them the same length, so the largest inner
product is the smallest distance, and are turned by a random rotation, so any few dimensions
are a fair sample of the whole. K-means on a bounded sample divides them into lists. A query
scans its nearest lists. It reads 16 dimensions at a time: from the distance so far, a test
judges whether the whole distance can still be among the best, and most candidates are given
up before their last dimensions are read. Scores of the remaining ones are exact.

Lists are kept in blocks of bounded size, so a list with many equal vectors is spread too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lists, the lists that a query scans, and the vectors that the lists are fitted to.
LISTS, PROBES, SAMPLE_VECTORS = 64, 46, 20_000
#: Dimensions read between tests, and how sure a test must be (in standard deviations).
COLUMNS, CERTAINTY = 16, 2.1
BLOCK_VECTORS, BLOCK_QUERIES, STEP_VECTORS = 2048, 256, 256


@dataclass
class ListIndex:
    """What places a vector: the common length, the rotation and the lists' centres."""

    length: float
    rotation: np.ndarray
    centres: np.ndarray

    def turned(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the component that evens out their length (0 for queries)."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def lists(self, turned: np.ndarray, count: int) -> np.ndarray:
        """The nearest lists of each vector."""
        far = (self.centres ** 2).sum(axis=1) - 2 * turned @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch.column(1).flatten().to_numpy().astype(np.float64)
    return batch.column(0).to_numpy(), values.reshape(len(batch), -1)


def fit_lists(vectors: np.ndarray, length: float) -> ListIndex:
    """Random rotation and k-means centres from a sample."""
    rng = np.random.default_rng(1)
    size = vectors.shape[1] + 1
    index = ListIndex(length, np.linalg.qr(rng.normal(size=(size, size)))[0], np.zeros((1, size), np.float32))
    turned = index.turned(vectors)
    index.centres = turned[rng.permutation(len(turned))[:LISTS]]
    for _ in range(8):
        nearest = index.lists(turned, 1)[:, 0]
        sums, counts = np.zeros_like(index.centres), np.bincount(nearest, minlength=len(index.centres))
        np.add.at(sums, nearest, turned)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres).astype(np.float32)
    return index


def _packer(index: ListIndex, lists: int, most: int, query: bool) -> Callable:
    """Group a task's vectors by list into rows of at most ``most`` vectors each."""
    def row(number: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, vectors, turned = (np.concatenate(part) for part in zip(*parts, strict=True))
        return pa.record_batch({"list": pa.array([number], pa.int32()), "ids": [ids.astype("<i8").tobytes()],
                                "vectors": [vectors.tobytes()], "turned": [turned.tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            for at in range(0, len(batch), most):
                ids, vectors = _read(batch.slice(at, most))
                turned = index.turned(vectors, query)
                near = index.lists(turned, lists)
                for number in np.unique(near):
                    own = (near == number).any(axis=1)
                    parts = waiting.setdefault(int(number), [])
                    if sum(len(part[0]) for part in parts) + own.sum() > most:
                        yield row(int(number), waiting.pop(int(number)))
                        parts = waiting.setdefault(int(number), [])
                    parts.append((ids[own], vectors[own], turned[own]))
        for number, parts in waiting.items():
            yield row(number, parts)
    return pack


class _Best:
    """The best candidates so far of each query in a task."""

    def __init__(self, count: int):
        self.count = count
        self.rows: dict[int, int] = {}
        self.ids, self.scores = np.zeros((0, count), np.int64), np.zeros((0, count))

    def places(self, queries: np.ndarray) -> np.ndarray:
        places = np.array([self.rows.setdefault(int(query), len(self.rows)) for query in queries])
        more = len(self.rows) - len(self.ids)
        if more > 0:
            self.ids = np.concatenate([self.ids, np.zeros((more, self.count), np.int64)])
            self.scores = np.concatenate([self.scores, np.full((more, self.count), -np.inf)])
        return places

    def add(self, places: np.ndarray, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates: ``query`` says which of the places each belongs to."""
        changed = np.unique(query)
        old = places[changed]
        who = np.concatenate([np.repeat(changed, self.count), query])
        ids = np.concatenate([self.ids[old].ravel(), ids])
        scores = np.concatenate([self.scores[old].ravel(), scores])
        order = np.lexsort((ids, -scores, who))
        rank = np.arange(len(order)) - np.searchsorted(who[order], who[order])
        order = order[rank < self.count]
        self.ids[old], self.scores[old] = (x[order].reshape(-1, self.count) for x in (ids, scores))


def _scan(best: _Best, length: float, queries: tuple[np.ndarray, ...], block: tuple[np.ndarray, ...]) -> None:
    """Add a block's vectors to the best ones of the queries."""
    query_ids, query_vectors, query_turned = queries
    places = best.places(query_ids)
    norms, size = (query_vectors ** 2).sum(axis=1), query_turned.shape[1]
    for at in range(0, len(block[0]), STEP_VECTORS):
        ids, vectors, turned = (part[at:at + STEP_VECTORS] for part in block)
        most = norms + length ** 2 - 2 * best.scores[places, -1]  # squared distance to beat
        q, x = np.nonzero(query_ids[:, None] != ids)
        far = np.zeros(len(q), dtype=np.float32)
        for low in range(0, size, COLUMNS):
            a, b = query_turned[:, low:low + COLUMNS], turned[:, low:low + COLUMNS]
            if low:
                far += ((a[q] - b[x]) ** 2).sum(axis=1)
            else:
                far += ((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T)[q, x]
            read = min(low + COLUMNS, size)
            slack = (1 + CERTAINTY / np.sqrt(read)) ** 2 if read < size else 1.0
            stay = far <= most[q] * (read / size) * slack + 1e-5 * length ** 2
            q, x, far = q[stay], x[stay], far[stay]
        if len(q):
            best.add(places, q, ids[x], (query_vectors[q] * vectors[x]).sum(axis=1))


def _searcher(length: float, size: int, count: int) -> Callable:
    def unpack(batch: pa.RecordBatch, row: int, column: int) -> tuple[np.ndarray, ...]:
        ids, vectors, turned = (batch.column(column + i)[row].as_buffer() for i in range(3))
        return (np.frombuffer(ids, "<i8"), np.frombuffer(vectors).reshape(-1, size),
                np.frombuffer(turned, np.float32).reshape(-1, size + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(count)
        for batch in batches:
            for row in range(len(batch)):
                _scan(best, length, unpack(batch, row, 0), unpack(batch, row, 3))
        found = np.isfinite(best.scores)
        ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
        near = pa.StructArray.from_arrays([pa.array(-best.scores[found]), pa.array(best.ids[found])], ["far", "vec_id"])
        yield pa.record_batch({"query_id": pa.array(list(best.rows), pa.int64()),
                               "near": pa.ListArray.from_arrays(pa.array(ends), near)})
    return search


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them 0."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``count`` vectors of largest
    inner product that were found, best first, ties to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``. A row is never a neighbour of its own id.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    those of another length than most, or without an id.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("rows"), F.max(squares).alias("most"))
    found = sizes.orderBy(F.desc("rows"), "size").first()
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, length = found["size"], float(np.sqrt(found["most"]))
    vectors, queries = (rows.where(F.size("embedding") == size) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    index = fit_lists(sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size), length)

    packed = "list int, {0}ids binary, {0}vectors binary, {0}turned binary"
    blocks = vectors.mapInArrow(_packer(index, 1, BLOCK_VECTORS, query=False), packed.format(""))
    asked = queries.mapInArrow(_packer(index, PROBES, BLOCK_QUERIES, query=True), packed.format("")).toDF(
        "list", "query_ids", "query_vectors", "query_turned")
    near = asked.join(blocks, "list").drop("list").mapInArrow(
        _searcher(length, size, count), "query_id long, near array<struct<far: double, vec_id: long>>")
    merged = near.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, count).alias("near"))
    return merged.select("query_id", F.posexplode("near").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of every twentieth vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
