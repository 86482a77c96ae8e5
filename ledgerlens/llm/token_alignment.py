"""Alignment of two tokenizers over the same texts, by byte ranges.

Both token sequences of a text cover its bytes from end to end. One pointer moves along each; the
tokens under them overlap and are linked, then the pointer of the token that ends first moves on,
or both if the tokens end together, which is a cut. All texts of a batch move in lockstep: one
vector holds their pointers, each step moves all of them, and texts that are done leave the vector.
Texts enter it as sections between spaces where both tokenizers begin a token, each distinct
section once, so that no long text holds the others up.

The second part tells how usual each link is: how many texts hold a pair of ids linked, over the
whole corpus. Texts are kept in slices with their distinct pairs; each slice asks for the counts of
its pairs once, and adds them up for its texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import text_slices
from ledgerlens.llm.tokens import SectionTokens, load_tokens, read_tokenizer, sections, sums_between

#: Bytes of text in a slice, and distinct sections that a worker remembers.
SLICE_BYTES, KNOWN = 4 << 20, 200_000

SLICES = """slice long, doc_id array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>,
    groups array<string>, text_ends array<int>, section array<int>, times array<int>, link_ends array<int>, link array<int>,
    pair array<long>, texts array<int>"""
STATISTICS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def lockstep(a_ends: np.ndarray, a_from: np.ndarray, b_ends: np.ndarray, b_from: np.ndarray) -> tuple[np.ndarray, ...]:
    """The links of many texts: text, place of the A token, place of the B token, and whether both
    end together. ``a_ends`` holds the end bytes of all texts' A tokens, which for text i lie from
    ``a_from[i]`` to ``a_from[i + 1]``; B likewise. Links are ordered by text and position."""
    text = np.flatnonzero(np.diff(a_from) > 0)
    state = np.stack([a_from[text], b_from[text]])
    found = []
    while len(text):
        a_end, b_end = a_ends[state[0]], b_ends[state[1]]
        found.append((text, state[0], state[1], a_end == b_end))
        state = state + np.stack([a_end <= b_end, b_end <= a_end])
        going = state[0] < a_from[text + 1]
        text, state = text[going], state[:, going]
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, bool))
    links = [np.concatenate(part) for part in zip(*found, strict=True)]
    order = np.argsort(links[0], kind="stable")
    return tuple(part[order] for part in links)


def _joined(texts: pa.StringArray, offsets: np.ndarray, between: str) -> pa.StringArray:
    """Each run of texts between neighbouring offsets as one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), between)


@dataclass
class Known:
    """What is known of the distinct sections, by number: whether both tokenizers keep the bytes,
    token, group and link counts, groups as text, and pairs of linked ids (A in the upper half)."""

    place: dict[str, int] = field(default_factory=dict)
    figures: np.ndarray = field(default_factory=lambda: np.zeros((5, 0), dtype=np.int64))
    groups: list[str] = field(default_factory=list)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))


class Aligner:
    """Aligns texts by two tokenizers. Workers keep it between tasks."""

    def __init__(self, *files: tuple[str, bytes]):
        self.tokens = [SectionTokens(load_tokens(path, content, plain=True)) for path, content in files]
        self.bytes = [own.tokens.token_bytes() for own in self.tokens]
        self.lengths = [np.array([len(text) for text in own]) for own in self.bytes]
        self.cut = all(own.tokens.splits_at_spaces for own in self.tokens)
        self.known = Known()

    def _learn(self, texts: list[str]) -> None:
        size, raw = len(texts), [text.encode() for text in texts]
        equal, both = np.ones(size, dtype=bool), []
        for own, names in zip(self.tokens, self.bytes, strict=True):
            ids, counts = own.encode(texts)
            both.append((ids, counts))
            parts, ends = [names[i] for i in ids.tolist()], np.cumsum(counts).tolist()
            equal &= np.fromiter((b"".join(parts[i:j]) == text for i, j, text in zip([0, *ends], ends, raw)), bool, size)
        flat, starts, ends = [], [], []
        for (ids, counts), lengths in zip(both, self.lengths, strict=True):
            flat.append(ids[np.repeat(equal, counts)])
            starts.append(np.concatenate([[0], np.cumsum(counts * equal)]))
            total = np.concatenate([[0], np.cumsum(lengths[flat[-1]])])
            ends.append(total[1:] - np.repeat(total[starts[-1][:-1]], counts * equal))
        text, a, b, cut = lockstep(ends[0], starts[0], ends[1], starts[1])
        known = self.known
        known.place.update(zip(texts, range(len(known.groups), len(known.groups) + size), strict=True))
        figures = np.stack([equal, *map(np.diff, starts), np.bincount(text[cut], minlength=size), np.bincount(text, minlength=size)])
        known.figures = np.concatenate([known.figures, figures], axis=1)
        known.pairs = np.concatenate([known.pairs, flat[0][a] << 32 | flat[1][b]])
        known.groups += self._written(text[cut], a[cut] + 1, b[cut] + 1, flat, size)

    @staticmethod
    def _written(text: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, flat: list[np.ndarray], size: int) -> list[str]:
        """The groups of each section, as ``a1,a2|b1;a3|b2,b3``."""
        sides = [_joined(pa.array(ids).cast(pa.string()), np.concatenate([[0], end]), ",") for ids, end in zip(flat, (a_end, b_end), strict=True)]
        return _joined(pc.binary_join_element_wise(*sides, "|"), np.searchsorted(text, np.arange(size + 1)), ";").to_pylist()

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, dict]]:
        """First and end row of each slice of texts, with its columns of ``SLICES`` but the ids.
        A text is aligned with a space before it."""
        for row, end, _ in text_slices(texts, SLICE_BYTES):
            own = texts.slice(row, end - row)
            spaced = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise(" ", own, ""))
            _, _, part = next(text_slices(spaced, 1 << 62))
            found, offsets = sections(part, self.cut)
            coded = found.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(self.known.groups) > KNOWN:
                self.known = Known()
            # The sections that can be encoded as one text come first.
            new = sorted((text for text in distinct if text not in self.known.place), key=lambda text: text[-1].isspace())
            if new:
                self._learn(new)
            yield row, end, self._slice(np.array([self.known.place[text] for text in distinct], dtype=np.int64),
                                        coded.indices.to_numpy(), offsets)

    def _slice(self, place: np.ndarray, index: np.ndarray, offsets: np.ndarray) -> dict:
        known, size = self.known, len(offsets) - 1
        figures = known.figures[:, place]
        count = np.diff(offsets)
        equal = (sums_between(figures[0][index], offsets) == count) & (count > 0)
        sums = [np.where(equal, sums_between(own[index], offsets), 0) for own in figures[1:]]
        written = pa.array([known.groups[i] for i in place.tolist()], pa.string()).take(pa.array(index))
        groups = pc.if_else(pa.array(equal), _joined(written, offsets, ";"), "").to_pylist()
        # The sections of each text, once each.
        owner = np.repeat(np.arange(size), count)
        used = equal[owner]
        cells, times = np.unique(owner[used] * len(place) + index[used], return_counts=True)
        text, section = np.divmod(cells, max(len(place), 1))
        # The pairs of each section, as places among the slice's distinct pairs.
        first = np.cumsum(known.figures[4]) - known.figures[4]
        links = figures[4]
        ends = np.cumsum(links)
        flat = known.pairs[np.repeat(first[place] - ends + links, links) + np.arange(ends[-1] if len(ends) else 0)]
        pair, link = np.unique(flat, return_inverse=True)
        # In how many texts of the slice each pair is linked.
        per_cell = links[section]
        cell_ends = np.cumsum(per_cell)
        at = np.repeat((ends - links)[section] - cell_ends + per_cell, per_cell) + np.arange(cell_ends[-1] if len(cell_ends) else 0)
        held = np.unique(np.repeat(text, per_cell) * max(len(pair), 1) + link[at]) % max(len(pair), 1)
        return {"n_a": sums[0], "n_b": sums[1], "n_groups": sums[2], "n_links": sums[3], "groups": groups,
                "text_ends": np.searchsorted(text, np.arange(size), side="right"), "section": section, "times": times,
                "link_ends": ends, "link": link, "pair": pair, "texts": np.bincount(held, minlength=len(pair))}


@lru_cache(maxsize=1)
def _known_aligner(*files: tuple[str, bytes]) -> Aligner:
    return Aligner(*files)


def _aligner(files: list[tuple[str, bytes]], finish: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _known_aligner(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, end, columns in aligner.align(batch.column(1).fill_null("")):
                yield finish(batch.column(0).slice(row, end - row), columns, number)
                number += 1
    return align


def _groups(ids: pa.Array, columns: dict, number: int) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids} | {name: pa.array(columns[name], kind) for name, kind in (
        ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()))})


def _one_row(digest: Callable[[str], str]) -> Callable[[pa.Array, dict, int], pa.RecordBatch]:
    def row(ids: pa.Array, columns: dict, number: int) -> pa.RecordBatch:
        columns["groups"] = [digest(text) for text in columns["groups"]]
        kinds = {"groups": pa.string(), "pair": pa.int64()}
        return pa.record_batch({"slice": pa.array([number]), "doc_id": pa.array([ids.to_pylist()], pa.list_(pa.int64()))} | {
            name: pa.array([values], pa.list_(kinds.get(name, pa.int32()))) for name, values in columns.items()})
    return row


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def _files(spark: SparkSession, *paths: str) -> list[tuple[str, bytes]]:
    return [(path, read_tokenizer(spark, path)) for path in paths]


def aligned_groups(documents: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, groups)`` for every row: token counts, and the groups of tokens between
    cuts, as ``a1,a2|b1;a3|b2,b3`` with the decimal ids of A and B.

    A space is put before each text. Null and empty texts have no tokens, and neither have texts
    that one of the tokenizers doesn't give back byte by byte.
    """
    files = _files(documents.sparkSession, a_file, b_file)
    return _texts(documents, id_column, text_column).mapInArrow(
        _aligner(files, _groups), "doc_id long, n_a long, n_b long, groups string")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The statistics of each text, from its slice and the counts of the slice's pairs."""
    for batch in batches:
        for row in range(len(batch)):
            own = {name: batch.column(name)[row].values for name in batch.schema.names if name != "slice"}
            number = {name: values.to_numpy() for name, values in own.items() if name not in ("doc_id", "groups", "best") and values is not None}
            sums = []
            for values in (own["best"].to_numpy(zero_copy_only=False), number["count"]) if own["best"] is not None else ():
                section = sums_between(values[number["link"]], np.concatenate([[0], number["link_ends"]]))
                sums.append(sums_between(section[number["section"]] * number["times"], np.concatenate([[0], number["text_ends"]])))
            size = len(own["doc_id"])
            n_best, count_sum = sums or np.zeros((2, size), dtype=np.int64)
            yield pa.record_batch({
                "doc_id": own["doc_id"], **{name: own[name].cast(pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")},
                "n_best": n_best, "count_sum": count_sum, "groups": own["groups"]})


def link_statistics(documents: DataFrame, a_file: str, b_file: str, digest: Callable[[str], str] = str,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row.

    A pair of ids counts once for each row that holds it linked. ``count_sum`` adds up the counts
    over the row's links, and ``n_best`` says for how many links no other partner of the A id has a
    higher count. ``digest`` may shorten the groups of ``aligned_groups``. Rows without tokens have
    zeros and ``digest("")``.
    """
    files = _files(documents.sparkSession, a_file, b_file)
    slices = _texts(documents, id_column, text_column).mapInArrow(_aligner(files, _one_row(digest)), SLICES).checkpoint()
    counts = slices.select(F.explode(F.arrays_zip("pair", "texts")).alias("own")).groupBy(F.col("own.pair").alias("pair")).agg(
        F.sum("own.texts").alias("count"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    rated = counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    asked = slices.select("slice", F.posexplode("pair").alias("place", "pair")).join(rated, "pair")
    answers = asked.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("own")).select(
        "slice", "own.count", "own.best")
    return slices.drop("pair", "texts").join(answers, "slice", "left").mapInArrow(_add_up, STATISTICS)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut the ``documents`` table, with digests of the groups."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return link_statistics(documents, *files, digest=_sha256).withColumnRenamed("groups", "groups_sha256")
