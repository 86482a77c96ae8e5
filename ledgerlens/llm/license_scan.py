"""Licence notices in texts: a trained classifier of paragraphs, confirmed by templates.

A paragraph (a line of a text, or up to 8 consecutive lines over which a notice is wrapped) is scored by a softmax regression over hashed runs of one to
three words. It is trained in numpy on notices of known licence families, shortened at random, against paragraphs of the corpus. Its probabilities are calibrated on examples that
training left out. A prediction counts if the paragraph also shares enough word pairs with a
template of the family; a likely notice that no template confirms is reported as ``unknown``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import LOWER, Texts, hash_ranges, mix, runs, text_slices

#: Short notices as licensors recommend or commonly use them, by family.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "bsd": ("Released under the BSD 3-Clause License.", "This software is distributed under the terms of the BSD license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v2 or later.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "proprietary": ("All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without written permission."),
}
NONE, UNKNOWN = "", "unknown"
#: Corpus paragraphs for training at most, and the share of a template's word pairs that a
#: notice must have.
SAMPLE_PARAGRAPHS, LEAST_COMMON = 4_000, 0.6
FEATURES, EPOCHS = 1 << 16, 12
#: Lines over which a notice may be wrapped.
MOST_LINES = 8

_BREAK = LOWER.copy()
_BREAK[[byte for byte in range(128) if not chr(byte).isalnum()]] = 0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashed runs of one to three words for each line with words: features ``[3, words]``
    with 0 where a run would cross lines, the first word of each line, and its byte range."""
    line_starts, line_ends, _ = runs(data != 10, offsets)
    normal = _BREAK[data]
    starts, ends, _ = runs(normal != 0, offsets)
    words = hash_ranges(normal, starts, ends)
    first = np.searchsorted(starts, np.append(line_starts, len(data)))
    full = np.flatnonzero(np.diff(first))
    first, counts = first[:-1][full], np.diff(first)[full]
    left = np.repeat(first + counts, counts) - np.arange(len(words))  # words left in the line
    out = np.zeros((3, len(words)), dtype=np.int64)
    run = words.copy()
    for size in range(3):
        if size:
            run[:-size] = mix(run[:-size] * np.uint64(3) + words[size:])
        out[size] = np.where(left > size, 1 + (run % np.uint64(FEATURES - 1)).astype(np.int64), 0)
    return out, first, line_starts[full], line_ends[full]


@dataclass
class NoticeModel:
    """Weights per feature and family; ``sharpness`` scales scores to calibrated ones."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        scores = np.add.reduceat(sum(self.weights[row] for row in features), first, axis=0)
        counts = np.add.reduceat((features > 0).sum(axis=0), first)
        scores = (scores / np.sqrt(counts)[:, None] + self.bias) * self.sharpness
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _read(text: str) -> np.ndarray:
    data = np.frombuffer(text.replace("\n", " ").encode(), dtype=np.uint8)
    features = _features(data, np.array([0, len(data)]))[0]
    return features[features > 0]


def fit_notices(paragraphs: list[str]) -> NoticeModel:
    """Train on the notices and on paragraphs of the corpus; a fifth of the examples serves
    to calibrate. Paragraphs that a template matches are left out."""
    rng = np.random.default_rng(7)
    families = [NONE, *NOTICES]
    pairs = [_pairs(text) for text in paragraphs]
    examples = [(0, text) for text, own in zip(paragraphs, pairs, strict=True)
                if not any(_common(own, family) >= LEAST_COMMON for family in NOTICES)]
    for label, family in enumerate(families[1:], 1):
        for notice in NOTICES[family]:
            words = notice.split()
            for _ in range(60):
                kept = [word for word in words if rng.random() > 0.1] if len(words) > 6 else words
                examples.append((label, " ".join(kept)))
    rows = [(label, found) for label, text in examples if len(found := _read(text))]
    order = rng.permutation(len(rows))
    aside, training = order[:len(rows) // 5], order[len(rows) // 5:]
    weights, bias = np.zeros((FEATURES, len(families)), dtype=np.float32), np.zeros(len(families), dtype=np.float32)
    for epoch in range(EPOCHS):
        for i in rng.permutation(training):
            label, found = rows[i]
            scale = 1 / np.sqrt(len(found))
            scores = weights[found].sum(axis=0) * scale + bias
            chance = np.exp(scores - scores.max())
            chance /= -chance.sum()
            chance[label] += 1
            np.add.at(weights, found, (chance * scale / (1 + epoch)).astype(np.float32))
            bias += 0.1 * chance / (1 + epoch)
    labels = np.array([rows[i][0] for i in aside])
    scores = np.stack([weights[rows[i][1]].sum(axis=0) / np.sqrt(len(rows[i][1])) + bias for i in aside])

    def loss(sharpness: float) -> float:
        scaled = scores * sharpness
        return float(np.mean(np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]))

    return NoticeModel(families, weights, bias, min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss))


def _pairs(text: str) -> set[tuple[str, str]]:
    words = "".join(char if char.isalnum() else " " for char in text.lower()).split()
    return set(zip(words, words[1:], strict=False))


_TEMPLATES = {family: [_pairs(notice) for notice in notices] for family, notices in NOTICES.items()}


def _common(own: set[tuple[str, str]], family: str) -> float:
    """The largest share of a template's word pairs that are among the text's own."""
    return max(len(own & template) / len(template) for template in _TEMPLATES[family])


def _template_features() -> tuple[np.ndarray, np.ndarray]:
    """Which hashed word pairs each template has, and how many a notice needs."""
    notices = [notice for own in NOTICES.values() for notice in own]
    table = np.zeros((len(notices), FEATURES), dtype=bool)
    for row, notice in zip(table, notices, strict=True):
        data = np.frombuffer(notice.encode(), dtype=np.uint8)
        row[_features(data, np.array([0, len(data)]))[0][1]] = True
    table[:, 0] = False
    return table, np.array([LEAST_COMMON * len(_pairs(notice)) for notice in notices])


_TEMPLATE_FEATURES, _NEEDED = _template_features()


def _wrapped(texts: Texts, first: np.ndarray, starts: np.ndarray,
             ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last line of each run of lines that may hold a wrapped notice: enough of a
    template's word pairs are in them, those across line breaks included."""
    if len(first) < 2:
        return
    own = np.searchsorted(texts.offsets, starts, side="right")
    breaks = np.append(0, np.cumsum((starts[1:] != ends[:-1] + 1) | (own[1:] != own[:-1])))
    joined = texts.data.copy()
    joined[ends[:-1][breaks[1:] == breaks[:-1]]] = ord(" ")
    pairs = _features(joined, texts.offsets)[0][1]
    hits = np.stack([np.add.reduceat(row[pairs], first, dtype=np.int64) for row in _TEMPLATE_FEATURES], axis=1)
    sums = np.concatenate([np.zeros((1, hits.shape[1]), np.int64), np.cumsum(hits, axis=0)])
    for size in range(2, min(MOST_LINES, len(first)) + 1):
        enough = (sums[size:] - sums[:-size] >= _NEEDED).any(axis=1)
        for i in np.flatnonzero(enough & (breaks[size - 1:] == breaks[:len(breaks) - size + 1])):
            yield int(i), int(i) + size - 1


def train_notice_model(documents: DataFrame, text_column: str = "text") -> NoticeModel:
    """A model whose paragraphs without notices are one line of each of up to
    ``SAMPLE_PARAGRAPHS`` texts, chosen by a hash of the text."""
    pick, lines = F.xxhash64(text_column), F.split(text_column, "\n")
    line = F.get(lines, F.pmod(pick, F.size(lines)).cast("int"))
    rows = documents.where(F.length(text_column) > 0).select(
        pick.alias("pick"), F.substring(line, 1, 500).alias("line")).orderBy("pick", "line").limit(SAMPLE_PARAGRAPHS).collect()
    return fit_notices([row.line for row in rows])


def _scanner(model: NoticeModel) -> Callable[[pa.Array], pa.Array]:
    kind = pa.list_(pa.struct([("family", pa.string()), ("paragraph", pa.string()), ("probability", pa.float64())]))

    def scan(column: pa.Array) -> pa.Array:
        rows: list[list[dict]] = []
        for _, _, texts in text_slices(column):
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            features, first, starts, ends = _features(texts.data, texts.offsets)
            chances = model.probabilities(features, first) if len(first) else np.zeros((0, len(model.families)))
            notices: dict[int, tuple[str, str, float]] = {}  # by first line
            for i in np.flatnonzero(chances[:, 0] < 0.5):
                text = texts.data[starts[i]:ends[i]].tobytes().decode(errors="replace")
                best = 1 + int(chances[i, 1:].argmax())
                confirmed = _common(_pairs(text), model.families[best]) >= LEAST_COMMON
                notices[int(i)] = (model.families[best] if confirmed else UNKNOWN, text,
                                    float(chances[i, best] if confirmed else 1 - chances[i, 0]))
            taken = {i for i, notice in notices.items() if notice[0] != UNKNOWN}
            wrapped = []
            for i, last in _wrapped(texts, first, starts, ends):
                if taken.isdisjoint(range(i, last + 1)):
                    text = texts.data[starts[i]:ends[last]].tobytes().decode(errors="replace")
                    pairs = _pairs(text)
                    share, family = max((_common(pairs, family), family) for family in NOTICES)
                    if share >= LEAST_COMMON:
                        wrapped.append((-share, last - i, i, family, text))
            for _, more, i, family, text in sorted(wrapped):
                lines = range(i, i + more + 1)
                if taken.isdisjoint(lines):
                    data = np.frombuffer(text.replace("\n", " ").encode(), dtype=np.uint8)
                    chance = model.probabilities(*_features(data, np.array([0, len(data)]))[:2])[0]
                    if chance[0] < 0.5:
                        taken.update(lines)
                        for line in lines:
                            notices.pop(line, None)
                        notices[i] = (family, text, float(chance[model.families.index(family)]))
            for i, (family, text, probability) in sorted(notices.items()):
                found[int(np.searchsorted(texts.offsets, starts[i], side="right")) - 1].append(
                    {"family": family, "paragraph": text, "probability": probability})
            rows += found
        return pa.array(rows, kind)
    return scan


def scan_licenses(documents: DataFrame, model: NoticeModel, text_column: str = "text") -> DataFrame:
    """All documents with ``notices``: family, paragraph and probability, in text order. Null
    and empty texts have none."""
    scan = _scanner(model)

    @F.arrow_udf("array<struct<family: string, paragraph: string, probability: double>>")
    def notices(column: pa.Array) -> pa.Array:
        return scan(column)

    return documents.withColumn("notices", notices(F.col(text_column)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every text of the ``documents`` table."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return scan_licenses(documents, train_notice_model(documents)).select(
        "doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
