"""Language identification by a small convolutional network over bytes.

The network reads windows of 256 bytes: filters of 2, 3 and 4 bytes, the largest response of
each filter over the window, and a softmax over languages. It is trained in numpy on a sample
of labelled texts and applied to every window of every text; a text's probabilities are the
mean over its windows, weighted by the letters in them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import Texts, text_slices

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Training sample: at most so many texts of a language, and in all; one window of each.
TEXTS_PER_LANGUAGE, SAMPLE_TEXTS = 400, 20_000
STEPS, BATCH, RATE = 500, 64, 0.02
UNKNOWN = "und"


SYMBOLS = 64


def _symbol_table() -> np.ndarray:
    """Byte table: 0 for ASCII that is no letter, 1-26 for letters in either case, and 37 more
    symbols that bytes of other characters share."""
    table = np.zeros(256, dtype=np.uint8)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


_SYMBOL = _symbol_table()


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols in windows of one length, each text padded with zeros at its end, and
    the first window of each."""
    data = texts.data.copy()
    capitals = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[capitals] += 32  # Latin-1 letters to lower case
    lengths = np.diff(texts.offsets)
    counts = (lengths + max(WIDTHS) - 1 + WINDOW - 1) // WINDOW
    first = np.cumsum(counts) - counts
    padded = np.zeros(counts.sum() * WINDOW + max(WIDTHS), dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * WINDOW - texts.offsets[:-1], lengths)] = _SYMBOL[data]
    return padded, first


@dataclass
class LanguageModel:
    """Responses of each filter to each symbol at each place, and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def joined(self) -> list[list[np.ndarray]]:
        """The filters by pairs of symbols, which halves the look-ups."""
        return [[(f[j][:, None] + f[j + 1][None]).reshape(-1, FILTERS) if j + 1 < len(f) else f[j]
                 for j in range(0, len(f), 2)] for f in self.filters]

    def probabilities(self, padded: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """One row for each window."""
        count = len(padded) // WINDOW
        out = np.empty((count, len(self.languages)), dtype=np.float32)
        step = 64
        for at in range(0, count, step):
            end = min(at + step, count)
            data = padded[at * WINDOW:end * WINDOW + max(WIDTHS)].astype(np.intp)
            size = (end - at) * WINDOW
            pairs = data[:-1] * SYMBOLS + data[1:]
            pooled = []
            for parts in tables:
                response = parts[0].take(pairs[:size], axis=0)
                for k, part in enumerate(parts[1:], 1):
                    response += part.take((pairs if len(part) > SYMBOLS else data)[2 * k:2 * k + size], axis=0)
                response, left = response.reshape(end - at, -1), WINDOW
                while left > 1:  # by halves: much faster than max() over a middle axis
                    left //= 2
                    response = np.maximum(response[:, :left * FILTERS], response[:, left * FILTERS:])
                pooled.append(response)
            out[at:end] = _softmax(np.concatenate(pooled, axis=1) @ self.weights + self.bias)
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train on one window of each text, by Adam on the cross entropy."""
    names = sorted(set(languages))
    rng = np.random.default_rng(3)
    model = LanguageModel(
        names, [rng.normal(0, 0.1, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    data = np.stack([_windows(_one_text(text))[0][:WINDOW + max(WIDTHS)] for text in texts])
    target = np.searchsorted(names, languages)
    values = [*model.filters, model.weights, model.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(data), BATCH)
        x, y = data[rows], target[rows]
        best, pooled = [], []
        for f in model.filters:
            response = sum(f[j][x[:, j:j + WINDOW]] for j in range(len(f)))
            best.append(response.argmax(axis=1))
            pooled.append(response.max(axis=1))
        hidden = np.concatenate(pooled, axis=1)
        error = _softmax(hidden @ model.weights + model.bias)
        error[np.arange(BATCH), y] -= 1
        error /= BATCH
        back = np.split(error @ model.weights.T, len(WIDTHS), axis=1)
        changes = [np.zeros_like(f) for f in model.filters] + [hidden.T @ error, error.sum(axis=0)]
        for change, at, part in zip(changes, best, back, strict=False):
            for j in range(len(change)):
                np.add.at(change[j], (x[np.arange(BATCH)[:, None], at + j], np.arange(FILTERS)), part)
        for value, change, (mean, square) in zip(values, changes, moments, strict=True):
            mean += 0.1 * (change - mean)
            square += 0.001 * (change ** 2 - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def _one_text(text: str) -> Texts:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Texts(data, np.array([0, len(data)]))


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """A model from rows with ``text`` and ``lang``; None if none has both.

    The sample takes up to ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of
    the text, and a window at a place that the hash picks.
    """
    pick = F.xxhash64("text")
    start = F.pmod(pick, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    ranked = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", pick.alias("pick"), F.substring("text", start, F.lit(WINDOW)).alias("part"))
    within = Window.partitionBy("lang").orderBy("pick", "part")
    rows = ranked.withColumn("rank", F.row_number().over(within)).where(
        F.col("rank") <= TEXTS_PER_LANGUAGE).orderBy("rank", "lang").limit(SAMPLE_TEXTS).collect()
    return fit([row.part for row in rows], [row.lang for row in rows]) if rows else None


def predict_language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``, its probability. Texts that are null or have no
    letter are ``und`` with score 0."""
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        tables = model.joined()
        best, scores = [], []
        for _, _, texts in text_slices(column):
            padded, first = _windows(texts)
            letters = np.count_nonzero(padded[:len(padded) // WINDOW * WINDOW].reshape(-1, WINDOW), axis=1) + 1e-6
            weighted = model.probabilities(padded, tables) * letters[:, None]
            total = np.add.reduceat(weighted, first, axis=0) / np.add.reduceat(letters, first)[:, None]
            best.append(total.argmax(axis=1))
            scores.append(total.max(axis=1))
        names = pa.array(model.languages, pa.string())
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best or [[]]).astype(np.int64))),
             pa.array(np.minimum(np.concatenate(scores or [[]]), 1).astype(np.float64))], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def documents_with_language(documents: DataFrame) -> DataFrame:
    """All documents with ``predicted`` ``(lang, score)``, by a model of those not held out."""
    model = train_language_model(documents.where(~held_out(F.col("doc_id"))))
    return documents.withColumn("predicted", predict_language(model, F.col("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text of the ``documents`` table."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return documents_with_language(documents).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("predicted.lang").alias("lang_pred"), "predicted.score")
