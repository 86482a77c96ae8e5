"""Training sequences without padding or mixed documents, by powers of two.

A tokenised document is cut into pieces of 4096 tokens and then into the powers of two that
add up to the rest, longest first. Every piece is a sequence of its own: no sequence crosses
documents and none needs padding. Sequences of equal length form a bucket, from which batches
of one shape are drawn; ``write_buckets`` stores one folder for each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.text_arrays import text_slices

LONGEST = 4096
#: Bytes of text that a worker tokenises at once, and words whose tokens it remembers.
SLICE_BYTES, KNOWN_WORDS = 16 << 20, 400_000


class WordTokens:
    """Token ids of many texts, by a tokenizer that never joins text across white space.

    Each distinct word is encoded once and remembered. A tokenizer that lower-cases its
    input is given A-Z in lower case, so that fewer words differ.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = re.compile("|".join(map(re.escape, special)), re.IGNORECASE)
        self.mark, self.mark_id = next(iter(special.items()))
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at a time with a special token between them."""
        ids, lengths = [self.ids], [self.starts]
        for i in range(0, len(words), 1000):
            found = np.array(self.tokenizer.encode(
                self.mark.join(words[i:i + 1000]) + self.mark, add_special_tokens=False).ids, dtype=np.uint32)
            ends = np.flatnonzero(found == self.mark_id)
            ids.append(found[found != self.mark_id])
            lengths.append(lengths[-1][-1] + ends - np.arange(len(ends)))
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids, self.starts = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's number of ids."""
        lower = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([.,;:!?]+)([ \n])", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(lower)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        self._learn([word for word in distinct if word not in self.places])
        place = np.fromiter((self.places[word] for word in distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        first, counts = self.starts[place], self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return ids, np.diff(np.concatenate([[0], ends])[bounds.astype(np.int64)])


def piece_lengths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of documents of so many tokens: lengths, and the document of each."""
    sizes = LONGEST >> np.arange(LONGEST.bit_length())
    repeats = np.concatenate([(tokens // LONGEST)[:, None], (tokens[:, None] % LONGEST & sizes[1:]) > 0], axis=1)
    owner = np.repeat(np.arange(len(tokens)), repeats.sum(axis=1))
    return np.repeat(np.tile(sizes, len(tokens)), repeats.ravel()), owner


def _cutter(tokenizer_json: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokens(tokenizer_json)
        for batch in batches:
            for row, end, _ in text_slices(batch.column(1), SLICE_BYTES):
                yield _pieces(encoder, batch.slice(row, end - row), end_id)
    return cut


def _pieces(encoder: WordTokens, batch: pa.RecordBatch, end_id: int) -> pa.RecordBatch:
    texts = batch.column(1).fill_null("")
    marked = {i: texts[i].as_py() for i in np.flatnonzero(
        pc.match_substring_regex(texts, encoder.special.pattern, ignore_case=True).to_numpy(zero_copy_only=False))}
    if marked:  # texts that spell out a special token
        texts = pc.if_else(pa.array([i in marked for i in range(len(texts))]), "", texts)
    ids, counts = encoder.encode(texts)
    ends = np.cumsum(counts)
    own = {i: encoder.tokenizer.encode(text, add_special_tokens=False).ids for i, text in marked.items()}
    spelled = [(i, x) for i, found in own.items() for x in found]
    row = np.array([i for i, _ in spelled] + [*range(len(ends))], dtype=np.int64)
    added = np.array([x for _, x in spelled] + [end_id] * len(ends), dtype=np.uint32)
    order = np.argsort(row, kind="stable")  # a text's own ids stay before its closing id
    ids = np.insert(ids, ends[row[order]], added[order])
    for i, found in own.items():
        counts[i] = len(found)
    tokens = counts + 1
    lengths, owner = piece_lengths(tokens)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    offsets = pa.py_buffer((4 * np.concatenate([[0], ends])).astype(np.int32))
    return pa.record_batch({
        "doc_id": batch.column(0).take(pa.array(owner)), "start": starts - (np.cumsum(tokens) - tokens)[owner],
        "length": lengths, "doc_tokens": tokens[owner],
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))])})


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids, sequence_id)``: one row per sequence.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``end_id`` closes each document.
    ``start`` counts the document's ids before the sequence. Null and empty texts have the
    closing id alone. Ids of rows are carried over as they are, null or repeated ones too.
    """
    cut = _cutter(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary").withColumn(
        "sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences as Parquet with one folder for each length."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as sequences, with a checksum of each one's ids."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents, tokenizer_file, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
