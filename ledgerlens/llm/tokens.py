"""Tokenizer files as token ids of text sections.

A section starts at a space after a visible character, or at a text's start. The tokenizers that
``splits_at_spaces`` accepts always begin a token there and never look across, so the tokens of a
text are those of its sections end to end. Each distinct section is encoded once, many at a time
as one text.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlens.llm.text_arrays import Texts

SPACE_PIECE = "▁"
#: Sections that are encoded as one text.
JOINED = 2000


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tokenizer file, from any place that Spark or the driver can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    return Path(path).read_bytes()


def byte_characters() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte: Latin-1's visible
    characters stand for themselves, the other bytes follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class JsonTokens:
    """A file of the ``tokenizers`` library. ``plain`` takes special strings in a text as text."""

    prefix = ""

    def __init__(self, content: bytes, plain: bool):
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Strings that stand for one token wherever they occur; texts with them are encoded whole.
        self.whole = [token.content for token in added if not (plain and token.special)]
        steps = json.loads(content)
        split = steps.get("pre_tokenizer") or {}
        self.splits_at_spaces = steps.get("normalizer") is None and split.get("type") == "ByteLevel" and bool(
            split.get("use_regex", True)) and not split.get("add_prefix_space")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for, by the byte-level alphabet."""
        table = byte_characters()
        added = {i: token.content.encode() for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        return [added[i] if i in added else bytes(table[c] for c in self.tokenizer.id_to_token(i) or "")
                for i in range(self.tokenizer.get_vocab_size())]


class PieceTokens:
    """A model of the ``sentencepiece`` library, which puts a space before each text."""

    prefix = " "
    whole: list[str] = []

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        inside = any(SPACE_PIECE in piece.lstrip(SPACE_PIECE) for piece in self.pieces)
        kept = "".join(self.pieces[i] for i in self.model.encode("x  ﬁ ")) == f"{SPACE_PIECE}x{SPACE_PIECE * 2}ﬁ{SPACE_PIECE}"
        self.splits_at_spaces = kept and not inside and SPACE_PIECE in self.pieces

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with the space that the model would add. A text of that space
        alone is one that follows other text, since the model gives empty texts no tokens."""
        ids = self.model.encode([text[1:] for text in texts], num_threads=1)
        return [found if text != " " else [self.model.piece_to_id(SPACE_PIECE)] for text, found in zip(texts, ids, strict=True)]

    def token_bytes(self) -> list[bytes]:
        return [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE_PIECE, " ").encode()
                for i, piece in enumerate(self.pieces)]


def load_tokens(path: str, content: bytes, plain: bool = False) -> JsonTokens | PieceTokens:
    return PieceTokens(content) if path.endswith(".model") else JsonTokens(content, plain)


class SectionTokens:
    """Encodes the sections of texts, which begin with the tokenizer's ``prefix``."""

    def __init__(self, tokens: JsonTokens | PieceTokens):
        self.tokens = tokens
        self.bytes = tokens.token_bytes() if tokens.splits_at_spaces else []
        self.lengths = np.array([len(text) for text in self.bytes], dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each section."""
        ids, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for i in range(0, len(texts), JOINED):
            some = texts[i:i + JOINED]
            found = self._joined(some) if self.bytes else None
            if found is None:
                own = self.tokens.encode(some)
                found = np.array([x for part in own for x in part], dtype=np.int64), np.array([*map(len, own)], dtype=np.int64)
            ids.append(found[0])
            counts.append(found[1])
        return np.concatenate(ids), np.concatenate(counts)

    def _joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of sections encoded as one text; nothing if one of them may depend on its neighbours."""
        if not all(text[0] == " " and not text[-1].isspace() for text in texts):
            return None
        ids = self.tokens.encode(["".join(texts)])[0]
        parts = [text.encode() for text in texts]
        if b"".join(map(self.bytes.__getitem__, ids)) != b"".join(parts):
            return None
        found = np.array(ids, dtype=np.int64)
        ends = np.searchsorted(np.cumsum(self.lengths[found]), np.cumsum([len(part) for part in parts])) + 1
        return found, np.diff(ends, prepend=0)


def sections(texts: Texts, cut: bool = True) -> tuple[pa.StringArray, np.ndarray]:
    """The sections of texts, end to end, and where each text's sections start (one entry more).
    An empty text has none. Without ``cut`` each text is one section."""
    data = texts.data
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    if cut and len(data) > 3:
        space = np.flatnonzero(data[3:] == 32) + 3
        last, middle, lead = data[space - 1], data[space - 2], data[space - 3]
        # Beyond ASCII, white space starts with C2, E1, E2 or E3.
        blank = (last >= 0x80) & ((middle == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3)))
        starts = np.union1d(starts, space[(last > 32) & ~blank])
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    found = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(np.ascontiguousarray(data)))
    return found, np.searchsorted(starts, texts.offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of values between neighbouring offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
