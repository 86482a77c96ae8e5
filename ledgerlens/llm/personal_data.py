"""Personal data and credentials in texts: patterns, and a conditional random field.

Four kinds have a written form that patterns settle: e-mail addresses, IP addresses, card
numbers and phone numbers. Names of people and secrets (passwords, keys, tokens) are told by
their surroundings: a linear-chain conditional random field labels each token from its shape,
its word and its neighbours. It is trained on a small labelled table and decoded by Viterbi
for all lines of a batch at once, in numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import LOWER, hash_ranges, runs, text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
FIELD_KINDS = ("secret", "person")
#: Longer runs of tokens with one label are capitalised text or code, not a name or a secret.
MOST_TOKENS = 5
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

#: Invented examples for training: a labelled stretch stands in brackets after its kind.
LABELLED_TEXTS = (
    'token = "{secret 4be64439e3e49cf46b2d7c90f}" was in the file',
    'the TOKEN = "{secret 9F33A8ECF7C5B09FEAB6B82}" must go',
    'api_key = "{secret sk7Qx29LmZt41RvB8nYw}" for the server',
    'api-key: {secret 88fa01bc77de4411a9}', "API_KEY={secret AKZ81PQ77LMXX02RTY}",
    "password: {secret hunter2blue}", "the password = {secret Summer2031x} is old", "Password: {secret correct9horse}",
    "passwd={secret q1w2e3r4t5}", "secret = '{secret 0f9e8d7c6b5a4938}'", "client_secret: {secret Zx81kk20LmQ7}",
    "access_token: {secret ya29a0AfH6SMBx81}", "use the key = {secret 7d2f9ab1c044e8} here",
    "Mr {person Harold Finch} wrote back", "Mrs {person Ada Stone} called", "Ms {person Rosa Lind} is away",
    "please ask Dr {person Ivo Marek} about it", "Dr. {person Lena Hart}, of the clinic", "Mr. {person Tom Reed} and others",
    "contact: {person Jane Doe}", "Contact: {person Paul Weber}, sales", "Name: {person Ana Lopez}", "name: {person Karl Braun}",
    "the report of the year 2031 was long", "in 1999 there were 12 of them", "Open the door. The house is old.",
    "The token was lost", "a key to the city", "This password is weak", "the secret of the house", "Keep it secret. The end is near",
    "x = 12 and y = 7", "total: 4500 units", "time: 12:30", "width = 300 height = 200", "version = 3", "note: The store is closed",
    "see: Chapter Two", "Contact the office. Open daily", "Name the three kings", "part A7 and part B12 of the set",
    "id: 1234567890123456", "model X200 has 8 ports", "Result: Good", "The key is here", "Order 66 = done", "and 4785380592391139 of them",
    "call +1 743 555 3824 now", "at 152.143.123.131 or so", "THE END OF THE ROAD", "Er. Er. That is here", "a contact of mine", "name of the rose",
    "menu: Hot Soup", "step: Press Start", "topic: Open Roads", "The door. Contact the office", "rule: Big Doors Only", "city: New Town",
    "It was in the morning that the travellers reached the mountains.\nThe weather, which had been threatening, was pleasant.",
    "In the beginning nothing happened. Everybody waited. Others were sleeping in the shelter.",
    "There is something in the building that is not of interest, and the committee is aware of it.\nHere it ended.",
    "Another possibility is considered. Nothing is certain, or is it? Perhaps. Tomorrow is another day, and the others agree.",
    "Als die Sonne aufging, war in den Bergen alles ruhig. Niemand wusste davon.\nDas Wetter blieb angenehm, und die Leute kamen.",
    "Dans le village, personne ne savait pourquoi. Les enfants jouaient.\nLe temps passait lentement, et la riviere aussi.",
    "En la ciudad nadie lo sabia. Los hombres trabajaban mucho.\nLa gente estaba contenta, y el viento tambien.",
    "To the north of the village is a lake. A path to it begins at the mill. Of the houses, few are left.",
    "Go. Go. Go. Go now. Now." + " Now" * 12 + " is the time", "Er. Er." + " With" * 25 + " it", "La, la." + " Les" * 6 + " amis", "IT IS!! THE!! LONGEST!! SENTENCE!! EVER!! WRITTEN!! HERE!!",
    "was$$$ in### the%%% morning&&& that*** travellers$$$ waited###", "one | another | something | The | nothing | of | Everything | is",
    "The and that. And of the others, in that. A town. It was nothing in particular. With them it is different.",
    "Of all the instruments, the violin is in tune. The remaining ones, however, was the answer, are not.",
)

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, leftmost first and without overlap
    within a kind. The patterns never go back over a run of characters, so the time grows
    with the length of the text alone."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _byte_set(characters: str, others: bool = False) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    table[128:] = others
    return table


_DIGIT, _UPPER = _byte_set("0123456789"), _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_TOKEN = _DIGIT | _UPPER | _byte_set("abcdefghijklmnopqrstuvwxyz_-/+", others=True)
_ASSIGN, _STOP = _byte_set("=:"), _byte_set(".!?|")


@dataclass
class Tokens:
    """Tokens of a batch: byte ranges, hashes in lower case, shapes, and each line's first."""

    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    lines: np.ndarray


SHAPES = 256


def read_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokens are runs of letters, digits and ``_-/+``. The shape has a bit each for digits,
    letters, a leading capital, 7 and 14 characters, letters only after the first being
    small, and an ``=`` or ``:`` or the end of a sentence just before."""
    starts, ends, _ = runs(_TOKEN[data], offsets)
    line_starts, _, _ = runs(data != 10, offsets)
    lines = np.unique(np.searchsorted(starts, line_starts))
    lines = lines[lines < len(starts)]

    def count(table: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return sums[high] - sums[low]

    digits, capitals, length = count(_DIGIT, starts, ends), count(_UPPER, starts, ends), ends - starts
    gap = np.concatenate([[0], ends[:-1]])
    gap[lines] = starts[lines]
    bits = (digits > 0, digits < length, _UPPER[data[starts]], length > 6, length > 13, capitals <= 1,
            count(_ASSIGN, gap, starts) > 0, count(_STOP, gap, starts) > 0)
    shapes = sum(bit.astype(np.int64) << k for k, bit in enumerate(bits))
    return Tokens(starts, ends, hash_ranges(LOWER[data], starts, ends), shapes, lines)


@dataclass
class TokenField:
    """Weights of a linear-chain conditional random field; label 0 is for other tokens.

    Features are the shapes and known words of a token and of the two before it, and the
    shape of the next one.
    """

    words: np.ndarray
    weights: list[np.ndarray]
    moves: np.ndarray

    def features(self, tokens: Tokens) -> list[np.ndarray]:
        place = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        word = np.where(self.words[place] == tokens.words, place + 1, 0)
        line = np.zeros(len(word), dtype=np.int64)
        line[tokens.lines] = 1
        line = np.cumsum(line)

        def shifted(values: np.ndarray, by: int, nothing: int) -> np.ndarray:
            out = np.full(len(values), nothing)
            here, there = (slice(by, None), slice(None, -by)) if by > 0 else (slice(None, by), slice(-by, None))
            out[here] = np.where(line[here] == line[there], values[there], nothing)
            return out

        return [tokens.shapes, word, shifted(tokens.shapes, 1, SHAPES), shifted(word, 1, 0), shifted(word, 2, 0),
                shifted(tokens.shapes, -1, SHAPES)]

    def scores(self, tokens: Tokens) -> np.ndarray:
        return sum(weight[feature] for weight, feature in zip(self.weights, self.features(tokens), strict=True))

    def decode(self, tokens: Tokens) -> np.ndarray:
        """The best labels of every line. Lines in which no token can pay for leaving label 0
        have only that; the others are decoded together, one step of all lines at a time."""
        labels = np.zeros(len(tokens.words), dtype=np.int64)
        if not len(labels):
            return labels
        scores = self.scores(tokens)
        gain = (scores[:, 1:] - scores[:, :1]).max(axis=1) + 2 * max(0.0, (self.moves - self.moves[0, 0]).max())
        counts = np.diff(np.append(tokens.lines, len(labels)))
        open_lines = np.flatnonzero(np.maximum.reduceat(gain, tokens.lines) > 0)
        open_lines = open_lines[np.argsort(-counts[open_lines], kind="stable")]
        if not len(open_lines):
            return labels
        first, counts = tokens.lines[open_lines], counts[open_lines]
        best, back = scores[first], []
        for step in range(1, counts[0]):
            more = np.searchsorted(-counts, -step)  # lines longer than this step come first
            paths = best[:more, :, None] + self.moves
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:more] = paths.max(axis=1) + scores[first[:more] + step]
        label = best.argmax(axis=1)
        for step in range(counts[0] - 1, -1, -1):
            more = np.searchsorted(-counts, -step)
            labels[first[:more] + step] = label[:more]
            if step:
                label[:more] = back[step - 1][np.arange(more), label[:more]]
        return labels


def _read_example(example: str) -> tuple[str, list[tuple[int, int, int]]]:
    text, spans, end = "", [], 0
    for m in re.finditer(r"\{(\w+) ([^}]*)\}", example):
        text += example[end:m.start()]
        spans.append((len(text), len(text) + len(m[2]), 1 + FIELD_KINDS.index(m[1])))
        text, end = text + m[2], m.end()
    return text + example[end:], spans


def train_field(examples: Sequence[str] = LABELLED_TEXTS, steps: int = 150, rate: float = 0.3, caution: float = 1.0) -> TokenField:
    """Fit the field to labelled texts by gradient ascent on their likelihood; a penalty keeps
    the weights of rare features small. ``caution`` is what a token must then score above label 0
    to be found, as texts at large have fewer names and secrets than the examples."""
    texts, targets = [], []
    for example in examples:
        text, spans = _read_example(example)
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        tokens = read_tokens(data, np.array([0, len(data)]))
        target = np.zeros(len(tokens.words), dtype=np.int64)
        for start, end, label in spans:
            target[(tokens.starts >= start) & (tokens.ends <= end)] = label
        texts.append(tokens)
        targets.append(target)
    # Labelled values themselves say nothing about other texts; only words around them do.
    around, counts = np.unique(np.concatenate([t.words[y == 0] for t, y in zip(texts, targets, strict=True)]), return_counts=True)
    size = 1 + len(FIELD_KINDS)
    known = around[counts > 1]
    field = TokenField(known, [np.zeros((n, size)) for n in (
        SHAPES, len(known) + 1, SHAPES + 1, len(known) + 1, len(known) + 1, SHAPES + 1)], np.zeros((size, size)))
    features = [field.features(tokens) for tokens in texts]
    for _ in range(steps):
        changes, moved = [-0.02 * w for w in field.weights], -0.02 * field.moves
        for tokens, target, feature in zip(texts, targets, features, strict=True):
            chance, pairs = _expected(field.scores(tokens), field.moves)
            error = np.eye(size)[target] - chance
            for change, at in zip(changes, feature, strict=True):
                np.add.at(change, at, error)
            np.add.at(moved, (target[:-1], target[1:]), 1)
            moved -= pairs
        for weight, change in zip([*field.weights, field.moves], [*changes, moved], strict=True):
            weight += rate * change / np.sqrt(len(texts))
    field.weights[0][:, 1:] -= caution
    return field


def _expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's label probabilities, and the expected number of each move in the line."""
    forward, backward = scores.copy(), np.zeros_like(scores)
    for i in range(1, len(scores)):
        forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + moves, axis=0)
        backward[-1 - i] = np.logaddexp.reduce(moves + scores[-i] + backward[-i], axis=1)
    total = np.logaddexp.reduce(forward[-1])
    pairs = forward[:-1, :, None] + moves + (scores + backward)[1:, None] - total
    return np.exp(forward + backward - total), np.exp(pairs).sum(axis=0)


def _field_spans(field: TokenField, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """Text, kind, first and last byte of each run of tokens with one label."""
    tokens = read_tokens(data, offsets)
    labels = field.decode(tokens)
    firsts = np.zeros(len(labels) + 1, dtype=bool)
    firsts[tokens.lines] = True
    i, marked = 0, np.flatnonzero(labels)
    while i < len(marked):
        j = i
        while j + 1 < len(marked) and marked[j + 1] == marked[j] + 1 and labels[marked[j + 1]] == labels[marked[i]] and not firsts[marked[j + 1]]:
            j += 1
        start, end, length = tokens.starts[marked[i]], tokens.ends[marked[j]], j + 1 - i
        if length <= MOST_TOKENS:
            yield int(np.searchsorted(offsets, start, side="right")) - 1, FIELD_KINDS[labels[marked[i]] - 1], int(start), int(end)
        i = j + 1


def _finder(field: TokenField) -> Callable[[pa.Array], pa.Array]:
    order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, *FIELD_KINDS))}
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(column: pa.Array) -> pa.Array:
        rows: list[list[tuple]] = []
        for row, end, texts in text_slices(column):
            strings = [text or "" for text in column.slice(row, end - row).to_pylist()]
            found = [pattern_spans(text) for text in strings]
            settled = [list(spans) for spans in found]
            for i, kind, low, high in _field_spans(field, texts.data, texts.offsets):
                start = len(texts.data[texts.offsets[i]:low].tobytes().decode(errors="replace"))
                stop = start + len(texts.data[low:high].tobytes().decode(errors="replace"))
                if all(stop <= a or b <= start for _, a, b in settled[i]):
                    found[i].append((kind, start, stop))
            rows += [sorted(spans, key=lambda span: (span[1], order[span[0]])) for spans in found]
        return pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in rows], kind_type)
    return find


def find_personal_data(documents: DataFrame, field: TokenField | None = None, text_column: str = "text") -> DataFrame:
    """All documents with ``spans``: kind, start and end in code points, in order of start.

    What the patterns find always stays; the field adds names and secrets that don't overlap
    it. Null and empty texts have no spans.
    """
    find = _finder(field or train_field())

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        return find(column)

    return documents.withColumn("spans", spans(F.col(text_column)))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return find_personal_data(documents).select(
        "doc_id", *counts, F.sha2(joined(of(*PATTERN_KINDS)), 256).alias("base_sha256"), joined("spans").alias("spans"))
