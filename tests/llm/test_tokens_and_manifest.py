"""Token counts, token alignment and the dataset manifest against plain versions on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import merkle, token_alignment, token_counts
from ledgerlens.llm.tokens import byte_characters

CHARACTERS = ["a", "b", "word", "It's", " ", " ", "  ", "\n", "\t", "é", "ﬁ", " ", "　", " ", "漢字", "ไทย", "😀", "12", ".", "\x1c",
              "\x7f", "▁", "<s>", "́", "\x00"]


def _texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choices(CHARACTERS, k=rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "a", "a ", " a", "Same text here.", "Same text here.", "x <|endoftext|>  <|endoftext|> y", "long " * 4000, *mixed]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "x") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string").repartition(3).cache()


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, documents, scratch, name):
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=_file(name)).encode
    else:
        tokenizer = Tokenizer.from_file(_file(name))
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    rows = token_counts.count_tokens(documents, _file(name), f"{scratch}/cache").collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len((text or "").encode()), len(encode(text or ""))) for i, text in enumerate(_texts())}


def test_only_new_texts_are_encoded(spark, scratch):
    def run(texts, name="byte_bpe_50k.json"):
        rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
        found = token_counts.count_tokens(rows, _file(name), scratch + "/cache").count()
        return found, spark.read.parquet(scratch + "/cache").count()

    assert run(["one", "two", "one", None]) == (4, 3)
    assert run(["two", "three"]) == (2, 4)
    assert run(["two"], "piece_bpe_32k.model") == (1, 5)  # another tokenizer has counts of its own
    assert run([]) == (0, 5)


def _aligned(text, a, b, a_bytes):
    """Groups and links of one text, by comparing all byte ranges."""
    if not text:
        return [], []
    tokens = [[(i, a_bytes(i)) for i in a.encode(" " + text, add_special_tokens=False).ids],
              [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
               for i in b.encode(text)]]
    if any(b"".join(part for _, part in own) != (" " + text).encode() for own in tokens):
        return [], []
    ranges = []
    for own in tokens:
        end, found = 0, []
        for i, part in own:
            found.append((i, end, end + len(part)))
            end += len(part)
        ranges.append(found)
    links = [(x, y) for x, s, e in ranges[0] for y, t, f in ranges[1] if s < f and t < e]
    cuts = [0, *sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})]
    return ["|".join(",".join(str(i) for i, s, e in own if low <= s and e <= high) for own in ranges)
            for low, high in zip(cuts[:-1], cuts[1:], strict=True)], links


def test_alignment_equals_comparing_all_ranges(documents):
    a, b = Tokenizer.from_file(_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    table = byte_characters()
    texts = [text if text is None or len(text) < 5000 else text[:50] for text in _texts()]
    expected = [_aligned(text, a, b, lambda i: bytes(table[c] for c in a.id_to_token(i))) for text in texts]
    count = Counter(pair for _, links in expected for pair in set(links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    short = documents.withColumn("text", F.when(F.length("text") < 5000, F.col("text")).otherwise(F.substring("text", 1, 50)))
    files = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in token_alignment.link_statistics(short, *files).collect()}
    assert len(rows) == len(texts)
    for i, (groups, links) in enumerate(expected):
        assert (rows[i].groups, rows[i].n_groups, rows[i].n_links) == (";".join(groups), len(groups), len(links))
        assert rows[i].count_sum == sum(count[pair] for pair in links)
        assert rows[i].n_best == sum(count[pair] == best[pair[0]] for pair in links)
    assert {r.doc_id: r.groups for r in token_alignment.aligned_groups(short, *files).collect()} == {i: r.groups for i, r in rows.items()}
    assert token_alignment.link_statistics(short.limit(0), *files).count() == 0


def _plain_manifest(rows):
    """Every digest of the manifest, and each leaf's siblings, from lists in memory."""
    def digest(*parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    def climb(nodes, proofs):
        owners = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
            for run in runs:
                for node in run:
                    for owner in owners[node]:
                        proofs[owner] += ["".join(nodes[i] for i in run if i != node)]
            owners = [[x for i in run for x in owners[i]] for run in runs]
            nodes = [digest(*(nodes[i] for i in run)) for run in runs]
        return nodes[0]

    leaves = sorted(((lang is not None, lang or ""), (i is not None, i or 0), digest(*(
        "-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))) for i, lang, text in rows)
    found, roots, proofs = [], [], []
    for group in sorted({leaf[0] for leaf in leaves}):
        own = [leaf for leaf in leaves if leaf[0] == group]
        paths = [[] for _ in own]
        roots.append(climb([leaf[2] for leaf in own], paths))
        found += [(leaf[1][1] if leaf[1][0] else None, leaf[2], roots[-1], len(roots) - 1) for leaf in own]
        proofs += paths
    top = [[] for _ in roots]
    root = climb(roots, top)
    return sorted((str(key), leaf, subroot, root, "".join(path + top[group]))
                  for (key, leaf, subroot, group), path in zip(found, proofs, strict=True))


@pytest.mark.parametrize("block", [8, 20, 4096])
def test_manifest_equals_plain_trees(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rows = [(i, "en", f"text {i}") for i in range(150)] + [(i, "de", None) for i in range(200, 209)] + [
        (7000, None, "é"), (7000, None, "é"), (None, None, ""), (None, "zz", None)] + [(8000 + i, f"l{i}", "") for i in range(7)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("leaf", F.lit(1)).repartition(5)
    found = merkle.inclusion_proofs(table, ["doc_id", "lang", "text"], "doc_id", "lang")
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = found.select("*", beside.alias("beside"), merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.beside) for r in checked) == _plain_manifest(rows)
    assert all(r.folded == r.root for r in checked)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "en")], "doc_id bigint, lang string")
    row = merkle.inclusion_proofs(one, ["doc_id"], "doc_id", "lang").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.inclusion_proofs(one.limit(0), ["doc_id"], "doc_id", "lang").count() == 0


def test_changed_documents_fail_their_proofs(spark, scratch):
    rows = [(i, "src", "en", 4, "Text" if i % 2 else "text") for i in range(60)] + [(60, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").write.parquet(
        f"{scratch}/documents.parquet")
    found = merkle.manifest_of_documents(spark, scratch).collect()
    assert len(found) == 61
    for row in found:
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and row.doc_id % 2 == 1
        assert row.verified == (not changed) == (row.folded_root == row.root)
