"""Text-corpus operators on small rows, odd ones included, against brute force where possible."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (
    contamination, language_id, license_scan, links, near_duplicates, nearest_vectors, packing, personal_data,
    sharding, url_rules)
from ledgerlens.llm.text_arrays import split_words

WORDS = "the of sun river stone walks under green over a light by winter house cold bread road and tall ship".split()
TEXTS = "doc_id bigint, text string, size string"  # ``size`` clashes with a column that an operator adds


def _prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(count)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], TEXTS)


def test_features_are_counted_on_all_texts(spark):
    texts = spark.range(41_000).selectExpr("concat('w', id % 7) AS text")
    counts = links.feature_counts(texts, lambda some: split_words(some).hashes)
    assert sorted(counts[counts > 0]) == [5857] * 6 + [5858]


ODD = [None, "", " \n ", "One.", "One.", "é" * 3000]


@pytest.fixture(scope="module")
def similar(spark):
    base = _prose(1, 60)
    texts = [" ".join(base), " ".join(base), " ".join(base[:58]), " ".join([*base[:30], "new", *base[30:]]),
             " ".join(_prose(2, 60)), " ".join(base[:20] + _prose(3, 40)), *ODD]
    return texts, _documents(spark, texts)


def test_near_duplicates_match_brute_force(similar):
    texts, documents = similar

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = sorted(near_duplicates.near_duplicates(documents).collect())
    assert [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (i, len(sets[i]), component[i], component[i] == i) for i in range(len(texts))]


def test_near_duplicates_among_many_texts_on_one_template(spark):
    template, pairs = _prose(20, 164), 400
    texts = [" ".join([*template, *(f"both{i // 2}x{k}" for k in range(16)), *(f"own{i}x{k}" for k in range(24))])
             for i in range(2 * pairs)]
    rows = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(2 * pairs)}


def test_shards_are_even_and_complete(spark):
    texts = [*ODD, *(" ".join(_prose(i, 5 + i % 40)) for i in range(300)), *["copy of a text"] * 300]
    rows = sharding.shard_by_bytes(_documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [len((text or "").encode()) + 1 for text in texts]
    by_shard = [[r for r in rows if r.shard == shard] for shard in range(4)]
    for own in by_shard:
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert all(r.size == sizes[r.doc_id] for r in own)
        assert abs(sum(r.size for r in own) - sum(sizes) / 4) <= max(sizes)


def test_contamination_counts_words_of_matches(spark):
    item = _prose(7, 14)
    texts = [" ".join(["start", *item, "end"]), " ".join(item[:10]).upper() + "!", " ".join(item[:9]), None, "short one",
             " ".join([*item[:5], "x", *item[5:]])]
    items = spark.createDataFrame([(5, " ".join(item)), (6, "Short, ONE"), (7, None), (8, " ".join(item))], "item_id bigint, text string")
    rows = {r.doc_id: r for r in contamination.contamination(_documents(spark, texts), items).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, sorted(rows[i].item_ids)) for i in range(6)] == [
        (16, 14, [5, 8]), (10, 10, [5, 8]), (9, 0, []), (0, 0, []), (2, 2, [6]), (15, 0, [])]
    near = contamination.find_passages(_documents(spark, texts[5:]), items).where("not exact")
    assert near.count() > 0


def test_language_of_held_out_texts(spark):
    endings = {"aa": "ung", "bb": "tion"}
    rows = [(i, " ".join(word[:3] + endings[lang] for word in _prose(i, 20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    found = language_id.documents_with_language(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    kept = found.where(language_id.held_out(F.col("doc_id")) & (F.col("doc_id") < 900))
    assert kept.where("predicted.lang != lang").count() == 0 < kept.count()
    assert {r.predicted.lang for r in found.where("doc_id >= 900").collect()} == {"und"}


def test_longest_address_rule_wins(spark):
    rules = spark.createDataFrame([
        url_rules.address_rule("com/", "allow"), url_rules.address_rule("a.com/en", "block"),
        url_rules.host_word_rule("spam", "block")], url_rules.RULE_SCHEMA)
    urls = {"http://x.A.com/english?q": ("a.com/en", "block"), "http://a.com/EN/": ("com/", "allow"), "http://ba.com/en/": ("com/", "allow"),
            "https://the-spam.org/#x": ("spam", "block"), "https://spammer.org/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(url, "r") for url in urls], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.apply_url_rules(pages, rules).collect()} == urls


def test_personal_data_spans():
    # Invented addresses, numbers and secrets.
    text = 'é a@b.org, 10.0.0.255 or 10.0.0.256; +1 (743) 555-3824, card 4111 1111 1111 1111 token = "9f8e7d6c5b4a39281706" end'
    find = personal_data._finder(personal_data.train_field())
    spans, nothing, empty = find(pa.array([text, None, ""])).to_pylist()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [
        ("email", "a@b.org"), ("ip", "10.0.0.255"), ("phone", "+1 (743) 555-3824"), ("card", "4111 1111 1111 1111"),
        ("secret", "9f8e7d6c5b4a39281706")]
    assert nothing == empty == []


def test_license_notices_are_named():
    model = license_scan.fit_notices([" ".join(_prose(i, 12)) for i in range(400)])
    texts = ["The road\nReleased under the MIT License.\nmore", " ".join(_prose(999, 15)), None, "Licensed under CC BY-NC 4.0."]
    found = license_scan._scanner(model)(pa.array(texts)).to_pylist()
    assert [[notice["family"] for notice in notices] for notices in found] == [["mit"], [], [], ["cc-by-nc"]]


def test_wrapped_license_notices_are_named():
    model = license_scan.fit_notices([" ".join(_prose(i, 12)) for i in range(400)])
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions\nare met:")
    texts = [f"{' '.join(_prose(50, 9))}\n{gpl}\n\n{' '.join(_prose(51, 9))}", bsd, " ".join(_prose(52, 9)) + "\nThe end"]
    found = license_scan._scanner(model)(pa.array(texts)).to_pylist()
    assert [[(notice["family"], notice["paragraph"]) for notice in notices] for notices in found] == [[("gpl", gpl)], [("bsd", bsd)], []]


def test_packed_pieces_hold_every_token(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, " ".join(_prose(8, 5000)), "It's <|endoftext|> here, isn't it? 12.5\x1c x"]
    rows = packing.pack_documents(_documents(spark, texts), file, 2).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert zlib.crc32(ids.tobytes()) == zlib.crc32(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
        assert all(r.length <= 4096 and r.length & (r.length - 1) == 0 for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_nearest_vectors_against_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(400, 12)).astype(np.float32)
    vectors[100:160] = vectors[100]  # a group of equal vectors
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 10 = 0"), 5).toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        hits.append(len(set(best) & set(own["vec_id"])) / 5)
        assert np.allclose(scores[own["vec_id"]], own["score"])
    assert len(hits) == 40 and np.mean(hits) >= 0.9


def test_components_of_few_edges_take_few_tasks(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (50, 30)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    group = "components of few edges"
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup(group, group)
        found = {row["id"]: row["component"] for row in links.connected_components(edges).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 40, 50), 30)}
    status = spark.sparkContext.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup(group) for stage in status.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info) < 500
