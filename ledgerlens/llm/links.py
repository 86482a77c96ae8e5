"""Groups of similar items from bucket keys, without listing all pairs of a bucket.

``linked_groups`` takes ``(key, id)`` rows, where similar items share a key, the items'
contents, and a function that compares the contents of pairs. Most members of a large bucket
confirm with one common member, so the pairs grow with the bucket and not with its square. Items
that this leaves apart are then searched exactly: ``rare_keys`` files them under their rarest
features, of which two similar items always share one. Items that merely have a common passage
share buckets, but no rare features, and are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import Texts, rarest, text_slices

#: Counters of the feature table. Features that share one count as equally common.
COUNTERS = 1 << 20
#: Rows of a few numbers, and texts or pairs of texts, that one task takes where their number is known.
TASK_ROWS, TASK_TEXTS = 200_000, 2_000


def _few_tasks(frame: DataFrame, rows: int, most: int = TASK_ROWS) -> DataFrame:
    """The frame in tasks of about ``most`` of its ``rows`` rows, or in its own tasks if these are fewer."""
    return frame.coalesce(1 + rows // most)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` ``(a, b)``; the component is the smallest
    id that can be reached.

    Each round points all neighbours of a node to its smallest neighbour, first for larger
    and then for smaller neighbours, until the edges form stars. Both steps are grouped
    minima; no neighbour list is collected. Rounds are checkpointed, so a lost executor costs
    one round at most. A round has as many tasks as its edges are worth, since rounds over few
    edges would otherwise mostly start tasks.
    """
    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    smallest = F.min("b").over(Window.partitionBy("a"))
    links = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, mark(links)
    while now != before:
        links = _few_tasks(links, now[0])
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _few_tasks(both.withColumn("m", F.least(smallest, "a")), now[0]).where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = _few_tasks(larger.withColumn("m", smallest), now[0]).select(
            F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = _few_tasks(smaller.where("a != b").distinct(), now[0]).checkpoint()
        before, now = now, mark(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def feature_counts(contents: DataFrame, features: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """How often the features of all texts in the only column fall on each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in text_slices(batch.column(0)):
                total += np.bincount((features(texts) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        places = np.flatnonzero(total)
        yield pa.record_batch({"place": places, "n": total[places]})

    rows = contents.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int32)
    counts[rows["place"].to_numpy()] = np.minimum(rows["n"].to_numpy(), np.iinfo(np.int32).max)
    return counts


def rare_keys(contents: DataFrame, features: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
              needed: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(id, size, keys)``: how many features each of ``contents`` ``(id, content)`` has, and the
    rarest of them, rarest first. ``needed`` says, for numbers of features, how many an item needs
    to share one with every similar item."""
    counts = feature_counts(contents.select("content"), lambda texts: features(texts)[0])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                hashes, owner, _, sizes = rarest(*features(texts), counts, needed)
                ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch.column(0).slice(row, end - row), "size": sizes,
                    "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))})

    return contents.select("id", "content").mapInArrow(keys, "id long, size long, keys array<long>")


def linked_groups(keys: DataFrame, contents_of: Callable[[DataFrame], DataFrame], similar: Callable[[DataFrame], DataFrame],
                  rare: Callable[[DataFrame], DataFrame], least_common: Callable[[Column, Column], Column],
                  possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """``(id, component)`` of the items that have a confirmed link; others are absent.

    ``keys``: ``(key, id)``. ``contents_of``: from a frame of distinct ``id`` to ``(id, content)``,
    where rows with the same id have the same content. ``similar``: from candidates
    ``(a, b, left, right)`` with both contents to the pairs ``(a, b)`` that are links.
    ``rare``: the ``rare_keys`` of some contents. ``least_common``: how many features
    two similar items of given sizes, the smaller first, share at least. ``possible``: whether items
    with two given sketches can be similar; ``contents_of`` then adds a short ``sketch`` to each
    row, and the contents of other pairs are neither moved nor compared.

    Pairs are tried in three turns: each member of a bucket with the bucket's smallest id; then,
    among the items whose buckets still hold several groups, each with the smallest id that has the
    same rare feature; then all pairs across groups that share a rare feature. So every link between
    items that share a bucket is found, or its ends are joined by others. No pair is compared twice.
    """
    keys = keys.repartition("key")  # Both uses read the same shuffled rows.
    shared = keys.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("last")).where("other != last")
    # Few keys are shared, so these are hashed and the many rows of all keys need no sorting.
    members = keys.join(shared.select("key", "other").hint("shuffle_hash"), "key").checkpoint()
    contents = contents_of(members.select("id").distinct()).dropDuplicates(["id"]).checkpoint()
    texts = contents.count()  # Tasks that join contents read all of them, however few rows stay.

    def confirmed(pairs: DataFrame, count: int) -> DataFrame:
        if possible is not None:
            pairs = pairs.join(contents.select(F.col("id").alias("a"), F.col("sketch").alias("one")), "a").join(
                contents.select(F.col("id").alias("b"), F.col("sketch").alias("two")), "b").where(
                possible(F.col("one"), F.col("two"))).select("a", "b")
        return similar(_few_tasks(
            pairs.join(contents.select(F.col("id").alias("a"), F.col("content").alias("left")), "a")
            .join(contents.select(F.col("id").alias("b"), F.col("content").alias("right")), "b")
            .select("a", "b", "left", "right"), texts + count, TASK_TEXTS))

    tried = _pairs(members).checkpoint()
    groups = connected_components(confirmed(tried, tried.count()))
    items = _across_groups(_with_component(members, groups), 3).select("id").distinct().checkpoint()
    left = _few_tasks(contents.join(items, "id", "left_semi"), texts, TASK_TEXTS).checkpoint()
    filed = _with_component(rare(left), groups).select(
        "id", "size", "component", F.posexplode("keys").alias("rank", "key"))
    # Most rare features are in one item or group only. Groups just grow, so those are left out for good.
    features = _across_groups(filed).drop("component").checkpoint()
    for choose in (_smallest_other, _all_others):
        found = choose(_across_groups(_with_component(features, groups)), least_common)
        pairs = _pairs(found).join(tried, ["a", "b"], "left_anti").checkpoint()
        count = pairs.count()
        if not count:
            continue
        links = confirmed(pairs, count)
        tried = tried.union(pairs)
        groups = connected_components(links.union(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    return groups


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs, smaller id first, from the columns ``id`` and ``other``."""
    return rows.where("id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _with_component(items: DataFrame, groups: DataFrame) -> DataFrame:
    return items.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _across_groups(members: DataFrame, least: int = 2) -> DataFrame:
    """The members of the keys that hold more than one ``component``. Keys with fewer than
    ``least`` members are left out; after the first turn, a key's only pair is settled."""
    named = members.repartition("key")
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    return named.join(mixed.where(F.col("n") >= least).where("low != high").select("key").hint("shuffle_hash"), "key")


def _may_be_similar(least_common: Callable[[Column, Column], Column]) -> Column:
    """Whether an item and the other one are of different groups and may have enough in common. The
    rarest feature that two items share has all other shared ones after it on both sides, so a
    pair only counts at keys that leave enough features."""
    smaller, larger = F.least("size", "other_size"), F.greatest("size", "other_size")
    return (F.col("component") != F.col("theirs")) & (
        F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank")) >= least_common(smaller, larger))


def _smallest_other(rows: DataFrame, least_common: Callable[[Column, Column], Column]) -> DataFrame:
    """Each item with the smallest id at each of its keys, if they may be similar."""
    first = rows.groupBy("key").agg(F.min(F.struct(*[F.col(name).alias(alias) for name, alias in (
        ("id", "other"), ("size", "other_size"), ("rank", "other_rank"), ("component", "theirs"))])).alias("first"))
    return rows.join(first.select("key", "first.*"), "key").where(_may_be_similar(least_common)).select("id", "other")


def _all_others(rows: DataFrame, least_common: Callable[[Column, Column], Column]) -> DataFrame:
    """Each item with all larger ones at each of its keys that may be similar."""
    larger = rows.select("key", F.col("id").alias("other"), F.col("size").alias("other_size"),
                         F.col("rank").alias("other_rank"), F.col("component").alias("theirs"))
    return rows.join(larger, "key").where(
        (F.struct("size", "id") < F.struct("other_size", "other")) & _may_be_similar(least_common)).select("id", "other")
