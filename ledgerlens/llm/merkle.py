"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Each row is a leaf: the SHA-256 of its columns. The leaves of one group of rows (a language, say)
stand in order of their key and form a tree: every 8 neighbours, or fewer at the end, are hashed
together, level by level, until one node is left. These group roots form the top tree in the same
way. So a changed, lost or added row changes the root, and a group can be checked on its own.

Proofs come from one multiproof for each block of neighbouring leaves. A block needs only the nodes
beside its edges, of which there are at most 14 on each level. They are looked up once for the block, all
nodes between its leaves are derived from the leaves, and the proof of each leaf is then put
together inside the block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Children of a node, and leaves that are proved together.
WIDTH, BLOCK = 8, 4096
#: The tree of the group roots has this number; the groups count from 0.
TOP = -1

COORDINATES = "array<struct<tree: int, level: int, place: long>>"
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of columns. Each counts as ``-`` if null, else as its length in bytes, a colon and
    its text, so no two different rows are written alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the manifest's root only if the leaf
    is the one that was entered."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def missing_nodes(first: int, last: int, nodes: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the nodes that the leaves ``first`` to ``last`` of a tree with so many
    leaves need from outside to derive the root."""
    missing, level = [], 0
    while nodes > 1:
        start, end = first // WIDTH * WIDTH, min((last // WIDTH + 1) * WIDTH, nodes)
        missing += [(level, place) for place in (*range(start, first), *range(last + 1, end))]
        first, last, nodes, level = first // WIDTH, last // WIDTH, -(-nodes // WIDTH), level + 1
    return missing


def _needs(tree: int, first: int, last: int, nodes: int, trees: int) -> list[tuple[int, int, int]]:
    return [(tree, *node) for node in missing_nodes(first, last, nodes)] + [
        (TOP, *node) for node in missing_nodes(tree, tree, trees)]


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with the number of their ``tree``, their ``place`` in it, its number of leaves
    (``nodes``) and the number of ``trees``. All tasks sort; only their counts are added up in one."""
    ordered = leaves.orderBy("group", "key", "leaf").select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")).checkpoint()
    group = Window.partitionBy("group")
    counts = ordered.groupBy("group", "task").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        F.col("group").alias("own"), F.col("task").alias("own_task"),
        (F.coalesce(F.sum("n").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("nodes"), (F.dense_rank().over(Window.orderBy("group")) - 1).alias("tree"))
    counts = counts.withColumn("trees", F.max("tree").over(Window.partitionBy()) + 1)
    return ordered.join(counts, (F.col("task") == F.col("own_task")) & F.col("group").eqNullSafe(F.col("own"))).withColumn(
        "place", F.col("row") + F.col("shift")).drop("own", "own_task", "task", "row", "shift", "group")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of trees, from the given ``(tree, place, nodes, digest)`` up to the roots."""
    levels = [nodes]
    size = nodes.agg(F.max("nodes")).first()[0] or 0
    while size > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        levels.append(levels[-1].where("nodes > 1").groupBy(
            "tree", F.expr(f"place div {WIDTH}").alias("place"), F.ceil(F.col("nodes") / WIDTH).alias("nodes")).agg(
            F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")).checkpoint())
        size = -(-size // WIDTH)
    return levels


def _all_levels(levels: list[DataFrame]) -> DataFrame:
    found = levels[0].withColumn("level", F.lit(0))
    for number, level in enumerate(levels[1:], 1):
        found = found.union(level.withColumn("level", F.lit(number)))
    return found


def _steps(own: dict[int, str], fetched: dict[tuple[int, int], str], nodes: int) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """For each level, what is hashed before and after each node above the own ones; then the root."""
    steps, level = [], 0
    while nodes > 1:
        beside, parents = {}, {}
        for parent in {place // WIDTH for place in own}:
            places = range(parent * WIDTH, min((parent + 1) * WIDTH, nodes))
            run = [own[place] if place in own else fetched[level, place] for place in places]
            for i, place in enumerate(places):
                beside[place] = "".join(run[:i]), "".join(run[i + 1:])
            parents[parent] = hashlib.sha256("".join(run).encode()).hexdigest()
        steps.append(beside)
        own, nodes, level = parents, -(-nodes // WIDTH), level + 1
    return steps, next(iter(own.values()))


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves of one block with their proofs."""
    nodes = {TOP: {}}
    for tree, level, place, digest in zip(*(fetched[name].to_pylist() for name in ("tree", "level", "place", "digest")), strict=True):
        nodes.setdefault(tree, {})[level, place] = digest
    tree, total, trees = (leaves[name][0].as_py() for name in ("tree", "nodes", "trees"))
    places = leaves["place"].to_pylist()
    steps, subroot = _steps(dict(zip(places, leaves["leaf"].to_pylist(), strict=True)), nodes.get(tree, {}), total)
    top, root = _steps({tree: subroot}, nodes[TOP], trees)
    above = [level[tree // WIDTH ** number] for number, level in enumerate(top)]
    proofs = [[level[place // WIDTH ** number] for number, level in enumerate(steps)] + above for place in places]
    depth = len(steps) + len(top)
    beside = pa.StructArray.from_arrays(
        [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)], ["before", "after"])
    ends = pa.array([i * depth for i in range(len(places) + 1)], pa.int32())
    done = leaves.drop_columns(["tree", "block", "place", "nodes", "trees"])
    return (done.append_column("subroot", pa.array([subroot] * len(places), pa.string()))
            .append_column("root", pa.array([root] * len(places), pa.string()))
            .append_column("proof", pa.ListArray.from_arrays(ends, beside)))


def inclusion_proofs(documents: DataFrame, columns: Sequence[str], key: str, group: str,
                     also: Mapping[str, Column] | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, proof)`` for every row of ``documents``, under the name ``key``.

    Leaves hold ``columns`` and stand in order of ``key``; equal keys (null is one, and the first)
    are ordered by leaf, so repeated rows have a leaf each. ``group`` names the trees; null is a
    group of its own, the first. ``also`` adds columns computed from the row, under names other than the
    result's. A single leaf is its own root, with an empty proof. Other columns aren't read.
    """
    also = dict(also or {})
    leaves = documents.select(
        F.col(group).alias("group"), F.col(key).alias("key"), row_digest(*map(F.col, columns)).alias("leaf"),
        *[value.alias(f"also_{name}") for name, value in also.items()]).checkpoint()
    placed = _placed(leaves).withColumn("block", F.expr(f"place div {BLOCK}")).checkpoint()
    levels = _levels(placed.select("tree", "place", "nodes", F.col("leaf").alias("digest")))
    trees = placed.select("tree", "trees").distinct()
    roots = _all_levels(levels).where("nodes = 1").join(trees, "tree").select(
        F.lit(TOP).alias("tree"), F.col("tree").cast("long").alias("place"), F.col("trees").cast("long").alias("nodes"), "digest")
    nodes = _all_levels(levels).union(_all_levels(_levels(roots.checkpoint()))).drop("nodes")
    blocks = placed.groupBy("tree", "block", "nodes", "trees").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    needs = blocks.select(
        F.col("tree").alias("own"), F.col("block").alias("own_block"),
        F.explode(F.udf(_needs, COORDINATES, useArrow=False)("tree", "first", "last", "nodes", "trees")).alias("need"))
    fetched = needs.select("own", "own_block", "need.*").join(nodes, ["tree", "level", "place"])
    kept = ["key", "leaf", *[f"also_{name}" for name in also]]
    types = ", ".join(f"`{name}` {placed.schema[name].dataType.simpleString()}" for name in kept)
    proved = placed.select("tree", "block", "place", "nodes", "trees", *kept).groupBy("tree", "block").cogroup(
        fetched.groupBy("own", "own_block")).applyInArrow(_prove, f"{types}, subroot string, root string, proof {PROOF}")
    return proved.withColumnsRenamed({"key": key} | {f"also_{name}": name for name in also})


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the ``documents`` table, one tree for each language, and a trial of its proofs:
    a third of the rows is presented with its text in lower case, which must fail if that changes it."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    presented = F.when(chosen, row_digest(*map(F.col, columns[:-1]), lower))
    proofs = inclusion_proofs(documents, columns, "doc_id", "lang", {"presented": presented})
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        folded_root(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
