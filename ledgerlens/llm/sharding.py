"""Shards of nearly equal bytes by sampled splitters.

Records are put in one order by a 64-bit key: most bits come from the text, so equal texts are
neighbours, and the rest from the id, so a large group of copies can still be cut. Keys are
drawn with a chance in proportion to record size, their quantiles cut the order into ranges,
and a range that turns out overfull is cut again by its own quantiles. Only splitters and the
ranges' totals pass through the driver. Positions within a range and those totals then give each record its exact place in the whole order, and a
shard is an equal share of all bytes. Shards differ by about one record, and at most
``shards - 1`` groups of copies are divided.
"""

from __future__ import annotations

import os
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that a range should hold (one task sorts a range), and draws for each range.
RANGE_BYTES = 32 << 20
RANGE_DRAWS = 200
#: A range with more than this many times its share of the bytes is cut into so many parts.
OVERFULL, PARTS = 2, 16


def _rank_in(splitters: Column, key: Column) -> Column:
    """How many of the sorted splitters are at most the key, by binary search."""
    def step(rank: Column, bit: Column) -> Column:
        at = rank + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((at <= F.size(splitters)) & (F.get(splitters, at - 1) <= key), at).otherwise(rank)
    return F.aggregate(F.sequence(F.lit(29), F.lit(0), F.lit(-1)), F.lit(0), step)


def _splitters(drawn: Column, ranges: int) -> Column:
    return F.percentile_approx(drawn, [i / ranges for i in range(1, ranges)], 50 * ranges)


def shard_by_bytes(records: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All records with ``size`` (UTF-8 bytes and 1), ``shard`` from 0 and ``slot``, the
    gapless position in the shard.

    Null texts count as empty; records without an id are placed like others. Existing columns
    named size, shard or slot are replaced.
    """
    text_hash, id_hash = F.xxhash64(text_column), F.xxhash64(F.lit(1), id_column)
    keyed = records.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1,
        "_key": text_hash.bitwiseAND(F.lit(-1 << 20)).bitwiseOR(id_hash.bitwiseAND(F.lit((1 << 20) - 1)))})
    total = keyed.agg(F.sum("size")).first()[0] or 1
    ranges = max(2, -(-total // RANGE_BYTES))
    # A record is drawn size / unit times on average: the fraction left over is settled by a hash.
    unit = total / (ranges * RANGE_DRAWS)
    chance = F.pmod(F.xxhash64(F.lit(2), id_column, "_key"), F.lit(1 << 20)) / float(1 << 20)
    draws = F.floor(F.col("size") / unit + chance).cast("int")
    drawn = keyed.select("_key", draws.alias("draws")).where("draws > 0").select(
        "_key", F.explode(F.array_repeat(F.lit(1), F.col("draws"))))
    splitters = sorted(drawn.agg(_splitters(F.col("_key"), ranges)).first()[0] or [])

    def cut_by(splitters: list[int]) -> tuple[DataFrame, list]:
        """Records with their range, and each range's bytes and rows."""
        ranged = keyed.withColumn("_range", _rank_in(F.array(*map(F.lit, splitters)).cast("array<long>"), F.col("_key")))
        return ranged, ranged.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()

    ranged, sums = cut_by(splitters)
    overfull = [row["_range"] for row in sums if row.bytes > OVERFULL * total / ranges]
    if overfull:
        cuts = ranged.where(F.col("_range").isin(overfull)).groupBy("_range").agg(
            _splitters(F.col("_key"), PARTS).alias("cuts")).collect()
        ranged, sums = cut_by(sorted({*splitters, *(cut for row in cuts for cut in row.cuts)}))

    before = {key: [0] * (max((row["_range"] for row in sums), default=0) + 2) for key in ("bytes", "rows")}
    for row in sums:
        for key, values in before.items():
            values[row["_range"] + 1] = row[key]
    bytes_before, rows_before = (
        F.get(F.array(*map(F.lit, accumulate(values))).cast("array<long>"), F.col("_range")) for values in before.values())
    within = Window.partitionBy("_range").orderBy("_key", id_column, "size")
    start = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = ranged.withColumns({
        "shard": F.floor((start + bytes_before) * shards / F.lit(total)).cast("int"),
        "_row": F.row_number().over(within) - 1 + rows_before}).drop("_key", "_range")
    first = dict(placed.groupBy("shard").agg(F.min("_row")).collect())
    starts = F.array(*(F.lit(first.get(shard, 0)) for shard in range(shards))).cast("array<long>")
    return placed.withColumn("slot", F.col("_row") - F.get(starts, F.col("shard"))).drop("_row")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in 8 shards of nearly equal bytes."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return shard_by_bytes(documents, 8).select(
        "doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
