"""Frame-level helpers: global positions and the job workspace."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint directory.

    The checkpoint directory is the cluster-wide location named by ``spark.checkpoint.dir``;
    each call gets its own sub-folder, so concurrent jobs never share files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Actions on frames made inside remove their shuffle files when they end. Otherwise these stay
    until the driver collects garbage, so a job of many checkpointed steps fills the disk."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based place of each row in ``order`` (within ``partition_by`` groups).

    The order must be total. Rows are range-sorted across all tasks, so neither a large
    frame nor one very large group ever lands in a single task: the sorted frame is
    checkpointed, each task's rows per group are counted, the counts become running offsets
    over that small table (one row per task and group), and each row adds its offset to its
    place inside its task. The result is sorted by position.
    """
    keys = [F.col(c) for c in partition_by]
    ordered = df.orderBy(*keys, *order)
    ordered = ordered.withColumns({
        "_task": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    counts = ordered.groupBy(*partition_by, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    running = Window.partitionBy(*partition_by).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    renamed = {c: f"_key{i}" for i, c in enumerate(partition_by)}
    offsets = counts.select(
        *[F.col(c).alias(renamed[c]) for c in partition_by],
        F.col("_task").alias("_offset_task"), "_first",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    condition = F.col("_task") == F.col("_offset_task")
    for c in partition_by:
        condition = condition & F.col(c).eqNullSafe(F.col(renamed[c]))
    positioned = ordered.join(offsets, on=condition).select(
        *df.columns, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(name))
    return positioned.orderBy(*keys, name)
