"""Curated snapshot table: arriving loads merged into one current version per
(book, account, month end).

A load is the rows whose ``loaded_at`` falls on one calendar day. Merging keeps, per key,
the version with the latest ``loaded_at`` (ties to the larger balance, nulls lowest). That
pick is associative and idempotent, so loads can be merged one at a time or many at once,
replayed, or merged out of order, and the table ends the same.

The table is Parquet partitioned by ``snapshot_date``; a merge rewrites only the month-end
partitions its loads touch. Each merge step reads those partitions, unions the new rows,
keeps current versions, checkpoints the result (so the write does not read the folder it
replaces) and writes them with dynamic partition overwrite; the merged load days are then
appended to a load log, which is how a stopped run knows where to resume.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.snapshots import book_snapshots, current_versions
from ledgerlens.sources.sinks import gathered_by, write_date_partitions
from ledgerlens.sources.tables import PortfolioTables

CURATED_SCHEMA = ("book string, account_id bigint, balance decimal(19,2), "
                  "avg_balance_quarter decimal(19,2), avg_balance_year decimal(19,2), "
                  "debt_group int, loaded_at timestamp, snapshot_date date")
CURATED_COLUMNS = ("book", "account_id", "snapshot_date", "balance", "avg_balance_quarter",
                   "avg_balance_year", "debt_group", "loaded_at")
LOAD_LOG = "_merged_loads"


def load_days(arrivals: DataFrame) -> dict[dt.date, int]:
    """Calendar days of ``loaded_at`` present in the arrivals, oldest first, with their rows."""
    return dict(sorted(map(tuple, arrivals.groupBy(F.to_date("loaded_at")).count().collect())))


def merged_load_days(spark: SparkSession, target: str) -> dict[dt.date, int]:
    """The days merged so far, with the rows that each had when it was last merged."""
    try:
        log = spark.read.schema("load_day date, rows bigint, merge_no bigint").parquet(f"{target}/{LOAD_LOG}")
        return dict(map(tuple, log.groupBy("load_day").agg(F.max_by("rows", "merge_no")).collect()))
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return {}
        raise


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CURATED_SCHEMA).parquet(target).select(*CURATED_COLUMNS)


def merge_loads(arrivals: DataFrame, target: str, days: dict[dt.date, int]) -> None:
    """Merge the arrivals loaded on ``days`` into the curated table in one step."""
    spark = arrivals.sparkSession
    batch = arrivals.filter(F.to_date("loaded_at").isin(*days)).select(*CURATED_COLUMNS)
    touched = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
    if merged_load_days(spark, target):
        existing = read_curated(spark, target).filter(F.col("snapshot_date").isin(*touched))
        batch = batch.unionByName(existing)
    merged = current_versions(batch).select(*CURATED_COLUMNS).checkpoint(eager=True)
    write_date_partitions(gathered_by(merged, "snapshot_date"), target, "snapshot_date")
    merge_no = time.time_ns()
    (spark.createDataFrame([(day, rows, merge_no) for day, rows in days.items()], "load_day date, rows bigint, merge_no bigint")
     .write.mode("append").parquet(f"{target}/{LOAD_LOG}"))


def upsert_snapshots(tables: PortfolioTables, target: str, loads_per_step: int | None = None,
                     stop_after_steps: int | None = None) -> DataFrame:
    """Merge every load of both snapshot tables that is new, or has other rows than when it was
    merged, into ``target``, in load order, ``loads_per_step`` load days per merge step (default: all pending loads in one
    step, the cheapest way to catch up). Returns the curated table."""
    arrivals = book_snapshots(tables)
    spark = arrivals.sparkSession
    done = merged_load_days(spark, target)
    pending = [(day, rows) for day, rows in load_days(arrivals).items() if done.get(day) != rows]
    size = loads_per_step or max(len(pending), 1)
    steps = [pending[i:i + size] for i in range(0, len(pending), size)]
    for step in steps[:stop_after_steps] if stop_after_steps is not None else steps:
        merge_loads(arrivals, target, dict(step))
    return read_curated(spark, target)
