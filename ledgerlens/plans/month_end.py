"""The month-end run: bad snapshot rows are set aside, the current version of the others is kept,
and every customer is segmented on it, so re-delivered balances count once.

A run writes its tables into a folder of its own and then adds one line to the run log. Readers
follow the log: for each as-of date they see the tables of the last run that finished. So all
tables of a run become valid at once, a run that stops halfway is never seen, and a rerun replaces
its date and no other.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions.frames import path_exists
from ledgerlens.operators.quality import classify_snapshot_rows
from ledgerlens.operators.snapshots import current_versions, resolve_as_of
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, segment_frame
from ledgerlens.sources.sinks import gathered_by
from ledgerlens.sources.tables import PortfolioTables

RUN_LOG = "run_log"
LOG_SCHEMA = "as_of_date date, run string, finished_at long"
#: The tables of a run.
QUARANTINE, CURRENT, SEGMENTS = "quarantined_snapshots", "current_snapshots", "segments"


def finished_runs(spark: SparkSession, target: str) -> dict[dt.date | None, str]:
    """The run that counts for each as-of date: the last one that finished."""
    if not path_exists(spark, f"{target}/{RUN_LOG}"):
        return {}
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/{RUN_LOG}")
    return dict(map(tuple, log.groupBy("as_of_date").agg(F.max_by("run", "finished_at")).collect()))


def read_month_end(spark: SparkSession, target: str, table: str, as_of: dt.date | None) -> DataFrame:
    """A table of the run that counts for ``as_of``."""
    run = finished_runs(spark, target)[as_of]
    return spark.read.parquet(f"{target}/{run}/{table}")


def month_end_segmentation(tables: PortfolioTables, target: str, as_of: dt.date | str | None = None,
                           config: SegmentationConfig = DEFAULT_CONFIG) -> dt.date | None:
    """Run the month end and return its as-of date: the given one, or the latest date that usable
    rows of both books reach. Each account's balance counts once for each of its owners, however
    often the account is listed."""
    spark, run = tables.customers.sparkSession, f"run-{uuid.uuid4().hex}"
    folder = f"{target}/{run}"
    # Both outcomes come from one pass over the snapshots.
    classified = classify_snapshot_rows(tables)
    classified.withColumn("usable", F.col("reason").isNull()).write.partitionBy("usable").parquet(f"{folder}/classified")
    checked = spark.read.schema(classified.schema.add("usable", "boolean")).parquet(f"{folder}/classified")
    checked.where("not usable").drop("usable").write.parquet(f"{folder}/{QUARANTINE}")
    current = current_versions(checked.where("usable").drop("usable", "reason"))
    gathered_by(current, "snapshot_date").write.partitionBy("book", "snapshot_date").parquet(f"{folder}/{CURRENT}")
    stored = spark.read.schema(current.schema).parquet(f"{folder}/{CURRENT}")
    once = tables.replace(
        deposit_snapshots=stored.where("book = 'deposit'").drop("book", "debt_group"),
        loan_snapshots=stored.where("book = 'loan'").drop("book"))
    resolved = resolve_as_of(once, as_of)
    segment_frame(once, resolved, config, accounts_once=True).select(*SEGMENT_COLUMNS).write.parquet(f"{folder}/{SEGMENTS}")
    spark.createDataFrame([(resolved, run, time.time_ns())], LOG_SCHEMA).write.mode("append").parquet(f"{target}/{RUN_LOG}")
    return resolved
