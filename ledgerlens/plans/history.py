"""Segment history: a resumable backfill over past month ends, migration between
consecutive month ends and the CRM change feed.

The history table is partitioned by ``as_of_date``; each group of dates is segmented in
one job, written with dynamic partition overwrite and then recorded in a small completion
log beside the table. A restarted backfill reads the log and computes only the dates not
yet recorded; a date whose write finished but was not yet recorded is simply rewritten,
which leaves the same rows. Customer attributes (status, score) are current values, since the inputs hold no
history of them; only snapshots and close dates are tested against each date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.operators.segments import final_label_expr
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, segment_frame_by_date
from ledgerlens.sources.sinks import read_segments, write_date_partitions
from ledgerlens.sources.tables import PortfolioTables

COMPLETION_LOG = "_completed_dates"


def common_snapshot_dates(tables: PortfolioTables) -> list[dt.date]:
    """Month ends present in both snapshot tables, oldest first (one small list)."""
    deposit = tables.deposit_snapshots.select("snapshot_date").distinct()
    loan = tables.loan_snapshots.select("snapshot_date").distinct()
    return sorted(r[0] for r in deposit.join(loan, "snapshot_date").collect())


def completed_dates(spark: SparkSession, target: str) -> set[dt.date]:
    """Dates recorded as complete in the history table's completion log."""
    try:
        log = spark.read.schema("as_of_date date").parquet(f"{target}/{COMPLETION_LOG}")
        return {r[0] for r in log.collect()}
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return set()
        raise


def _record_completed(spark: SparkSession, target: str, days: list[dt.date]) -> None:
    (spark.createDataFrame([(day,) for day in days], "as_of_date date")
     .write.mode("append").parquet(f"{target}/{COMPLETION_LOG}"))


def backfill_segment_history(tables: PortfolioTables, target: str,
                             config: SegmentationConfig = DEFAULT_CONFIG,
                             dates: list[dt.date] | None = None,
                             stop_after: int | None = None,
                             dates_per_job: int = 12,
                             on_date: Callable[[dt.date], None] | None = None,
                             few_files: bool = False) -> list[dt.date]:
    """Segment the portfolio at every common month end not yet in ``target``.

    Pending dates are segmented ``dates_per_job`` at a time in one plan (account rows are
    exploded over the dates and every aggregate is keyed by date as well), written as their
    date partitions and then recorded as complete. Returns the dates computed in this call;
    ``stop_after`` bounds their number (a run window) and the next call resumes where it
    stopped. Each task writes its rows of every date; with ``few_files``, all rows are first
    moved once more, to few tasks per date.
    """
    spark = tables.customers.sparkSession
    todo = [d for d in (dates if dates is not None else common_snapshot_dates(tables))
            if d not in completed_dates(spark, target)]
    if stop_after is not None:
        todo = todo[:stop_after]
    for start in range(0, len(todo), max(dates_per_job, 1)):
        chunk = todo[start:start + max(dates_per_job, 1)]
        write_date_partitions(segment_frame_by_date(tables, chunk, config, gathered=few_files).select(*SEGMENT_COLUMNS), target)
        _record_completed(spark, target, chunk)
        if on_date is not None:
            for day in chunk:
                on_date(day)
    return todo


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The completed dates of the history table."""
    done = sorted(completed_dates(spark, target))
    history = read_segments(spark, target)
    return history.filter(F.col("as_of_date").isin(*done)) if done else history.limit(0)


def _moves(history: DataFrame, *values: str) -> DataFrame:
    """Each customer's priority at a date (``to_priority``) with ``values``, and at the history's
    date before (``from_priority``); customers that one of the two dates lacks are left out.

    A customer's rows of all dates are gathered once and each looks at those one date earlier,
    so no row is moved a second time for the date that follows.
    """
    dates = history.select("as_of_date").distinct().select(
        "as_of_date", F.row_number().over(Window.orderBy("as_of_date")).alias("number"))
    rows = history.where("customer_id is not null").select(
        "as_of_date", "customer_id", F.col("final_segmentation_priority").alias("to_priority"), *values
    ).join(F.broadcast(dates), "as_of_date")
    date_before = Window.partitionBy("customer_id").orderBy("number").rangeBetween(-1, -1)
    moves = rows.withColumn("before", F.collect_list(F.struct("to_priority")).over(date_before))
    return moves.withColumn("before", F.explode("before")).select(
        "as_of_date", F.col("before.to_priority").alias("from_priority"), "to_priority", *values)


def customer_timeline(history: DataFrame, ids: Iterable[int] = ()) -> DataFrame:
    """Each customer's final priority and its label at every date of the history; of ``ids``, if given."""
    ids = list(ids)
    rows = history.where(F.col("customer_id").isin(ids)) if ids else history
    return rows.select("customer_id", "as_of_date", "final_segmentation_priority",
                       final_label_expr("final_segmentation_priority").alias("final_segmentation"))


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers moving from each final priority to each other between consecutive dates."""
    return _moves(history).groupBy("as_of_date", "from_priority", "to_priority").agg(
        F.count(F.lit(1)).alias("customers"))


def segment_migration_balances(history: DataFrame) -> DataFrame:
    """Customers and their current deposit and loan balances (at the later date) moving
    from each final priority to each other between consecutive dates of the history."""
    return (_moves(history, "current_deposit_balance", "current_loan_balance")
            .groupBy("as_of_date", "from_priority", "to_priority")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("current_deposit_balance").cast("decimal(38,2)").alias("deposit_balance"),
                 F.sum("current_loan_balance").cast("decimal(38,2)").alias("loan_balance")))


def segment_change_feed(history: DataFrame) -> DataFrame:
    """Customers whose final priority at the latest date differs from the date before."""
    dates = [r[0] for r in history.select("as_of_date").distinct()
             .orderBy(F.desc("as_of_date")).limit(2).collect()]
    if len(dates) < 2:
        return history.sparkSession.createDataFrame(
            [], "customer_id bigint, previous_priority int, current_priority int, "
                "current_segment string, change string")
    latest, previous = dates
    current = history.filter(F.col("as_of_date") == F.lit(latest)).select(
        "customer_id", F.col("final_segmentation_priority").alias("current_priority"))
    before = history.filter(F.col("as_of_date") == F.lit(previous)).select(
        "customer_id", F.col("final_segmentation_priority").alias("previous_priority"))
    changed = current.join(before, "customer_id").filter(
        F.col("current_priority") != F.col("previous_priority"))
    return changed.select(
        "customer_id", "previous_priority", "current_priority",
        final_label_expr("current_priority").alias("current_segment"),
        F.when(F.col("current_priority") < F.col("previous_priority"), "up").otherwise("down")
        .alias("change"))


def publish_change_feed(changes: DataFrame, target: str, as_of: dt.date) -> None:
    """Write the changes of ``as_of`` as its partition of the change table. A rerun replaces
    them, also by none."""
    changes.write.mode("overwrite").parquet(f"{target}/as_of_date={as_of.isoformat()}")
