"""A segment history that is brought up to date when late and restated snapshots arrive.

The history holds, for every date that both books have, each customer's priority and balances as the
month-end run computes them. A refresh finds the accounts and dates of the rows that were loaded
since the last one, recomputes their owners at these dates and puts the results in place. The
changes are stored before the history is touched and the new load time is logged last, so a
refresh that was stopped can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions.frames import path_exists
from ledgerlens.operators.quality import classify_snapshot_rows
from ledgerlens.operators.snapshots import book_accounts, current_versions, date_literal
from ledgerlens.plans.segmentation import segment_frame_by_date
from ledgerlens.sources.sinks import gathered_by, write_date_partitions
from ledgerlens.sources.tables import PortfolioTables

VALUES = ("final_segmentation_priority", "current_deposit_balance", "current_loan_balance", "worst_debt_group")
HISTORY_SCHEMA = ("customer_id bigint, final_segmentation_priority int, current_deposit_balance decimal(29,2), "
                  "current_loan_balance decimal(29,2), worst_debt_group int, as_of_date date")
LOG_SCHEMA = "complete_to timestamp"
HISTORY, CHANGES, LOG = "history", "changes", "load_log"


def usable_snapshots(tables: PortfolioTables, until: dt.datetime | None = None) -> DataFrame:
    """The snapshot rows of both books that pass the quality checks, loaded up to ``until``."""
    rows = classify_snapshot_rows(tables).where(F.col("reason").isNull()).drop("reason")
    return rows if until is None else rows.where(F.col("loaded_at") <= F.lit(until))


def common_dates(snapshots: DataFrame) -> list[dt.date]:
    """The dates that both books have."""
    books = snapshots.select("book", "snapshot_date").distinct().groupBy("snapshot_date").count().where("count = 2")
    return sorted(row["snapshot_date"] for row in books.collect())


def history_rows(tables: PortfolioTables, snapshots: DataFrame, dates: list[dt.date], scope: DataFrame | None = None,
                 config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The history at ``dates`` from the current versions of ``snapshots``; with ``scope``
    ``(as_of_date, customer_id)``, for these alone."""
    current = current_versions(snapshots.where(F.col("snapshot_date").isin(dates)))
    # Both books stay in one frame, so rows that lie by account need not be moved again.
    return segment_frame_by_date(tables, dates, config, accounts_once=True, scope=scope, snapshots=current).select(
        "customer_id", *VALUES, "as_of_date")


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{target}/{HISTORY}")


def complete_to(spark: SparkSession, target: str) -> dt.datetime | None:
    """The load time up to which the history holds all rows."""
    if not path_exists(spark, f"{target}/{LOG}"):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/{LOG}").agg(F.max("complete_to")).first()[0]


def _log(spark: SparkSession, target: str, until: dt.datetime) -> None:
    spark.createDataFrame([(until,)], LOG_SCHEMA).write.mode("append").parquet(f"{target}/{LOG}")


def build_history(tables: PortfolioTables, target: str, until: dt.datetime, config: SegmentationConfig = DEFAULT_CONFIG) -> None:
    """Write the history from all rows loaded up to ``until``."""
    snapshots = usable_snapshots(tables, until)
    rows = history_rows(tables, snapshots, common_dates(snapshots), config=config)
    write_date_partitions(gathered_by(rows, "as_of_date"), f"{target}/{HISTORY}")
    _log(tables.customers.sparkSession, target, until)


def touched_customers(tables: PortfolioTables, late: DataFrame, known: list[dt.date], new: list[dt.date]) -> DataFrame:
    """``(as_of_date, customer_id)`` to recompute: the owners of accounts with late rows at known
    dates, and everybody at new dates."""
    accounts = late.where(F.col("snapshot_date").isin(known)).select("book", "account_id", F.col("snapshot_date").alias("as_of_date")).distinct()
    owners = accounts.join(book_accounts(tables).select("book", "account_id", "customer_id"), ["book", "account_id"])
    days = F.explode(F.array(*map(date_literal, new)).cast("array<date>"))
    everybody = tables.customers.select(days.alias("as_of_date"), "customer_id")
    return owners.select("as_of_date", "customer_id").union(everybody).distinct()


def refresh_history(tables: PortfolioTables, target: str, until: dt.datetime | None = None,
                    config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the history in ``target`` up to all rows loaded up to ``until`` (default: the latest), and
    return what changed: new and old priority and balances per date and customer."""
    spark, since = tables.customers.sparkSession, complete_to(tables.customers.sparkSession, target)
    snapshots = usable_snapshots(tables, until).checkpoint()
    until = until or snapshots.agg(F.max("loaded_at")).first()[0] or since
    changes = f"{target}/{CHANGES}/{since:%Y%m%dT%H%M%S%f}-{until:%Y%m%dT%H%M%S%f}"
    history = read_history(spark, target)
    if not path_exists(spark, f"{changes}/_SUCCESS"):
        known = sorted(row["as_of_date"] for row in history.select("as_of_date").distinct().collect())
        new = [day for day in common_dates(snapshots) if day not in known]
        late = snapshots.where(F.col("loaded_at") > F.lit(since))
        scope = touched_customers(tables, late, known, new).checkpoint()
        dates = sorted(row["as_of_date"] for row in scope.select("as_of_date").distinct().collect())
        old = history.select("as_of_date", "customer_id", F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in VALUES])
        rows = history_rows(tables, snapshots, dates, scope, config) if dates else history.limit(0)
        differs = ~F.coalesce("known", F.lit(False))
        for column in VALUES:
            differs = differs | ~F.col(column).eqNullSafe(F.col(f"old_{column}"))
        rows.join(old, ["as_of_date", "customer_id"], "left").where(differs).drop("known").write.mode("overwrite").parquet(changes)
    changed = spark.read.parquet(changes)
    dates = [row["as_of_date"] for row in changed.select("as_of_date").distinct().collect()]
    if dates:
        kept = history.where(F.col("as_of_date").isin(dates)).join(changed, ["as_of_date", "customer_id"], "left_anti")
        merged = kept.select(history.columns).union(changed.select(history.columns)).checkpoint()
        write_date_partitions(gathered_by(merged, "as_of_date"), f"{target}/{HISTORY}")
    _log(spark, target, until)
    # The worst debt group is kept up to date too, but a change of it alone is not reported.
    told = [c for c in VALUES if c != "worst_debt_group"]
    reported = F.col("old_final_segmentation_priority").isNull()
    for column in told:
        reported = reported | ~F.col(column).eqNullSafe(F.col(f"old_{column}"))
    return changed.where(reported).select(
        "as_of_date", "customer_id", F.col("old_final_segmentation_priority").alias("old_priority"), "final_segmentation_priority",
        F.col("old_current_deposit_balance").alias("old_deposit_balance"), "current_deposit_balance",
        F.col("old_current_loan_balance").alias("old_loan_balance"), "current_loan_balance")


def segment_outcomes(history: DataFrame, months: int = 3, left_share: float = 0.85, bad_group: int = 3) -> DataFrame:
    """What became of each priority's customers ``months`` later: how many of those with deposits had
    less than ``left_share`` of them left, and how many good borrowers had turned bad."""
    later = history.select(F.col("as_of_date").alias("later_date"), "customer_id", F.col("current_deposit_balance").alias("later_deposits"),
                           F.col("worst_debt_group").alias("later_group"))
    rows = history.withColumn("later_date", F.last_day(F.add_months("as_of_date", months))).join(later, ["later_date", "customer_id"])
    deposits, share = F.col("current_deposit_balance"), F.lit(str(left_share)).cast("decimal(4,2)")
    depositor = deposits > 0
    borrower = (F.col("current_loan_balance") > 0) & (F.col("worst_debt_group") < bad_group)
    counts = rows.groupBy("as_of_date", "final_segmentation_priority").agg(
        F.count("*").alias("customers"), F.count_if(depositor).alias("depositors"),
        F.count_if(depositor & (F.col("later_deposits") < share * deposits)).alias("withdrew"),
        F.count_if(borrower).alias("borrowers"), F.count_if(borrower & (F.col("later_group") >= bad_group)).alias("defaulted"))
    return counts.select(
        "as_of_date", "final_segmentation_priority", "customers", "depositors", "withdrew",
        F.try_divide("withdrew", "depositors").alias("withdrew_share"), "borrowers", "defaulted",
        F.try_divide("defaulted", "borrowers").alias("defaulted_share"))
