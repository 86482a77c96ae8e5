"""Durable outputs: the segment history table and per-branch work-list exports.

Tables are Parquet folders partitioned by ``as_of_date``. Writes use dynamic partition
overwrite: Spark writes the new files to a staging folder and only swaps the partitions of
the dates being written when the job commits, so a failed run leaves each date's previous
content readable and complete, and a rerun of a date replaces only that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEGMENT_SCHEMA_DDL = (
    "as_of_date date, customer_id bigint, customer_name string, tier_code string, "
    "tier_name string, tier_type string, customer_class string, district string, "
    "age_group string, occupation string, status string, risk_score int, "
    "worst_debt_group int, current_deposit_balance decimal(29,2), "
    "avg_deposit_balance_90d decimal(29,2), avg_deposit_balance_365d decimal(29,2), "
    "current_loan_balance decimal(29,2), avg_loan_balance_90d decimal(29,2), "
    "avg_loan_balance_365d decimal(29,2), total_relationship_value decimal(30,2), "
    "net_position decimal(30,2), balance_ratio double, deposit_share double, "
    "loan_share double, num_deposit_accounts bigint, num_loan_accounts bigint, "
    "num_products bigint, num_product_group bigint, first_relationship_date date, "
    "relationship_tenure_days int, num_active_accounts bigint, "
    "num_closed_accounts_90d bigint, deposit_trend_ratio double, loan_trend_ratio double, "
    "relationship_trend_ratio double, value_segment string, relationship_segment string, "
    "product_segment string, life_cycle_segment string, risk_flag string, "
    "value_flag string, risk_segment string, has_collateral_loan int, "
    "final_segmentation_priority int, final_segmentation string"
)


def write_date_partitions(df: DataFrame, target: str, partition_col: str = "as_of_date") -> None:
    """Write ``df`` into ``target`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``. All tasks write."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(target))


def gathered_by(df: DataFrame, partition_col: str) -> DataFrame:
    """``df`` with the rows of a partition in few tasks, so that many partitions don't make many
    small files; Spark splits partitions beyond its advisory size over several tasks."""
    return df.hint("rebalance", partition_col)


def publish_segments(segments: DataFrame, target: str) -> None:
    """Publish one run's segments as its ``as_of_date`` partition of the table at ``target``.

    Running the same date again leaves one copy; other dates are untouched.
    """
    write_date_partitions(segments, target)


def read_segments(spark: SparkSession, target: str) -> DataFrame:
    """Read the published segment table with its declared types."""
    from ledgerlens.plans.segmentation import SEGMENT_COLUMNS
    return spark.read.schema(SEGMENT_SCHEMA_DDL).parquet(target).select(*SEGMENT_COLUMNS)


REPORT_EXTRA_DDL = ", branch string, department string, relationship_manager string"
REPORT_EXTRA_COLUMNS = ("branch", "department", "relationship_manager")


def write_report_base(segments: DataFrame, target: str) -> None:
    """Write the segment rows plus the customer columns reports group by (branch,
    department, relationship manager) as a date-partitioned table."""
    from ledgerlens.plans.segmentation import SEGMENT_COLUMNS
    write_date_partitions(segments.select(*SEGMENT_COLUMNS, *REPORT_EXTRA_COLUMNS), target)


def read_report_base(spark: SparkSession, target: str) -> DataFrame:
    from ledgerlens.plans.segmentation import SEGMENT_COLUMNS
    return (spark.read.schema(SEGMENT_SCHEMA_DDL + REPORT_EXTRA_DDL).parquet(target)
            .select(*SEGMENT_COLUMNS, *REPORT_EXTRA_COLUMNS))


def export_branch_worklists(worklist: DataFrame, target: str) -> None:
    """Write one folder per branch under ``target`` (the as-of date's export folder),
    each holding its rows in ``branch_position`` order. The previous export in ``target``
    is replaced."""
    (worklist.sortWithinPartitions("branch", "branch_position")
     .write.mode("overwrite")
     .partitionBy("branch")
     .parquet(target))


def read_branch_export(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.schema(
        "branch_name string, customer_id bigint, relationship_manager string, "
        "final_segmentation_priority int, final_segmentation string, branch_position bigint, "
        "branch string").parquet(target)
        .select("branch", "branch_name", "customer_id", "relationship_manager",
                "final_segmentation_priority", "final_segmentation", "branch_position"))
