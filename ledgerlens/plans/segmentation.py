"""The flagship job: segment every customer at an as-of date.

``segment_customers`` resolves the as-of date (unless given), builds the feature table,
classifies each customer and returns the 45-column segment table, optionally publishing it
as one date partition of a durable table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions.frames import with_position
from ledgerlens.operators.features import customer_feature_frame
from ledgerlens.operators.segments import classify
from ledgerlens.operators.snapshots import date_literal, resolve_as_of
from ledgerlens.sources.sinks import gathered_by
from ledgerlens.sources.tables import PortfolioTables

SEGMENT_COLUMNS = (
    "as_of_date", "customer_id", "customer_name", "tier_code", "tier_name", "tier_type",
    "customer_class", "district", "age_group", "occupation", "status",
    "risk_score", "worst_debt_group", "current_deposit_balance", "avg_deposit_balance_90d",
    "avg_deposit_balance_365d", "current_loan_balance", "avg_loan_balance_90d",
    "avg_loan_balance_365d",
    "total_relationship_value", "net_position", "balance_ratio", "deposit_share", "loan_share",
    "num_deposit_accounts", "num_loan_accounts", "num_products", "num_product_group",
    "first_relationship_date", "relationship_tenure_days", "num_active_accounts",
    "num_closed_accounts_90d",
    "deposit_trend_ratio", "loan_trend_ratio", "relationship_trend_ratio",
    "value_segment", "relationship_segment", "product_segment", "life_cycle_segment",
    "risk_flag", "value_flag", "risk_segment", "has_collateral_loan",
    "final_segmentation_priority", "final_segmentation",
)


def worklist_order() -> tuple:
    """Most urgent priority first, then larger relationship value, then higher score
    (unscored last), then customer id; the order is total."""
    return (F.col("final_segmentation_priority").asc(),
            F.col("total_relationship_value").desc(),
            F.col("risk_score").desc_nulls_last(),
            F.col("customer_id").asc())


def segment_frame(tables: PortfolioTables, as_of: dt.date | None,
                  config: SegmentationConfig = DEFAULT_CONFIG, accounts_once: bool = False) -> DataFrame:
    """The segment table at a resolved as-of date, plus the customer columns that reports
    use (branch, department, relationship manager)."""
    segmented = classify(customer_feature_frame(tables, as_of, config, accounts_once=accounts_once), config)
    return segmented.withColumn("as_of_date", date_literal(as_of))


def segment_frame_by_date(tables: PortfolioTables, dates: list[dt.date],
                          config: SegmentationConfig = DEFAULT_CONFIG, accounts_once: bool = False,
                          scope: DataFrame | None = None, gathered: bool = False,
                          snapshots: DataFrame | None = None) -> DataFrame:
    """The segment tables of several as-of dates in one plan, one row per customer and date, or
    those in ``scope``. With ``gathered``, each date's rows are in few tasks; they are moved before they
    are classified, so the labels are not shuffled. ``snapshots`` of both books replace those of ``tables``."""
    features = customer_feature_frame(tables, None, config, dates, accounts_once, scope, snapshots)
    return classify(gathered_by(features, "as_of_date") if gathered else features, config)


def segment_customers(tables: PortfolioTables, as_of: dt.date | str | None = None,
                      config: SegmentationConfig = DEFAULT_CONFIG,
                      publish_to: str | None = None) -> DataFrame:
    """Segment every customer at ``as_of`` (default: the common latest snapshot date).

    Returns one row per ``customers`` row with the 45 segment columns. With ``publish_to``
    the result is also written as the ``as_of_date`` partition of that table (replacing
    only that date) and the returned frame reads the published partition.
    """
    resolved = resolve_as_of(tables, as_of)
    result = segment_frame(tables, resolved, config).select(*SEGMENT_COLUMNS)
    if publish_to is None:
        return result
    from ledgerlens.sources.sinks import publish_segments, read_segments
    publish_segments(result, publish_to)
    return read_segments(tables.customers.sparkSession, publish_to).filter(
        F.col("as_of_date").eqNullSafe(date_literal(resolved)))


def customer_worklist(segments: DataFrame) -> DataFrame:
    """The segment rows ordered for relationship managers, most urgent first, with
    ``position`` (1-based place in that order). Rows come back in position order."""
    return with_position(segments, worklist_order(), "position").select(
        "position", *[c for c in segments.columns])
