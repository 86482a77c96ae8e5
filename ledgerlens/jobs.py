"""Ready-to-run jobs: one function per report or pipeline, each taking a Spark session and
the folder holding the portfolio tables (``<location>/<table>.parquet``).

Every job reads the whole input tables and returns a DataFrame. Jobs that write durable
outputs (history, curated snapshots, exports, streams) write them under a fresh folder in
the session's shared checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.frames import workspace
from ledgerlens.operators import care, cross_sell, features, name_search, portfolio, profile, quality, risk, withdrawals
from ledgerlens.operators import snapshots as snap
from ledgerlens.plans import branch_export, curation, history, month_end, refresh, star_schema
from ledgerlens.plans.segmentation import SEGMENT_COLUMNS, customer_worklist, segment_frame
from ledgerlens.sources.sinks import (
    publish_segments, read_branch_export, read_report_base, read_segments, write_report_base)
from ledgerlens.sources.tables import load_tables, table_row_counts
from ledgerlens.streaming import snapshots as streams

# Example lookup for the customer profile job: one customer number and one name fragment.
PROFILE_IDS = (3099999999,)
PROFILE_NAME_FRAGMENT = "lâm nguyệt"
# Example searches for the name search job: typed without accents, and with a slip.
NAME_SEARCHES = ("tran thuy", "Công ty TNHH vn tải", "tap doan phat trienn ha tang")


def _run(spark: SparkSession, location: str):
    tables = load_tables(spark, location)
    return tables, snap.resolve_as_of(tables)


def segment_base(spark: SparkSession, location: str):
    """Segment once, write the result with the report columns, and hand reports the
    written table: report filters then reach a Parquet scan instead of being pushed into
    the classification expressions."""
    tables, as_of = _run(spark, location)
    target = workspace(spark, "report-base")
    write_report_base(segment_frame(tables, as_of), target)
    return tables, as_of, read_report_base(spark, target)


# --- inputs and the as-of date ---------------------------------------------------------------

def load_input_tables(spark: SparkSession, location: str) -> DataFrame:
    return table_row_counts(load_tables(spark, location))


def as_of_date(spark: SparkSession, location: str) -> DataFrame:
    tables = load_tables(spark, location)
    return snap.as_of_date_frame(tables.deposit_snapshots, tables.loan_snapshots)


# --- features ------------------------------------------------------------------------------

def deposit_snapshot_accounts(spark, location):
    tables, as_of = _run(spark, location)
    return snap.deposit_snapshot_accounts(tables, as_of)


def loan_snapshot_accounts(spark, location):
    tables, as_of = _run(spark, location)
    return snap.loan_snapshot_accounts(tables, as_of)


def deposit_metrics(spark, location):
    tables, as_of = _run(spark, location)
    return features.deposit_metrics(tables, as_of)


def loan_metrics(spark, location):
    tables, as_of = _run(spark, location)
    return features.loan_metrics(tables, as_of)


def collateral_flag(spark, location):
    tables, as_of = _run(spark, location)
    return features.collateral_flag(tables, as_of)


def product_holdings(spark, location):
    tables, as_of = _run(spark, location)
    return features.product_holdings(tables, as_of)


def product_metrics(spark, location):
    tables, as_of = _run(spark, location)
    return features.product_metrics(tables, as_of)


def tenure_metrics(spark, location):
    tables, as_of = _run(spark, location)
    return features.tenure_metrics(tables, as_of)


def account_activity(spark, location):
    tables, as_of = _run(spark, location)
    return features.account_activity(tables, as_of)


def customer_features(spark, location):
    tables, as_of = _run(spark, location)
    return features.customer_features(tables, as_of)


# --- segmentation --------------------------------------------------------------------------

def _segment_column(name: str):
    def job(spark, location):
        return segment_frame(*_run(spark, location)).select("customer_id", name)
    job.__name__ = name
    job.__doc__ = f"Per customer: {name.replace('_', ' ')}."
    return job


value_segment = _segment_column("value_segment")
relationship_segment = _segment_column("relationship_segment")
product_segment = _segment_column("product_segment")
life_cycle_segment = _segment_column("life_cycle_segment")
risk_flag = _segment_column("risk_flag")
value_flag = _segment_column("value_flag")
risk_segment = _segment_column("risk_segment")
final_segment = _segment_column("final_segmentation_priority")


def segment_customers(spark, location):
    """The flagship: the 45-column segment table at the default as-of date, published as
    that date's partition of a segment table and read back from it."""
    tables, as_of = _run(spark, location)
    target = workspace(spark, "segments")
    publish_segments(segment_frame(tables, as_of).select(*SEGMENT_COLUMNS), target)
    return read_segments(spark, target).filter(F.col("as_of_date").eqNullSafe(snap.date_literal(as_of)))


def customer_worklist_job(spark, location):
    return customer_worklist(segment_base(spark, location)[2].select(*SEGMENT_COLUMNS))


def publish_segments_job(spark, location):
    tables, as_of = _run(spark, location)
    target = workspace(spark, "segments")
    publish_segments(segment_frame(tables, as_of).select(*SEGMENT_COLUMNS), target)
    return read_segments(spark, target)


# --- portfolio -----------------------------------------------------------------------------

def segment_distribution(spark, location):
    return portfolio.segment_distribution(segment_base(spark, location)[2])


def segment_dimension_counts(spark, location):
    return portfolio.segment_dimension_counts(segment_base(spark, location)[2])


def value_risk_matrix(spark, location):
    return portfolio.value_risk_matrix(segment_base(spark, location)[2])


def portfolio_kpis(spark, location):
    tables, as_of, segments = segment_base(spark, location)
    return portfolio.portfolio_kpis(segments, as_of)


def portfolio_cube(spark, location, dimensions=("tier_name", "area", "product_group")):
    tables, as_of = _run(spark, location)
    return portfolio.portfolio_cube(tables, as_of, dimensions)


def branch_rollup_kpis(spark, location):
    tables, as_of, segments = segment_base(spark, location)
    return portfolio.branch_rollup_kpis(segments, tables.branches)


def balance_trend(spark, location):
    return risk.balance_trend(load_tables(spark, location))


def balance_bridge(spark, location, period: str = "quarter"):
    return risk.balance_bridge(load_tables(spark, location), period)


def product_activity_mix(spark, location):
    return portfolio.product_activity_mix(segment_base(spark, location)[2])


def customer_profile(spark, location, ids=PROFILE_IDS, name_fragment=PROFILE_NAME_FRAGMENT):
    return profile.customer_profile(segment_base(spark, location)[2], ids, name_fragment)


def customer_name_search(spark, location, texts=NAME_SEARCHES, slips: int = 1):
    """Build the name index and search it."""
    target = workspace(spark, "name-index")
    name_search.build_name_index(load_tables(spark, location).customers, target)
    return name_search.search_names(spark, target, texts, slips)


def profile_radar(spark, location):
    return profile.profile_radar(segment_base(spark, location)[2])


def rm_portfolio(spark, location):
    return portfolio.rm_portfolio(segment_base(spark, location)[2])


def account_breakdown(spark, location):
    tables, as_of = _run(spark, location)
    return profile.account_breakdown(tables, as_of)


# --- risk ----------------------------------------------------------------------------------

def risk_kpis(spark, location):
    return risk.risk_kpis(segment_base(spark, location)[2])


def at_risk_distribution(spark, location):
    return risk.at_risk_distribution(segment_base(spark, location)[2])


def debt_group_trend(spark, location):
    return risk.debt_group_trend(load_tables(spark, location))


def npl_provision(spark, location):
    tables, as_of = _run(spark, location)
    return risk.npl_provision(tables, as_of)


def npl_ratio_trend(spark, location):
    return risk.npl_ratio_trend(load_tables(spark, location))


def debt_group_transitions(spark, location):
    return risk.debt_group_transitions(load_tables(spark, location))


def loan_vintages(spark, location):
    return risk.loan_vintages(load_tables(spark, location))


def npl_provision_forecast(spark, location):
    return risk.npl_provision_forecast(load_tables(spark, location))


def risk_score_boxplot(spark, location):
    return risk.risk_score_boxplot(segment_base(spark, location)[2])


def risk_score_quartiles_approx(spark, location):
    return risk.risk_score_quartiles_approx(load_tables(spark, location).customers)


def collateral_review_list(spark, location):
    tables, as_of, segments = segment_base(spark, location)
    return risk.collateral_review_list(tables, segments, as_of)


# --- care and cross-sell -------------------------------------------------------------------

def care_triggers(spark, location):
    return care.care_triggers(segment_base(spark, location)[2])


def care_kpis(spark, location):
    return care.care_kpis(segment_base(spark, location)[2])


def activation_score(spark, location):
    return care.activation_score(segment_base(spark, location)[2])


def activation_score_boxplot(spark, location):
    return care.activation_score_boxplot(segment_base(spark, location)[2])


def activation_workload(spark, location):
    return care.activation_workload(segment_base(spark, location)[2])


def balance_decline_ranking(spark, location, k: int = 20):
    return care.balance_decline_ranking(segment_base(spark, location)[2], k)


def deposit_decline_risk(spark, location, cutoff: dt.date = dt.date(2025, 9, 30)):
    return withdrawals.deposit_decline_risk(load_tables(spark, location), cutoff)


def maturity_tracker(spark, location, horizon_days: int = 365):
    tables, as_of, segments = segment_base(spark, location)
    return care.maturity_tracker(tables, segments, as_of, horizon_days)


def maturity_contact_list(spark, location, horizon_days: int = 90):
    tables, as_of, segments = segment_base(spark, location)
    return care.maturity_contact_list(tables, segments, as_of, horizon_days)


def _known_holdings(tables, as_of):
    return cross_sell.known_holdings(features.product_holdings(tables, as_of), tables.customers)


def cross_sell_targets(spark, location):
    tables, as_of, segments = segment_base(spark, location)
    return care.cross_sell_targets(segments, features.product_holdings(tables, as_of), tables.products)


def cross_sell_matrix(spark, location):
    tables, as_of = _run(spark, location)
    return cross_sell.cross_sell_matrix(_known_holdings(tables, as_of))


def cross_sell_white_space(spark, location):
    tables, as_of = _run(spark, location)
    return cross_sell.cross_sell_white_space(_known_holdings(tables, as_of))


def next_best_product(spark, location, k: int = 3):
    """The best ``k`` offers for each customer."""
    tables, as_of = _run(spark, location)
    flags = segment_frame(tables, as_of).select("customer_id", "risk_flag")
    return cross_sell.next_best_products(_known_holdings(tables, as_of), flags, tables.products, k)


def product_holders(spark, location):
    tables, as_of = _run(spark, location)
    return cross_sell.product_holders(_known_holdings(tables, as_of), tables.products, tables.customers)


# --- data quality --------------------------------------------------------------------------

def input_quality_report(spark, location):
    """The quality report, written as this run date's partition of a report table; the run
    fails when the customer key is null or repeated."""
    report = quality.input_quality_report(load_tables(spark, location))
    target = workspace(spark, "input-quality")
    quality.enforce_quality_gate(report, target, dt.date.today().isoformat())
    return (spark.read.schema("table_name string, check string, violations bigint, run_date date")
            .parquet(target).select("table_name", "check", "violations"))


def quarantine_bad_snapshots(spark, location):
    """Usable snapshot rows go to a curated table and quarantined rows, with their reason,
    to a side table; returns the side table."""
    target = workspace(spark, "quarantine")
    quality.write_quarantine(load_tables(spark, location), f"{target}/curated", f"{target}/quarantined")
    return (spark.read.schema("account_id bigint, snapshot_date date, balance decimal(19,2), "
                              "avg_balance_quarter decimal(19,2), avg_balance_year decimal(19,2), "
                              "debt_group int, loaded_at timestamp, reason string, book string")
            .parquet(f"{target}/quarantined")
            .select("book", "account_id", "snapshot_date", "loaded_at", "reason"))


def late_snapshot_report(spark, location):
    return quality.late_snapshot_report(load_tables(spark, location))


def snapshot_gaps(spark, location):
    return quality.snapshot_gaps(load_tables(spark, location))


def orphan_accounts(spark, location):
    return quality.orphan_accounts(load_tables(spark, location))


def restatement_audit(spark, location):
    return quality.restatement_audit(load_tables(spark, location))


def monthly_active_customers_approx(spark, location):
    return quality.monthly_active_customers_approx(load_tables(spark, location))


def upsert_snapshots(spark, location):
    target = workspace(spark, "curated-snapshots")
    return curation.upsert_snapshots(load_tables(spark, location), target)


# --- history and exports -------------------------------------------------------------------

def _history(spark, location):
    tables = load_tables(spark, location)
    target = workspace(spark, "segment-history")
    history.backfill_segment_history(tables, target)
    return history.read_history(spark, target)


def backfill_segment_history(spark, location):
    return _history(spark, location).select(
        "as_of_date", "customer_id", "final_segmentation_priority", "total_relationship_value")


def customer_segment_history(spark, location, ids=()):
    """The timeline of some customers' segments, or of everybody's."""
    return history.customer_timeline(_history(spark, location), ids)


def refresh_segment_history(spark, location, loaded_to: dt.datetime = dt.datetime(2026, 1, 10)):
    """Build a history from what was loaded by then, refresh it with the rest, and return the changes."""
    tables, target = load_tables(spark, location), workspace(spark, "refreshed-history")
    refresh.build_history(tables, target, loaded_to)
    return refresh.refresh_history(tables, target)


def segment_outcomes(spark, location, months: int = 3):
    tables = load_tables(spark, location)
    snapshots = refresh.usable_snapshots(tables).checkpoint()
    return refresh.segment_outcomes(refresh.history_rows(tables, snapshots, refresh.common_dates(snapshots)).checkpoint(), months)


def segment_migration(spark, location):
    return history.segment_migration(_history(spark, location))


def segment_migration_balances(spark, location):
    return history.segment_migration_balances(_history(spark, location))


def segment_change_feed(spark, location):
    """The change feed at the latest history date, also appended to a change table."""
    full = _history(spark, location)
    latest = full.agg(F.max("as_of_date")).first()[0]
    changes = history.segment_change_feed(full)
    if latest is not None:
        target = workspace(spark, "segment-changes")
        history.publish_change_feed(changes, target, latest)
    return changes


def month_end_segmentation(spark, location):
    """One month-end run, and the segments that it published."""
    target = workspace(spark, "month-end")
    as_of = month_end.month_end_segmentation(load_tables(spark, location), target)
    return month_end.read_month_end(spark, target, month_end.SEGMENTS, as_of).select(
        "as_of_date", "customer_id", "current_deposit_balance", "current_loan_balance", "worst_debt_group", "num_products",
        "life_cycle_segment", "final_segmentation_priority", "final_segmentation")


def report_star_schema(spark, location):
    """The report's dimensions and facts; returns the facts."""
    return star_schema.build_star_schema(load_tables(spark, location), workspace(spark, "star-schema"))


def branch_worklist_export(spark, location):
    tables, as_of, segments = segment_base(spark, location)
    target = f"{workspace(spark, 'branch-worklists')}/as_of_date={as_of}"
    branch_export.export_branch_worklist(segments, tables.branches, target)
    return read_branch_export(spark, target)


# --- streams -------------------------------------------------------------------------------

def _owners(tables, books=("deposit", "loan")):
    return (snap.book_accounts(tables)
            .filter(F.col("book").isin(*books) & F.col("account_id").isNotNull())
            .join(tables.customers.select("customer_id"), "customer_id", "left_semi")
            .select("book", "account_id", "customer_id").distinct())


def stream_snapshot_totals(spark, location):
    state = workspace(spark, "stream-totals")
    streams.run_snapshot_stream(spark, f"{location}/deposit_snapshots.parquet",
                                f"{location}/loan_snapshots.parquet", state,
                                hooks=[streams.refresh_totals])
    return streams.read_totals(spark, state)


def stream_customer_positions(spark, location):
    tables = load_tables(spark, location)
    state = workspace(spark, "stream-positions")
    streams.run_snapshot_stream(spark, f"{location}/deposit_snapshots.parquet",
                                f"{location}/loan_snapshots.parquet", state,
                                hooks=[streams.position_hook(_owners(tables))])
    return streams.read_positions(spark, state)


def stream_debt_group_alerts(spark, location):
    tables = load_tables(spark, location)
    loan_owners = (tables.loan_accounts.filter(F.col("account_id").isNotNull()
                                               & F.col("customer_id").isNotNull())
                   .select("account_id", "customer_id").distinct())
    state = workspace(spark, "stream-alerts")
    streams.run_snapshot_stream(spark, None, f"{location}/loan_snapshots.parquet", state,
                                hooks=[streams.alert_hook(loan_owners)])
    return streams.read_alerts(spark, state)
