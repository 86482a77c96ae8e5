"""Portfolio overview reports over the segment table.

Every report aggregates customer rows once (map-side combined) into a result whose size is
bounded by a label list, so the windows that turn counts into shares run over a handful of
rows, never over customers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.operators.segments import final_label_expr
from ledgerlens.operators.features import as_of_facts
from ledgerlens.operators.snapshots import book_accounts, book_snapshots, date_literal
from ledgerlens.sources.tables import PortfolioTables

TOTAL_MONEY = "decimal(38,2)"


def _sum_money(col: str, alias: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(TOTAL_MONEY).alias(alias)


def _share(count_col: str = "customers", over: Window | None = None) -> Column:
    total = F.sum(count_col).over(over if over is not None else Window.partitionBy())
    return F.when(total > 0, F.col(count_col) / total)


def _label_frame(segments: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """A small frame of fixed labels (a report dimension), created in this session."""
    return segments.sparkSession.createDataFrame(rows, schema)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers, share and balances for each of the twenty final segments (all twenty rows,
    empty ones with zero counts and balances)."""
    counts = segments.groupBy(F.col("final_segmentation_priority").alias("priority")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("current_deposit_balance").alias("dep"),
        F.sum("current_loan_balance").alias("loan"))
    priorities = segments.sparkSession.range(1, len(L.FINAL_SEGMENT_LABELS) + 1).select(
        F.col("id").cast("int").alias("priority"))
    out = priorities.join(F.broadcast(counts), "priority", "left").select(
        "priority", final_label_expr("priority").alias("label"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("dep", F.lit(0)).cast(TOTAL_MONEY).alias("deposit_balance"),
        F.coalesce("loan", F.lit(0)).cast(TOTAL_MONEY).alias("loan_balance"))
    return out.withColumn("share", _share()).select(
        "priority", "label", "customers", "share", "deposit_balance", "loan_balance")


def segment_dimension_counts(segments: DataFrame) -> DataFrame:
    """Customer count and share for every label of each classification column."""
    long = segments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("label"))
        for c in L.CLASSIFICATION_COLUMNS])).alias("d")).select("d.dimension", "d.label")
    counts = long.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share", _share(over=Window.partitionBy("dimension")))


def value_risk_matrix(segments: DataFrame) -> DataFrame:
    """Customers and balances for all six (value flag, risk flag) pairs."""
    grid = _label_frame(segments, [(v, r) for v in (L.HIGH_VALUE, L.LOW_VALUE)
                                   for r in (L.HIGH_RISK, L.LOW_RISK, L.NO_RISK_SCORE)],
                        "value_flag string, risk_flag string")
    counts = segments.groupBy("value_flag", "risk_flag").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("current_deposit_balance").alias("dep"),
        F.sum("current_loan_balance").alias("loan"))
    out = grid.join(F.broadcast(counts), ["value_flag", "risk_flag"], "left").select(
        "value_flag", "risk_flag",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("dep", F.lit(0)).cast(TOTAL_MONEY).alias("deposit_balance"),
        F.coalesce("loan", F.lit(0)).cast(TOTAL_MONEY).alias("loan_balance"))
    return out.withColumn("share", _share())


def portfolio_kpis(segments: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Headline figures: customers, active customers and total balances."""
    return segments.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("num_active_accounts") > 0, 1)).alias("active_customers"),
        _sum_money("current_deposit_balance", "deposit_balance"),
        _sum_money("current_loan_balance", "loan_balance"),
        _sum_money("total_relationship_value", "total_value"),
    ).select(date_literal(as_of).alias("as_of_date"), "*")


def _subsets(columns: Sequence[str]) -> list[list[str]]:
    return [list(own) for own in chain.from_iterable(combinations(columns, size) for size in range(len(columns) + 1))]


def portfolio_lines(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    """``(customer_id, product_code, deposit, loan)``: each known customer's as-of balances by product.
    A customer without any has one row with nulls."""
    rows = book_accounts(tables).groupBy("book", "account_id", "customer_id", "product_code").agg(F.count("*").alias("rows"))
    balance = F.col("f_balance") * F.col("rows")
    held = rows.join(as_of_facts(book_snapshots(tables), as_of), ["book", "account_id"]).groupBy("customer_id", "product_code").agg(
        *[F.sum(F.when(F.col("book") == book, balance)).alias(book) for book in L.BOOKS])
    return tables.customers.select("customer_id").join(held, "customer_id", "left")


def portfolio_cube(tables: PortfolioTables, as_of: dt.date | None,
                   dimensions: Sequence[str] = ("tier_name", "area", "product_group")) -> DataFrame:
    """Customers and balances for every combination of values of every subset of ``dimensions``,
    which are columns of customers, branches or products.

    ``grouped_by`` names the subset; other dimensions are null, and null is also a value. A customer
    with several products counts once wherever products are not told apart. Balances are first added
    up per customer for each subset of the product columns, so that counting those rows counts
    customers, and then cubed over the other columns. No distinct count is needed.
    """
    by_product = [c for c in dimensions if c in tables.products.columns and c not in tables.customers.columns + tables.branches.columns]
    by_customer = [c for c in dimensions if c not in by_product]
    branches = tables.branches.select(F.col("branch_code").alias("branch"), *[
        F.col(c).alias(f"_{c}") for c in by_customer if c not in tables.customers.columns])
    open_accounts = book_accounts(tables).where(F.col("close_date").isNull() | (F.col("close_date") > date_literal(as_of)))
    active = open_accounts.select("customer_id").distinct().withColumn("_active", F.lit(1))
    customers = tables.customers.join(branches, "branch", "left").join(active, "customer_id", "left").select(
        "customer_id", "_active", *[F.col(c if c in tables.customers.columns else f"_{c}").alias(c) for c in by_customer])
    lines = customers.join(portfolio_lines(tables, as_of), "customer_id").join(
        tables.products.select("product_code", *[F.col(c).alias(f"_{c}") for c in by_product]), "product_code", "left").select(
        *customers.columns, *[F.col(f"_{c}").alias(c) for c in by_product], *L.BOOKS)
    each = [*customers.columns, *by_product]
    per_customer = lines.groupingSets([[*customers.columns, *own] for own in _subsets(by_product)], *each).agg(
        *[F.sum(book).alias(book) for book in L.BOOKS], *[F.grouping(c).alias(f"_without_{c}") for c in by_product])
    fixed = [*by_product, *[f"_without_{c}" for c in by_product]]
    cube = per_customer.groupingSets([[*fixed, *own] for own in _subsets(by_customer)], *fixed, *by_customer).agg(
        F.count(F.lit(1)).alias("customers"), F.count("_active").alias("active_customers"),
        _sum_money("deposit", "deposit_balance"), _sum_money("loan", "loan_balance"),
        *[F.grouping(c).alias(f"_without_{c}") for c in by_customer])
    return cube.select(
        F.concat_ws(",", *[F.when(F.col(f"_without_{c}") == 0, c) for c in dimensions]).alias("grouped_by"), *dimensions,
        "customers", "active_customers", "deposit_balance", "loan_balance",
        (F.col("deposit_balance") + F.col("loan_balance")).cast(TOTAL_MONEY).alias("total_value"))


def branch_rollup_kpis(segments: DataFrame, branches: DataFrame) -> DataFrame:
    """Customers and balances per (area, branch), with area subtotals and a grand total."""
    areas = branches.select(F.col("branch_code").alias("branch"), "area")
    at_risk = F.col("final_segmentation_priority").isin(*L.AT_RISK_PRIORITIES)
    rolled = (segments.select("branch", "current_deposit_balance", "current_loan_balance",
                              "final_segmentation_priority")
              .join(areas, "branch", "left")
              .rollup("area", "branch")
              .agg(F.grouping_id().alias("gid"),
                   F.count(F.lit(1)).alias("customers"),
                   _sum_money("current_deposit_balance", "deposit_balance"),
                   _sum_money("current_loan_balance", "loan_balance"),
                   F.count(F.when(at_risk, 1)).alias("at_risk_customers")))
    level = F.when(F.col("gid") == 0, "branch").when(F.col("gid") == 1, "area").otherwise("total")
    return rolled.select(level.alias("level"), "area", "branch", "customers",
                         "deposit_balance", "loan_balance", "at_risk_customers")


def product_activity_mix(segments: DataFrame) -> DataFrame:
    """Customer shares by product segment, by activity and by dormancy."""
    activity = F.when(F.col("num_active_accounts") > 0, "active").otherwise("inactive")
    dormancy = F.when(F.col("final_segmentation_priority").isin(*L.DORMANT_PRIORITIES),
                      "dormant").otherwise("not dormant")
    long = segments.select(F.explode(F.array(
        F.struct(F.lit("product_segment").alias("dimension"), F.col("product_segment").alias("label")),
        F.struct(F.lit("activity").alias("dimension"), activity.alias("label")),
        F.struct(F.lit("dormancy").alias("dimension"), dormancy.alias("label")),
    )).alias("d")).select("d.dimension", "d.label")
    counts = long.groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("share", _share(over=Window.partitionBy("dimension")))


def rm_portfolio(segments: DataFrame) -> DataFrame:
    """Each relationship manager's customers, balances and care-action counts."""
    p = F.col("final_segmentation_priority")
    return segments.groupBy("relationship_manager").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum_money("current_deposit_balance", "deposit_balance"),
        _sum_money("current_loan_balance", "loan_balance"),
        F.count(F.when(p.isin(*L.AT_RISK_PRIORITIES), 1)).alias("at_risk"),
        F.count(F.when(p.isin(*L.RETENTION_PRIORITIES), 1)).alias("retention"),
        F.count(F.when(p.isin(*L.CROSS_SELL_PRIORITIES), 1)).alias("cross_sell"),
        F.count(F.when(p.isin(*L.ACTIVATION_PRIORITIES), 1)).alias("activation"),
    )
