"""Customer-care reports: care triggers and their KPIs, activation scoring and workload,
retention rankings and maturity tracking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.functions.stats import boxplot
from ledgerlens.operators.features import as_of_facts
from ledgerlens.operators.snapshots import book_accounts, book_snapshots, date_literal
from ledgerlens.sources.tables import PortfolioTables

TOTAL_MONEY = "decimal(38,2)"
CARE_ACTIONS = ("retention", "cross_sell", "activation")
CARE_PRIORITIES = L.RETENTION_PRIORITIES + L.CROSS_SELL_PRIORITIES + L.ACTIVATION_PRIORITIES


def care_action_expr(priority: Column | str = "final_segmentation_priority") -> Column:
    p = F.col(priority) if isinstance(priority, str) else priority
    return (F.when(p.isin(*L.RETENTION_PRIORITIES), "retention")
            .when(p.isin(*L.CROSS_SELL_PRIORITIES), "cross_sell")
            .when(p.isin(*L.ACTIVATION_PRIORITIES), "activation"))


def care_triggers(segments: DataFrame) -> DataFrame:
    """One care action per customer in a retention, cross-sell or activation priority."""
    return (segments.filter(F.col("final_segmentation_priority").isin(*CARE_PRIORITIES))
            .withColumn("action", care_action_expr())
            .select("customer_id", "final_segmentation_priority", "action",
                    "relationship_manager", "branch", "department"))


def care_kpis(segments: DataFrame) -> DataFrame:
    """Customers, balances and distinct managers behind each care action (all three rows)."""
    counts = (segments.filter(F.col("final_segmentation_priority").isin(*CARE_PRIORITIES))
              .withColumn("action", care_action_expr())
              .groupBy("action").agg(
                  F.count(F.lit(1)).alias("customers"),
                  F.sum("current_deposit_balance").alias("dep"),
                  F.sum("current_loan_balance").alias("loan"),
                  F.countDistinct("relationship_manager").alias("managers")))
    actions = segments.sparkSession.createDataFrame([(a,) for a in CARE_ACTIONS], "action string")
    return actions.join(F.broadcast(counts), "action", "left").select(
        "action",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("dep", F.lit(0)).cast(TOTAL_MONEY).alias("deposit_balance"),
        F.coalesce("loan", F.lit(0)).cast(TOTAL_MONEY).alias("loan_balance"),
        F.coalesce("managers", F.lit(0)).cast("bigint").alias("managers"))


def activation_scores(segments: DataFrame) -> DataFrame:
    """Activation score 0-100 of passive (11) and dormant (18) customers, with the columns
    the activation reports need."""
    tenure_points = F.least(F.lit(50), F.floor(F.col("relationship_tenure_days") / 73))
    account_points = 10 * F.least(F.col("num_active_accounts"), F.lit(3))
    risk_points = F.when(F.col("risk_flag") == L.LOW_RISK, 20).otherwise(0)
    return (segments.filter(F.col("final_segmentation_priority").isin(*L.ACTIVATION_PRIORITIES))
            .select("customer_id", "final_segmentation_priority", "department",
                    (tenure_points + account_points + risk_points).cast("int").alias("activation_score"),
                    "num_active_accounts"))


def activation_score(segments: DataFrame) -> DataFrame:
    return activation_scores(segments).drop("num_active_accounts")


def activation_score_boxplot(segments: DataFrame) -> DataFrame:
    """Box-and-whisker statistics of activation scores per department."""
    return boxplot(activation_scores(segments), "department", "activation_score")


def activation_workload(segments: DataFrame) -> DataFrame:
    """Customers and active accounts to activate per department, with share and rank.
    The window runs over one row per department."""
    per_department = activation_scores(segments).groupBy("department").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("num_active_accounts").cast("bigint").alias("active_accounts"))
    everything = Window.partitionBy()
    return per_department.select(
        "department", "customers", "active_accounts",
        (F.col("customers") / F.sum("customers").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("customers"))).cast("int").alias("rank"))


def balance_decline_ranking(segments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` high-value customers whose deposit trend fell furthest below 1.

    A top-k: Spark keeps the best ``k`` rows per task and merges them, so no full sort runs.
    """
    top = (segments.filter((F.col("value_flag") == L.HIGH_VALUE)
                           & (F.col("deposit_trend_ratio") < 1))
           .select("customer_id", "customer_name", "current_deposit_balance", "deposit_trend_ratio")
           .orderBy(F.col("deposit_trend_ratio").asc(), F.col("customer_id").asc())
           .limit(k))
    order = Window.orderBy(F.col("deposit_trend_ratio").asc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "customer_id", "customer_name",
        "current_deposit_balance", "deposit_trend_ratio",
        ((F.col("deposit_trend_ratio") - 1) * 100).alias("decline_pct"))


def maturing_accounts(tables: PortfolioTables, as_of: dt.date | None, horizon_days: int) -> DataFrame:
    """Active accounts of known customers maturing in ``(as_of, as_of + horizon]``.

    An account is one (book, account id) whose rows all name the same known customer; it
    is active if some row is open at ``as_of``; its maturity is the latest maturity date of
    its rows; its balance is the sum of its snapshot rows at ``as_of``.
    """
    a = date_literal(as_of)
    close = F.col("close_date")
    accounts = (book_accounts(tables).filter(F.col("account_id").isNotNull())
                .groupBy("book", "account_id").agg(
                    F.min("customer_id").alias("customer_id"),
                    F.max("customer_id").alias("max_customer"),
                    F.count(F.lit(1)).alias("rows"),
                    F.count("customer_id").alias("owned_rows"),
                    F.max(F.when(close.isNull() | (close > a), 1).otherwise(0)).alias("active"),
                    F.max("maturity_date").alias("maturity_date")))
    maturing = accounts.filter(
        (F.col("customer_id") == F.col("max_customer")) & (F.col("rows") == F.col("owned_rows"))
        & (F.col("active") == 1)
        & (F.col("maturity_date") > a) & (F.col("maturity_date") <= F.date_add(a, horizon_days)))
    maturing = maturing.join(tables.customers.select("customer_id"), "customer_id", "left_semi")
    facts = as_of_facts(book_snapshots(tables), as_of).select("book", "account_id", "f_balance")
    return (maturing.join(facts, ["book", "account_id"], "left")
            .select("customer_id", "book", "account_id", "maturity_date",
                    F.coalesce("f_balance", F.lit(0)).cast("decimal(29,2)").alias("balance")))


def maturity_tracker(tables: PortfolioTables, segments: DataFrame, as_of: dt.date | None,
                     horizon_days: int = 365) -> DataFrame:
    """Maturing active accounts and balances by month, book and retention need."""
    owners = segments.select("customer_id", (F.col("final_segmentation_priority")
                                             .isin(*L.RETENTION_PRIORITIES)).alias("needs_retention"))
    return (maturing_accounts(tables, as_of, horizon_days).join(owners, "customer_id")
            .groupBy(F.trunc("maturity_date", "month").alias("maturity_month"), "book",
                     "needs_retention")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("balance").cast(TOTAL_MONEY).alias("balance")))


def maturity_contact_list(tables: PortfolioTables, segments: DataFrame, as_of: dt.date | None,
                          horizon_days: int = 90) -> DataFrame:
    """High-value customers' maturing active accounts, for contact before maturity."""
    owners = segments.filter(F.col("value_flag") == L.HIGH_VALUE).select(
        "customer_id", "relationship_manager", "final_segmentation_priority")
    return (maturing_accounts(tables, as_of, horizon_days).join(owners, "customer_id")
            .select("customer_id", "relationship_manager", "book", "account_id", "maturity_date",
                    F.datediff("maturity_date", date_literal(as_of)).alias("days_to_maturity"),
                    "balance", "final_segmentation_priority"))


def cross_sell_targets(segments: DataFrame, holdings: DataFrame, products: DataFrame) -> DataFrame:
    """For each cross-sell customer, the catalogue product groups not yet held.

    The catalogue's groups (bounded by the product dimension) become one literal array; each
    customer's held groups are a set of at most that size; the gaps are an ``array_except``
    exploded per customer, with no join between customers and the catalogue.
    """
    catalogue = (products.filter(F.col("product_group").isNotNull())
                 .groupBy("product_group")
                 .agg(F.when(F.countDistinct("book") == 1, F.max("book"))
                      .otherwise("mixed").alias("book")))
    # The catalogue is a bounded dimension: its group names are read once as a literal.
    all_groups = sorted(r[0] for r in catalogue.select("product_group").collect())
    targets = segments.filter(F.col("final_segmentation_priority").isin(*L.CROSS_SELL_PRIORITIES)
                              ).select("customer_id")
    group_of = products.select("product_code", "product_group")
    held = (holdings.join(group_of, "product_code")
            .filter(F.col("product_group").isNotNull())
            .groupBy("customer_id").agg(F.collect_set("product_group").alias("held")))
    catalogue_groups = F.array(*[F.lit(g) for g in all_groups]).cast("array<string>")
    gaps = (targets.join(held, "customer_id", "left")
            .select("customer_id", F.explode(F.array_except(
                catalogue_groups, F.coalesce("held", F.array().cast("array<string>")))).alias("product_group")))
    return gaps.join(F.broadcast(catalogue), "product_group").select("customer_id", "product_group", "book")
