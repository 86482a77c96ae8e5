"""Customer-level views for relationship managers: 360-degree profiles, the profile radar
and the per-account breakdown."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ledgerlens.operators.features import as_of_facts
from ledgerlens.operators.snapshots import book_accounts, book_snapshots, date_literal
from ledgerlens.sources.tables import PortfolioTables

#: Accounts from which on an owner's rows are kept apart from the others'.
LARGE_OWNER = 200_000

PROFILE_COLUMNS = (
    "customer_id", "customer_name", "tier_name", "age_group", "occupation", "district",
    "relationship_manager", "branch", "department", "risk_score", "current_deposit_balance",
    "current_loan_balance", "deposit_trend_ratio", "loan_trend_ratio",
    "relationship_trend_ratio", "final_segmentation_priority", "final_segmentation",
)

RADAR_AXES = (
    ("deposits", "current_deposit_balance"),
    ("loans", "current_loan_balance"),
    ("products", "num_products"),
    ("tenure", "relationship_tenure_days"),
    ("score", "risk_score"),
)


def fold_text(text: str | None) -> str | None:
    """Composed Unicode, single spaces, trimmed and case-folded; accents are kept."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@pandas_udf(T.StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


def customer_profile(segments: DataFrame, ids: Iterable[int] = (), name_fragment: str | None = None) -> DataFrame:
    """Profiles of customers whose id is in ``ids`` or whose name contains ``name_fragment``
    (compared after :func:`fold_text`). A customer matched both ways appears once."""
    condition = F.col("customer_id").isin(*list(ids)) if ids else F.lit(False)
    fragment = fold_text(name_fragment) if name_fragment else None
    if fragment:
        condition = condition | F.coalesce(
            _fold_names(F.col("customer_name")).contains(fragment), F.lit(False))
    return segments.filter(condition).select(*PROFILE_COLUMNS)


def profile_radar(segments: DataFrame) -> DataFrame:
    """Each customer's five radar axes, min-max scaled over the portfolio.

    The ten extremes are one aggregate row, read back as literals; the scaling is then a
    projection of the customer rows.
    """
    bounds = segments.agg(*[
        agg(F.col(col).cast("double")).alias(f"{fn}_{axis}")
        for axis, col in RADAR_AXES for fn, agg in (("min", F.min), ("max", F.max))
    ]).first()
    rows = []
    for axis, col in RADAR_AXES:
        raw = F.col(col).cast("double")
        lo, hi = bounds[f"min_{axis}"], bounds[f"max_{axis}"]
        if lo is None or hi is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(raw.isNotNull(), F.lit(0.0))
        else:
            scaled = (raw - F.lit(lo)) / F.lit(hi - lo)
        rows.append(F.struct(F.lit(axis).alias("axis"), raw.alias("raw_value"), scaled.alias("scaled")))
    return segments.select("customer_id", F.explode(F.array(*rows)).alias("r")).select(
        "customer_id", "r.axis", "r.raw_value", "r.scaled")


def account_breakdown(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    """One row per account (book, account id) of a known customer, with its as-of balance
    and its share of the customer's total.

    The customer totals come from a grouped sum joined back, not from a window. Owners of more than
    ``LARGE_OWNER`` accounts, of whom there can only be few, get theirs by a broadcast, so their
    accounts stay spread over all tasks.
    """
    a = date_literal(as_of)
    accounts = (book_accounts(tables).filter(F.col("account_id").isNotNull())
                .join(tables.customers.select("customer_id"), "customer_id", "left_semi"))
    per_account = accounts.groupBy("book", "account_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("product_code").alias("product_code"),
        F.max("open_date").alias("open_date"),
        F.when(F.count(F.lit(1)) == F.count("close_date"), F.max("close_date")).alias("close_date"),
        F.max("maturity_date").alias("maturity_date"))
    facts = as_of_facts(book_snapshots(tables), as_of).select("book", "account_id", "f_balance")
    catalogue = tables.products.select("product_code", "product_group")
    rows = (per_account.join(facts, ["book", "account_id"], "left")
            .withColumn("balance", F.coalesce("f_balance", F.lit(0)).cast("decimal(29,2)"))
            .join(catalogue, "product_code", "left")).checkpoint()
    totals = rows.groupBy("customer_id").agg(F.sum("balance").alias("customer_total"), F.count("*").alias("accounts")).checkpoint()
    large = F.broadcast(totals.where(F.col("accounts") > LARGE_OWNER))
    others = rows.join(large, "customer_id", "left_anti").join(totals, "customer_id")
    return rows.join(large, "customer_id").unionByName(others).select(
        "customer_id", "book", "account_id", "product_code", "product_group", "open_date",
        "close_date", "maturity_date", "balance",
        F.when(F.col("customer_total") != 0,
               F.col("balance").cast("double") / F.col("customer_total").cast("double")
               ).alias("share_of_customer"),
        (F.col("close_date").isNull() | (F.col("close_date") > a)).alias("is_active"))
