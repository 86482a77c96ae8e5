"""Declared schemas of the seven portfolio input tables.

Every column is nullable so that dirty extracts load as they are; the checks in
:mod:`ledgerlens.operators.quality` count the dirt instead of the loader dropping it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("tier_code", T.StringType()),
    T.StructField("tier_name", T.StringType()),
    T.StructField("tier_type", T.StringType()),
    T.StructField("customer_class", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("risk_score", T.IntegerType()),
    T.StructField("branch", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("relationship_manager", T.StringType()),
])

BRANCHES = T.StructType([
    T.StructField("branch_code", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_code", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("book", T.StringType()),
])

DEPOSIT_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_code", T.LongType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("close_date", T.DateType()),
    T.StructField("maturity_date", T.DateType()),
])

LOAN_ACCOUNTS = T.StructType(
    DEPOSIT_ACCOUNTS.fields + [T.StructField("first_disbursement_date", T.DateType())]
)

DEPOSIT_SNAPSHOTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("balance", MONEY),
    T.StructField("avg_balance_quarter", MONEY),
    T.StructField("avg_balance_year", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

LOAN_SNAPSHOTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("balance", MONEY),
    T.StructField("avg_balance_quarter", MONEY),
    T.StructField("avg_balance_year", MONEY),
    T.StructField("debt_group", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "branches": BRANCHES,
    "products": PRODUCTS,
    "deposit_accounts": DEPOSIT_ACCOUNTS,
    "loan_accounts": LOAN_ACCOUNTS,
    "deposit_snapshots": DEPOSIT_SNAPSHOTS,
    "loan_snapshots": LOAN_SNAPSHOTS,
}

# Identifier columns are only compared, never computed with, so they may arrive as
# integers or as strings; the loader casts them to the declared identifier type.
IDENTIFIER_COLUMNS = frozenset({"customer_id", "account_id", "product_code"})
