"""Snapshot-level operators: the run's as-of date, the two books as one frame, current
versions of restated rows and the accounts that report on a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.tables import PortfolioTables

SNAPSHOT_VALUE_COLUMNS = ("balance", "avg_balance_quarter", "avg_balance_year", "debt_group")


def as_of_date_frame(deposit_snapshots: DataFrame, loan_snapshots: DataFrame) -> DataFrame:
    """One row, one column ``as_of_date``: the earlier of the two books' latest snapshot dates.

    An empty book is left out (``min`` ignores its null maximum); two empty books give null.
    Only the ``snapshot_date`` column is scanned.
    """
    latest = (deposit_snapshots.agg(F.max("snapshot_date").alias("d"))
              .unionByName(loan_snapshots.agg(F.max("snapshot_date").alias("d"))))
    return latest.agg(F.min("d").alias("as_of_date"))


def resolve_as_of(tables: PortfolioTables, as_of: dt.date | str | None = None) -> dt.date | None:
    """The as-of date of a run: the given one, else the date of :func:`as_of_date_frame`.

    The resolved date enters later plans as a literal, so the date filter reaches the
    snapshot scans (and prunes date partitions of partitioned tables).
    """
    if as_of is not None:
        return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return as_of_date_frame(tables.deposit_snapshots, tables.loan_snapshots).first()["as_of_date"]


def date_literal(as_of: dt.date | None) -> Column:
    return F.lit(as_of).cast("date")


def book_snapshots(tables: PortfolioTables) -> DataFrame:
    """Both snapshot tables in one frame with a ``book`` column; deposits have a null debt group."""
    deposits = tables.deposit_snapshots.select(
        F.lit("deposit").alias("book"), "account_id", "snapshot_date", "balance",
        "avg_balance_quarter", "avg_balance_year",
        F.lit(None).cast("int").alias("debt_group"), "loaded_at")
    loans = tables.loan_snapshots.select(
        F.lit("loan").alias("book"), "account_id", "snapshot_date", "balance",
        "avg_balance_quarter", "avg_balance_year", "debt_group", "loaded_at")
    return deposits.unionByName(loans)


def book_accounts(tables: PortfolioTables) -> DataFrame:
    """Both account tables in one frame with a ``book`` column; deposits have a null
    first disbursement date."""
    deposits = tables.deposit_accounts.select(
        F.lit("deposit").alias("book"), "customer_id", "account_id", "product_code",
        "open_date", F.lit(None).cast("date").alias("first_disbursement_date"),
        "close_date", "maturity_date")
    loans = tables.loan_accounts.select(
        F.lit("loan").alias("book"), "customer_id", "account_id", "product_code",
        "open_date", "first_disbursement_date", "close_date", "maturity_date")
    return deposits.unionByName(loans)


def current_versions(snapshots: DataFrame, keys: tuple[str, ...] = ("book", "account_id", "snapshot_date"),
                     values: tuple[str, ...] = SNAPSHOT_VALUE_COLUMNS) -> DataFrame:
    """One row per key: the version with the latest ``loaded_at``; ties go to the larger
    balance with nulls lowest, then to the larger remaining ``values``, so the pick is
    deterministic. Exact repeats and superseded restatements drop out.

    Only ``values`` (plus ``loaded_at``) are carried, so a report that needs the balance
    alone reads only that column. This is a ``max`` over a struct, an aggregate Spark
    combines on the map side before the shuffle on the key.
    """
    rest = [c for c in values if c in snapshots.columns and c != "balance"]
    # Struct order is the pick order: latest load, then larger balance (nulls lowest).
    best = F.max(F.struct("loaded_at", "balance", *rest)).alias("v")
    picked = snapshots.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col("v").getField(c).alias(c)
                                  for c in ("balance", *rest, "loaded_at")])


def snapshot_accounts(accounts: DataFrame, snapshots: DataFrame, as_of: dt.date | None,
                      columns: list[str]) -> DataFrame:
    """Distinct account tuples whose ``account_id`` has a snapshot row at ``as_of``.

    A left-semi join: each account row is kept once however many snapshot rows match, and
    null account ids never match.
    """
    reporting = snapshots.filter(F.col("snapshot_date") == date_literal(as_of)).select("account_id")
    return accounts.join(reporting, on="account_id", how="left_semi").select(*columns).distinct()


def deposit_snapshot_accounts(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    return snapshot_accounts(tables.deposit_accounts, tables.deposit_snapshots, as_of,
                             ["customer_id", "account_id", "product_code", "open_date", "close_date"])


def loan_snapshot_accounts(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    return snapshot_accounts(tables.loan_accounts, tables.loan_snapshots, as_of,
                             ["customer_id", "account_id", "product_code", "open_date",
                              "first_disbursement_date", "close_date"])
