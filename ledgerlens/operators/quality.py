"""Input data-quality checks, quarantine of bad snapshot rows, load lateness, coverage gaps,
orphans and restatements.

The snapshot checks shuffle the snapshot table once: rows are hash-partitioned on
``account_id`` and every later grouping (by full row, by row values, by key) and the
orphan lookup include ``account_id`` in their keys, so Spark reuses that partitioning
instead of shuffling the large table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.snapshots import book_accounts, book_snapshots
from ledgerlens.sources.tables import PortfolioTables

ACCOUNT_CHECKS = ("null_account_id", "null_customer_id", "repeated_row", "orphan_customer",
                  "unknown_product", "close_before_open")
SNAPSHOT_CHECKS = ("repeated_row", "repeated_key", "restated", "orphan_account",
                   "null_balance", "late")
#: Snapshot rows that one task of the snapshot checks holds, about.
ROWS_PER_TASK = 500_000


def late_condition() -> Column:
    """Loaded at or after midnight starting the second day after the snapshot date."""
    return F.col("loaded_at") >= F.date_add("snapshot_date", 2).cast("timestamp")


def _checks(table: str, **counts: Column) -> list[Column]:
    return [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check"),
                     F.coalesce(value, F.lit(0)).cast("bigint").alias("violations"))
            for name, value in counts.items()]


def _long(table: str, aggregated: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return aggregated.select(F.explode(F.array(*_checks(table, **{n: F.col(n) for n in names})))
                             .alias("c")).select("c.*")


def customer_checks(customers: DataFrame) -> DataFrame:
    per_id = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_id.agg(
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))).alias("null_key"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("n") - 1)).alias("repeated_key"))
    return _long("customers", agg, ("null_key", "repeated_key"))


def account_checks(table: str, accounts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    # Stored, so that the join shuffles both sides anew and Spark can split a hot customer.
    known_customers = customers.select("customer_id").distinct().withColumn("_known_customer", F.lit(1)).checkpoint()
    known_products = products.select("product_code").distinct().withColumn("_known_product", F.lit(1))
    rows = accounts.groupBy(*accounts.columns).agg(F.count(F.lit(1)).alias("n"))
    flagged = (rows.join(known_customers, "customer_id", "left")
               .join(known_products, "product_code", "left"))
    n = F.col("n")
    agg = flagged.agg(
        F.sum(F.when(F.col("account_id").isNull(), n)).alias("null_account_id"),
        F.sum(F.when(F.col("customer_id").isNull(), n)).alias("null_customer_id"),
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(F.col("customer_id").isNotNull() & F.col("_known_customer").isNull(), n))
        .alias("orphan_customer"),
        F.sum(F.when(F.col("product_code").isNotNull() & F.col("_known_product").isNull(), n))
        .alias("unknown_product"),
        F.sum(F.when(F.col("close_date") < F.col("open_date"), n)).alias("close_before_open"))
    return _long(table, agg, ACCOUNT_CHECKS)


def snapshot_checks(table: str, snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    values = [c for c in ("balance", "avg_balance_quarter", "avg_balance_year", "debt_group")
              if c in snapshots.columns]
    flagged = snapshots.withColumns({
        "_null_balance": F.col("balance").isNull().cast("int"),
        "_late": late_condition().cast("int")})
    # A task holds its rows in three groupings at once, so the tasks grow in number, not in size.
    by_account = flagged.repartition(snapshots.count() // ROWS_PER_TASK + 1, "account_id")
    rows = by_account.groupBy(*snapshots.columns).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_null_balance").alias("nb"), F.sum("_late").alias("lt"))
    versions = rows.groupBy("account_id", "snapshot_date", *values).agg(
        F.sum("n").alias("n"), F.sum("nb").alias("nb"), F.sum("lt").alias("lt"),
        F.count(F.lit(1)).alias("distinct_rows"))
    keys = versions.groupBy("account_id", "snapshot_date").agg(
        F.sum("n").alias("n"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("versions"), F.sum("nb").alias("nb"), F.sum("lt").alias("lt"))
    known = accounts.filter(F.col("account_id").isNotNull()).select("account_id").distinct() \
        .withColumn("_known", F.lit(1))
    keyed = keys.join(known, "account_id", "left")
    n = F.col("n")
    agg = keyed.agg(
        F.sum(n - F.col("distinct_rows")).alias("repeated_row"),
        F.sum(n - 1).alias("repeated_key"),
        F.sum(F.when(F.col("versions") > 1, n)).alias("restated"),
        F.sum(F.when(F.col("_known").isNull(), n)).alias("orphan_account"),
        F.sum("nb").alias("null_balance"),
        F.sum("lt").alias("late"))
    return _long(table, agg, SNAPSHOT_CHECKS)


def input_quality_report(tables: PortfolioTables) -> DataFrame:
    """Offending row counts per input table and check (26 rows, zeros included)."""
    parts = [
        customer_checks(tables.customers),
        account_checks("deposit_accounts", tables.deposit_accounts, tables.customers, tables.products),
        account_checks("loan_accounts", tables.loan_accounts, tables.customers, tables.products),
        snapshot_checks("deposit_snapshots", tables.deposit_snapshots, tables.deposit_accounts),
        snapshot_checks("loan_snapshots", tables.loan_snapshots, tables.loan_accounts),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class InputQualityError(RuntimeError):
    """The customer master has null or repeated keys, so segments would be wrong."""


def enforce_quality_gate(report: DataFrame, target: str | None = None,
                         run_date: str | None = None) -> DataFrame:
    """Optionally write ``report`` as the ``run_date`` partition of ``target``, then fail
    the run if the customer key is null or repeated. Returns the report."""
    if target is not None:
        from ledgerlens.sources.sinks import write_date_partitions
        write_date_partitions(report.withColumn("run_date", F.lit(run_date).cast("date")),
                              target, "run_date")
        report = report.sparkSession.read.schema(report.schema).parquet(f"{target}/run_date={run_date}")
    bad = (report.filter((F.col("table_name") == "customers") & (F.col("violations") > 0))
           .collect())
    if bad:
        raise InputQualityError(", ".join(f"{r['check']}={r['violations']}" for r in bad))
    return report


def classify_snapshot_rows(tables: PortfolioTables) -> DataFrame:
    """Both snapshot tables with book and ``reason``: the first failed check among
    orphan_account, not_month_end and null_balance, or null for a usable row."""
    known = (book_accounts(tables).filter(F.col("account_id").isNotNull())
             .select("book", "account_id").distinct().withColumn("_known", F.lit(1)))
    rows = book_snapshots(tables).join(known, ["book", "account_id"], "left")
    reason = (F.when(F.col("_known").isNull(), "orphan_account")
              .when(F.col("snapshot_date") != F.last_day("snapshot_date"), "not_month_end")
              .when(F.col("balance").isNull(), "null_balance"))
    return rows.withColumn("reason", reason).drop("_known")


def quarantine_bad_snapshots(tables: PortfolioTables) -> DataFrame:
    """Quarantined snapshot rows with their reason, every copy of a repeated row kept."""
    return (classify_snapshot_rows(tables).filter(F.col("reason").isNotNull())
            .select("book", "account_id", "snapshot_date", "loaded_at", "reason"))


def write_quarantine(tables: PortfolioTables, curated_target: str, quarantine_target: str) -> None:
    """Write usable rows to the curated snapshot table and quarantined rows (with reason) to
    the side table, both partitioned by book. Overwrites, so a rerun gives the same tables."""
    rows = classify_snapshot_rows(tables)
    (rows.filter(F.col("reason").isNull()).drop("reason")
     .write.mode("overwrite").partitionBy("book").parquet(curated_target))
    (rows.filter(F.col("reason").isNotNull())
     .write.mode("overwrite").partitionBy("book").parquet(quarantine_target))


def late_snapshot_report(tables: PortfolioTables) -> DataFrame:
    """Rows, late rows and the latest load per book and month end."""
    return (book_snapshots(tables).groupBy("book", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late_condition(), 1)).alias("late_rows"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("book", "snapshot_date", "rows", "late_rows",
                    F.datediff(F.to_date("last_loaded_at"), "snapshot_date").alias("max_delay_days"),
                    "last_loaded_at"))


def snapshot_gaps(tables: PortfolioTables) -> DataFrame:
    """Open accounts with no snapshot row of their book on one of the book's month ends.

    Each book's month ends form one small array (one row per book, broadcast); every account
    row keeps the dates it is open on and explodes them, which avoids joining accounts with
    dates on a range condition. Expected (book, account, date) keys are then anti-joined
    with the reported keys.
    """
    snapshots = book_snapshots(tables)
    dates = snapshots.groupBy("book").agg(
        F.collect_set("snapshot_date").alias("dates"))
    accounts = book_accounts(tables).filter(
        F.col("account_id").isNotNull() & F.col("open_date").isNotNull())
    expected = (accounts.join(F.broadcast(dates), "book")
                .select("book", "account_id", "customer_id", F.explode(F.filter(
                    "dates", lambda d: (F.col("open_date") <= d)
                    & (F.col("close_date").isNull() | (F.col("close_date") > d)))).alias("snapshot_date"))
                .groupBy("book", "account_id", "snapshot_date")
                .agg(F.max("customer_id").alias("customer_id")))
    reported = snapshots.select("book", "account_id", "snapshot_date")
    return expected.join(reported, ["book", "account_id", "snapshot_date"], "left_anti")


def orphan_accounts(tables: PortfolioTables) -> DataFrame:
    """Distinct (book, account, owner) whose owner is missing from the customer master."""
    return (book_accounts(tables).filter(F.col("customer_id").isNotNull())
            .select("book", "account_id", "customer_id")
            .join(tables.customers.select("customer_id"), "customer_id", "left_anti")
            .select("book", "account_id", "customer_id").distinct())


def restatement_audit(tables: PortfolioTables) -> DataFrame:
    """Keys (book, account, month end) delivered with more than one balance, with the
    first and the final delivery."""
    neg_load = -F.unix_micros("loaded_at")
    keyed = book_snapshots(tables).groupBy("book", "account_id", "snapshot_date").agg(
        (F.countDistinct("balance") + F.max(F.col("balance").isNull().cast("int"))).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct(neg_load.alias("k"), F.col("balance").alias("b"))).alias("first"),
        F.max(F.struct(F.col("loaded_at").alias("k"), F.col("balance").alias("b"))).alias("last"))
    return keyed.filter(F.col("versions") > 1).select(
        "book", "account_id", "snapshot_date", F.col("versions").cast("bigint").alias("versions"),
        "first_loaded_at", "last_loaded_at",
        F.col("first.b").alias("first_balance"), F.col("last.b").alias("last_balance"))


def monthly_active_customers_approx(tables: PortfolioTables, rsd: float = 0.01,
                                    exact_below: int = 1000) -> DataFrame:
    """Approximate distinct customers with a positive balance per book and month end.

    A HyperLogLog++ sketch per (book, date) is merged on the map side, so each date's
    customers never meet in one task. Dates whose estimate is under ``exact_below`` are
    recounted exactly (their rows are few by construction), so small counts are exact.
    """
    owners = (book_accounts(tables)
              .filter(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("book", "account_id", "customer_id").distinct())
    positive = (book_snapshots(tables).filter(F.col("balance") > 0)
                .select("book", "account_id", "snapshot_date").distinct())
    rows = positive.join(owners, ["book", "account_id"]).select("book", "snapshot_date", "customer_id")
    approx = rows.groupBy("book", "snapshot_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx")).cache()
    small = approx.filter(F.col("customers_approx") < exact_below).select("book", "snapshot_date")
    exact = (rows.join(small, ["book", "snapshot_date"], "left_semi")
             .groupBy("book", "snapshot_date").agg(F.countDistinct("customer_id").alias("exact")))
    return (approx.join(exact, ["book", "snapshot_date"], "left")
            .select("book", "snapshot_date",
                    F.coalesce("exact", "customers_approx").cast("bigint").alias("customers_approx")))
