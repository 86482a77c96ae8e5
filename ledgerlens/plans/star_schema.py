"""The report's star schema: one fact table of account balances at every month end, and customer,
branch and product dimensions.

Each dimension has one row per key and a member for unknown keys, so a report that joins facts with
dimensions neither loses nor doubles a balance. The tables are checked after they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.snapshots import book_accounts, book_snapshots, current_versions
from ledgerlens.sources.sinks import gathered_by, write_date_partitions
from ledgerlens.sources.tables import PortfolioTables

UNKNOWN_ID, UNKNOWN_BRANCH = -1, "UNKNOWN"
#: Dimension tables and their keys.
DIMENSIONS = {"dim_customer": "customer_id", "dim_branch": "branch_code", "dim_product": "product_code"}
FACT_COLUMNS = ("book", "account_id", "snapshot_date", "customer_id", "product_code", "branch_code", "balance", "debt_group")


class StarSchemaError(RuntimeError):
    """A dimension repeats a key, or lacks one that the facts use."""


def _with_unknown(dimension: DataFrame, key: str, unknown: int | str) -> DataFrame:
    member = dimension.sparkSession.range(1).select(*[
        F.lit(unknown if field.name == key else None).cast(field.dataType).alias(field.name) for field in dimension.schema])
    return dimension.where(F.col(key).isNotNull()).unionByName(member)


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Customers with single spaces in all texts and one spelling of each status, such as ``Active``."""
    texts = [field.name for field in customers.schema if field.dataType.simpleString() == "string" and field.name != "customer_id"]
    clean = {name: F.trim(F.regexp_replace(name, r"[\s\u00A0]+", " ")) for name in texts}
    return _with_unknown(customers.withColumns(clean).withColumn("status", F.initcap("status")), "customer_id", UNKNOWN_ID)


def account_links(tables: PortfolioTables) -> DataFrame:
    """``(book, account_id, customer_id, product_code, branch_code)`` for each account: its owner and
    product if all its rows agree and the master tables have them, else the unknown members."""
    def only(column: str) -> Column:
        return F.when(F.min(column) == F.max(column), F.max(column)).alias(column)

    accounts = book_accounts(tables).where(F.col("account_id").isNotNull()).groupBy("book", "account_id").agg(
        only("customer_id"), only("product_code"))
    branches = tables.branches.select(F.col("branch_code").alias("branch"), "branch_code")
    customers = tables.customers.select("customer_id", "branch").join(branches, "branch", "left").select(
        "customer_id", F.coalesce("branch_code", F.lit(UNKNOWN_BRANCH)).alias("branch_code"))
    products = tables.products.select("product_code", F.lit(True).alias("listed"))
    linked = accounts.join(customers, "customer_id", "left").join(products, "product_code", "left")
    unknown = F.lit(UNKNOWN_ID)
    return linked.select(
        "book", "account_id",
        F.when(F.col("branch_code").isNotNull(), F.col("customer_id")).otherwise(unknown).alias("customer_id"),
        F.when(F.col("listed"), F.col("product_code")).otherwise(unknown).alias("product_code"),
        F.coalesce("branch_code", F.lit(UNKNOWN_BRANCH)).alias("branch_code"))


def balance_facts(tables: PortfolioTables) -> DataFrame:
    """One row per book, account and month end, from its current snapshot version."""
    current = current_versions(book_snapshots(tables), values=("balance", "debt_group"))
    keys = {"customer_id": UNKNOWN_ID, "product_code": UNKNOWN_ID, "branch_code": UNKNOWN_BRANCH}
    return current.join(account_links(tables), ["book", "account_id"], "left").withColumns(
        {key: F.coalesce(key, F.lit(unknown)) for key, unknown in keys.items()}).select(*FACT_COLUMNS)


def check_star_schema(spark: SparkSession, target: str) -> None:
    """Fail unless every dimension key is there once and every key of the facts is found."""
    facts = spark.read.parquet(f"{target}/fact_balance")
    for name, key in DIMENSIONS.items():
        keys = spark.read.parquet(f"{target}/{name}").select(key)
        if not keys.groupBy(key).count().where("count > 1").isEmpty():
            raise StarSchemaError(f"{name} repeats a {key}")
        if not facts.select(key).distinct().join(keys, key, "left_anti").isEmpty():
            raise StarSchemaError(f"{name} lacks a {key} of the facts")


def build_star_schema(tables: PortfolioTables, target: str) -> DataFrame:
    """Write the dimensions and ``fact_balance`` (partitioned by month end) under ``target``, check
    them and return the facts as written."""
    spark = tables.customers.sparkSession
    dimensions = {
        "dim_customer": customer_dimension(tables.customers),
        "dim_branch": _with_unknown(tables.branches, "branch_code", UNKNOWN_BRANCH),
        "dim_product": _with_unknown(tables.products, "product_code", UNKNOWN_ID)}
    for name, dimension in dimensions.items():
        dimension.write.mode("overwrite").parquet(f"{target}/{name}")
    write_date_partitions(gathered_by(balance_facts(tables), "snapshot_date"), f"{target}/fact_balance", "snapshot_date")
    check_star_schema(spark, target)
    return spark.read.parquet(f"{target}/fact_balance").select(*FACT_COLUMNS)
