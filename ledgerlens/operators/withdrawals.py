"""Early warning of withdrawals: which customers are likely to take out a large part of their
deposits within three months.

The model is a random forest over ratios of each customer's balances and averages. It learns from all
month ends whose outcome was already known at the cut-off date; later snapshots are never read. Its
leaves hold many customers each, so a probability is a share of real past outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio
from ledgerlens.operators.snapshots import current_versions, date_literal
from ledgerlens.sources.tables import PortfolioTables

#: A customer withdraws if deposits fall below this share within so many months.
LEFT_SHARE, MONTHS = 0.85, 3
FEATURES = ("to_quarter", "quarter_to_year", "to_last_month", "to_three_months", "size", "accounts")
#: Customer months that the model learns from, at most. Larger banks are sampled by a hash.
TRAINING_ROWS = 400_000


def monthly_deposits(tables: PortfolioTables, cutoff: dt.date) -> DataFrame:
    """``(customer_id, months)``: known customers' deposits, averages and accounts at each snapshot date
    up to ``cutoff``, as a map by date."""
    current = current_versions(tables.deposit_snapshots.where(F.col("snapshot_date") <= date_literal(cutoff)),
                               ("account_id", "snapshot_date"), ("balance", "avg_balance_quarter", "avg_balance_year"))
    owners = tables.deposit_accounts.join(tables.customers.select("customer_id"), "customer_id", "left_semi").select(
        "account_id", "customer_id").distinct()
    sums = current.join(owners, "account_id").groupBy("customer_id", "snapshot_date").agg(
        *[F.sum(F.coalesce(column, F.lit(0))).cast("decimal(29,2)").alias(name) for name, column in (
            ("balance", "balance"), ("quarter", "avg_balance_quarter"), ("year", "avg_balance_year"))],
        F.count(F.lit(1)).alias("accounts"))
    return sums.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(
        F.struct("snapshot_date", F.struct("balance", "quarter", "year", "accounts")))).alias("months"))


def _at(months: int) -> Column:
    """The customer's figures so many months after ``month_end``."""
    return F.try_element_at("months", F.last_day(F.add_months("month_end", months)))


def customer_months(deposits: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """The features of every customer with deposits at each of ``month_ends``, and whether the
    customer then withdrew (of no meaning where the outcome is not known yet)."""
    rows = deposits.withColumn("month_end", F.explode(F.array(*map(date_literal, month_ends)))).withColumn(
        "now", F.try_element_at("months", F.col("month_end"))).where("now.balance > 0")
    balance, unknown = F.col("now.balance"), F.lit(-1.0)
    later = F.coalesce(_at(MONTHS)["balance"].cast("double"), F.lit(0.0))
    return rows.select(
        "customer_id", "month_end", balance.alias("deposit_balance"),
        ratio(balance, F.col("now.quarter"), unknown).alias("to_quarter"),
        ratio(F.col("now.quarter"), F.col("now.year"), unknown).alias("quarter_to_year"),
        F.coalesce(ratio(balance, _at(-1)["balance"]), unknown).alias("to_last_month"),
        F.coalesce(ratio(balance, _at(-3)["balance"]), unknown).alias("to_three_months"),
        F.log10(balance.cast("double")).alias("size"), F.col("now.accounts").cast("double").alias("accounts"),
        (later < LEFT_SHARE * balance.cast("double")).cast("double").alias("withdrew"))


def deposit_decline_risk(tables: PortfolioTables, cutoff: dt.date, trees: int = 60) -> DataFrame:
    """``(customer_id, deposit_balance, probability)`` of every customer with deposits at ``cutoff``, a
    snapshot date: how likely the deposits are below 85% of that at the third month end after it.

    Without any known outcome of both kinds there is nothing to learn from, and all customers get the
    share of past withdrawals, or 0.
    """
    deposits = monthly_deposits(tables, cutoff).checkpoint()
    dates = deposits.select(F.explode(F.map_keys("months")).alias("day")).distinct()
    known = dates.where(F.last_day(F.add_months("day", MONTHS)) <= date_literal(cutoff)).where(F.col("day") == F.last_day("day"))
    past = sorted(row["day"] for row in known.collect())
    now = customer_months(deposits, [cutoff])
    lessons = customer_months(deposits, past) if past else now.limit(0)
    rows, withdrew = lessons.agg(F.count("*"), F.coalesce(F.sum("withdrew"), F.lit(0.0))).first()
    if not 0 < withdrew < rows:
        return now.select("customer_id", "deposit_balance", F.lit(withdrew / rows if rows else 0.0).alias("probability"))
    taken = F.pmod(F.xxhash64("customer_id", "month_end"), F.lit(rows)) < TRAINING_ROWS
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="withdrew", numTrees=trees, maxDepth=7, minInstancesPerNode=max(10, min(rows, TRAINING_ROWS) // 1000), seed=7)
    model = forest.fit(vectors.transform(lessons.where(taken)))
    return model.transform(vectors.transform(now)).select(
        "customer_id", "deposit_balance", vector_to_array("probability")[1].alias("probability"))
