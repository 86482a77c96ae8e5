"""Risk and book-trend reports: at-risk figures, debt-group trends, provisioning, roll
rates, score distributions and the monthly balance trend.

Trend reports work on *current versions* of snapshot rows (latest load per account and
date), aggregate per date first, and only then apply windows, which therefore run over one
row per month end rather than over accounts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions import labels as L
from ledgerlens.functions.stats import boxplot
from ledgerlens.operators.features import as_of_facts
from ledgerlens.operators.segments import final_label_expr
from ledgerlens.operators.snapshots import (
    book_snapshots, current_versions, date_literal, loan_snapshot_accounts)
from ledgerlens.sources.tables import PortfolioTables

TOTAL_MONEY = "decimal(38,2)"
NPL_GROUPS = (3, 4, 5)


def risk_kpis(segments: DataFrame) -> DataFrame:
    """At-risk customers and loans, those needing provision and those with collateral."""
    p = F.col("final_segmentation_priority")
    at_risk = p.isin(*L.AT_RISK_PRIORITIES)
    provision = p == 1
    collateral = at_risk & (F.col("has_collateral_loan") == 1)
    loans = F.col("current_loan_balance")

    def money(cond):
        return F.coalesce(F.sum(F.when(cond, loans)), F.lit(0)).cast(TOTAL_MONEY)

    return segments.agg(
        F.count(F.when(at_risk, 1)).alias("at_risk_customers"),
        money(at_risk).alias("at_risk_loan_balance"),
        F.count(F.when(provision, 1)).alias("provision_customers"),
        money(provision).alias("provision_loan_balance"),
        F.count(F.when(collateral, 1)).alias("collateral_customers"),
        money(collateral).alias("collateral_loan_balance"))


def at_risk_distribution(segments: DataFrame) -> DataFrame:
    """Customers, loans and share of the at-risk total for each risk priority 1-5."""
    counts = (segments.filter(F.col("final_segmentation_priority").isin(*L.AT_RISK_PRIORITIES))
              .groupBy(F.col("final_segmentation_priority").alias("priority"))
              .agg(F.count(F.lit(1)).alias("customers"),
                   F.sum("current_loan_balance").alias("loan")))
    grid = segments.sparkSession.range(1, len(L.AT_RISK_PRIORITIES) + 1).select(
        F.col("id").cast("int").alias("priority"))
    out = grid.join(F.broadcast(counts), "priority", "left").select(
        "priority", final_label_expr("priority").alias("label"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("loan", F.lit(0)).cast(TOTAL_MONEY).alias("loan_balance"))
    total = F.sum("customers").over(Window.partitionBy())
    return out.withColumn("share", F.when(total > 0, F.col("customers") / total))


LOAN_VALUES = ("balance", "debt_group")


def current_loan_rows(tables: PortfolioTables) -> DataFrame:
    """Current versions of loan snapshot rows (balance and debt group), one per
    (account_id, snapshot_date)."""
    return current_versions(book_snapshots(tables).filter(F.col("book") == "loan"),
                            values=LOAN_VALUES)


def _owners(accounts: DataFrame) -> DataFrame:
    return (accounts.filter(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
            .select("account_id", "customer_id").distinct())


def debt_group_trend(tables: PortfolioTables) -> DataFrame:
    """Customers and loans by each customer's worst debt group, per loan month end."""
    per_customer = (current_loan_rows(tables).join(_owners(tables.loan_accounts), "account_id")
                    .groupBy("snapshot_date", "customer_id")
                    .agg(F.max(F.coalesce("debt_group", F.lit(0))).alias("worst_debt_group"),
                         F.sum(F.coalesce("balance", F.lit(0))).alias("balance")))
    return per_customer.groupBy("snapshot_date", "worst_debt_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("balance").cast(TOTAL_MONEY).alias("loan_balance"))


def _rate_column(rates: dict[int, float]):
    if not rates:
        return F.lit(None).cast("double"), F.lit(None).cast("decimal(10,4)")
    exact = {group: Decimal(str(rate)) for group, rate in rates.items()}
    scale = max(2, *(-rate.normalize().as_tuple().exponent for rate in exact.values()))
    kind = f"decimal({scale + max(len(str(int(rate))) for rate in exact.values())},{scale})"
    pairs_d, pairs_x = [], []
    for group, rate in sorted(rates.items()):
        pairs_d += [F.lit(group), F.lit(float(rate))]
        pairs_x += [F.lit(group), F.lit(exact[group]).cast(kind)]
    return (F.element_at(F.create_map(*pairs_d), F.col("debt_group")),
            F.element_at(F.create_map(*pairs_x), F.col("debt_group")))


def npl_provision(tables: PortfolioTables, as_of: dt.date | None,
                  rates: dict[int, float] | None = None) -> DataFrame:
    """Exposure and provision per debt group at ``as_of``, with the non-performing share."""
    rates = DEFAULT_CONFIG.provision_rates if rates is None else rates
    at_date = book_snapshots(tables).filter(
        (F.col("book") == "loan") & (F.col("snapshot_date") == date_literal(as_of)))
    current = current_versions(at_date, values=LOAN_VALUES)
    groups = current.groupBy("debt_group").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.coalesce("balance", F.lit(0))).cast("decimal(29,2)").alias("exposure"))
    rate, rate_exact = _rate_column(rates)
    everything = Window.partitionBy()
    total = F.sum("exposure").over(everything)
    npl = F.sum(F.when(F.col("debt_group").isin(*NPL_GROUPS), F.col("exposure"))).over(everything)
    return groups.select(
        "debt_group", "accounts", "exposure", rate.alias("rate"),
        F.round(F.col("exposure") * rate_exact, 2).cast("decimal(29,2)").alias("provision"),
        F.when(total != 0, F.col("exposure").cast("double") / total.cast("double")).alias("exposure_share"),
        F.when(total != 0, F.coalesce(npl, F.lit(0)).cast("double") / total.cast("double")).alias("npl_share"))


def npl_ratio_trend(tables: PortfolioTables) -> DataFrame:
    """Non-performing exposure and its share of the loan book at every loan month end."""
    npl = F.col("debt_group").isin(*NPL_GROUPS)
    per_date = current_loan_rows(tables).groupBy("snapshot_date").agg(
        F.sum(F.coalesce("balance", F.lit(0))).cast("decimal(29,2)").alias("exposure"),
        F.coalesce(F.sum(F.when(npl, F.coalesce("balance", F.lit(0)))), F.lit(0))
        .cast("decimal(29,2)").alias("npl_exposure"),
        F.count(F.when(npl, 1)).alias("npl_accounts"))
    return per_date.select(
        "snapshot_date", "exposure", "npl_exposure",
        F.when(F.col("exposure") != 0, F.col("npl_exposure").cast("double")
               / F.col("exposure").cast("double")).alias("npl_ratio"),
        "npl_accounts")


def _previous_dates(dates: DataFrame) -> DataFrame:
    """(snapshot_date, previous_date) for consecutive distinct dates; one row per date, so
    the window runs over the list of month ends only."""
    return dates.select("snapshot_date").distinct().select(
        "snapshot_date",
        F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date")
    ).filter(F.col("previous_date").isNotNull())


def debt_group_transitions(tables: PortfolioTables) -> DataFrame:
    """Loan accounts and balances moving between debt groups from one month end to the next."""
    current = current_loan_rows(tables).select(
        "account_id", "snapshot_date", F.coalesce("debt_group", F.lit(0)).alias("grp"), "balance")
    steps = _previous_dates(tables.loan_snapshots)
    now = current.join(steps, "snapshot_date")
    before = current.select("account_id", F.col("snapshot_date").alias("previous_date"),
                            F.col("grp").alias("from_group"))
    moved = now.join(before, ["account_id", "previous_date"])
    return moved.groupBy("snapshot_date", "from_group", F.col("grp").alias("to_group")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.coalesce("balance", F.lit(0))).cast("decimal(29,2)").alias("balance"))


def npl_provision_forecast(tables: PortfolioTables, months: int = 12,
                           rates: dict[int, float] | None = None) -> DataFrame:
    """Forecast exposure and provision per debt group for the next ``months`` month ends.

    A roll-rate (Markov chain) model: the probability of moving from group i to group j in
    one month is the share of accounts in i that were in j a month later, pooled over the
    whole history; accounts that stop reporting are repaid and leave the book. A group that no
    earlier month end had keeps its exposure. The latest month
    end's exposure per group is rolled forward one month at a time. Every step is a join of
    the (at most 6-row) exposure vector with the (at most 36-row) transition table, and
    each step's vector is checkpointed so later steps do not recompute the chain.
    """
    rates = DEFAULT_CONFIG.provision_rates if rates is None else rates
    current = current_loan_rows(tables).select(
        "account_id", "snapshot_date", F.coalesce("debt_group", F.lit(0)).alias("grp"), "balance")
    steps = _previous_dates(tables.loan_snapshots)
    now = current.join(F.broadcast(steps), "snapshot_date").select(
        "account_id", "previous_date", F.col("grp").alias("to_group"))
    before = current.join(F.broadcast(steps.select(F.col("previous_date").alias("snapshot_date"))
                                      .distinct()), "snapshot_date").select(
        "account_id", F.col("snapshot_date").alias("previous_date"), F.col("grp").alias("from_group"))
    pairs = before.join(now, ["account_id", "previous_date"], "left")
    counts = pairs.groupBy("from_group", "to_group").agg(F.count(F.lit(1)).alias("n"))
    matrix = (counts.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("from_group")))
              .select("from_group", "to_group", "p").checkpoint())
    latest = current.agg(F.max("snapshot_date")).first()[0]
    vector = (current.filter(F.col("snapshot_date") == date_literal(latest))
              .groupBy(F.col("grp").alias("debt_group"))
              .agg(F.sum(F.coalesce("balance", F.lit(0))).cast("double").alias("exposure")))
    rate, _ = _rate_column(rates)
    horizons = []
    for month in range(1, months + 1):
        # Leavers have no next group; a group without history stays as it is.
        seen = F.col("from_group").isNotNull()
        vector = (vector.join(F.broadcast(matrix), vector["debt_group"] == matrix["from_group"], "left")
                  .select(F.when(seen, F.col("to_group")).otherwise(F.col("debt_group")).alias("debt_group"),
                          (F.col("exposure") * F.when(seen, F.col("p")).otherwise(1.0)).alias("exposure"))
                  .filter(F.col("debt_group").isNotNull())
                  .groupBy("debt_group").agg(F.sum("exposure").alias("exposure"))
                  .checkpoint(eager=True))
        horizons.append(vector.withColumn("months_ahead", F.lit(month)))
    out = horizons[0]
    for frame in horizons[1:]:
        out = out.unionByName(frame)
    return out.select(
        "months_ahead",
        F.last_day(F.add_months(date_literal(latest), F.col("months_ahead"))).alias("forecast_date"),
        "debt_group",
        F.round("exposure", 2).cast("decimal(29,2)").alias("exposure"),
        rate.alias("rate"),
        F.round(F.col("exposure") * rate, 2).cast("decimal(29,2)").alias("provision"))


def risk_score_boxplot(segments: DataFrame) -> DataFrame:
    """Box-and-whisker statistics of credit scores per customer tier."""
    return boxplot(segments, "tier_name", "risk_score")


def risk_score_quartiles_approx(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quartiles per tier with a mergeable quantile sketch.

    With ``accuracy`` 10,000 the rank error is at most 1/10,000 of the tier size, well
    inside a 1% rank tolerance, and each estimate is one of the tier's scores.
    """
    scored = customers.filter(F.col("risk_score").isNotNull())
    q = F.percentile_approx("risk_score", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("tier_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "tier_name", "n",
        F.col("q")[0].cast("int").alias("q1_approx"),
        F.col("q")[1].cast("int").alias("median_approx"),
        F.col("q")[2].cast("int").alias("q3_approx"))


def collateral_review_list(tables: PortfolioTables, segments: DataFrame, as_of: dt.date | None,
                           config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secured reporting loans of priority-3 customers, with product group and balance."""
    borrowers = segments.filter(F.col("final_segmentation_priority") == 3).select("customer_id")
    loans = (loan_snapshot_accounts(tables, as_of)
             .filter(F.col("product_code").isNotNull()
                     & ~F.col("product_code").isin(*config.unsecured_loan_codes))
             .join(borrowers, "customer_id", "left_semi")
             .groupBy("customer_id", "account_id").agg(F.max("product_code").alias("product_code")))
    facts = (as_of_facts(book_snapshots(tables).filter(F.col("book") == "loan"), as_of)
             .select("account_id", "f_balance"))
    catalogue = tables.products.select("product_code", "product_group")
    return (loans.join(facts, "account_id", "left").join(catalogue, "product_code", "left")
            .select("customer_id", "account_id", "product_code", "product_group",
                    F.coalesce("f_balance", F.lit(0)).cast("decimal(29,2)").alias("balance")))


def balance_trend(tables: PortfolioTables) -> DataFrame:
    """Deposit and loan totals on each book's last month end of every calendar month, their
    gap and where the gap changes sign. Balances are never added across dates."""
    per_date = (current_versions(book_snapshots(tables), values=("balance",))
                .groupBy("book", "snapshot_date")
                .agg(F.sum(F.coalesce("balance", F.lit(0))).alias("total")))
    per_month = per_date.groupBy(F.trunc("snapshot_date", "month").alias("month")).agg(*[
        F.max(F.when(F.col("book") == book, F.struct("snapshot_date", "total"))).alias(book)
        for book in L.BOOKS])
    out = per_month.select(
        "month",
        F.col("deposit.snapshot_date").alias("deposit_date"),
        F.col("deposit.total").cast("decimal(29,2)").alias("deposit_balance"),
        F.col("loan.snapshot_date").alias("loan_date"),
        F.col("loan.total").cast("decimal(29,2)").alias("loan_balance"),
    ).withColumn("gap", (F.col("deposit_balance") - F.col("loan_balance")).cast("decimal(30,2)"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    previous_gap = F.last("gap", ignorenulls=True).over(earlier)
    sign_change = (F.when(F.col("gap").isNull(), F.lit(False))
                   .when(previous_gap.isNull(), F.lit(None).cast("boolean"))
                   .otherwise(F.signum("gap") * F.signum(previous_gap) < 0))
    return out.withColumn("sign_change", sign_change)


def balance_bridge(tables: PortfolioTables, period: str = "quarter") -> DataFrame:
    """Each book's closing balance by month, quarter or year, and what changed since the period
    before: accounts that are new or gone, and increases and decreases of the others.

    The closing dates are read first (one row per book and period), so only those dates' snapshots
    are scanned. An account's balance at one closing date is also what the next one compares with;
    both are brought together per account without a join of the snapshots with themselves.
    """
    snapshots = book_snapshots(tables)
    closings = snapshots.groupBy("book", F.trunc("snapshot_date", period).alias("period_start")).agg(
        F.max("snapshot_date").alias("snapshot_date"))
    order = Window.partitionBy("book").orderBy("period_start")
    closings = closings.withColumns({
        "next_period": F.lead("period_start").over(order), "is_first": F.row_number().over(order) == 1})
    spark, known = closings.sparkSession, closings.collect()
    dates = F.broadcast(spark.createDataFrame(known, closings.schema))
    at_closings = snapshots.where(F.col("snapshot_date").isin([row["snapshot_date"] for row in known]))
    # One shuffle by account serves the current versions and the comparison.
    current = current_versions(at_closings.repartition("book", "account_id"), values=("balance",)).join(dates, ["book", "snapshot_date"])
    balance, nothing = F.coalesce("balance", F.lit(0)).cast("decimal(19,2)"), F.lit(None).cast("decimal(19,2)")
    sides = F.array(*[F.struct(F.col(start).alias("period_start"), now.alias("now"), before.alias("before")) for start, now, before in (
        ("period_start", balance, nothing), ("next_period", nothing, balance))])
    accounts = current.select("book", "account_id", F.inline(sides)).where(F.col("period_start").isNotNull()).groupBy(
        "book", "account_id", "period_start").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(29,2)")

    sums = accounts.groupBy("book", "period_start").agg(
        total(before).alias("opening_balance"), total(F.when(before.isNull(), now)).alias("new_accounts"),
        total(F.when(now.isNull(), -before)).alias("departed_accounts"), total(F.when(now > before, now - before)).alias("increases"),
        total(F.when(now < before, now - before)).alias("decreases"), total(now).alias("closing_balance"))
    both = Window.partitionBy("period_start")
    closing = {book: F.sum(F.when(F.col("book") == book, F.col("closing_balance"))).over(both) for book in L.BOOKS}
    return sums.join(dates, ["book", "period_start"]).select(
        "book", "period_start", F.col("snapshot_date").alias("closing_date"),
        *[F.when(~F.col("is_first"), F.col(c)).alias(c)
          for c in ("opening_balance", "new_accounts", "departed_accounts", "increases", "decreases")],
        "closing_balance", (closing["deposit"] - closing["loan"]).cast("decimal(30,2)").alias("gap"))


def loan_vintages(tables: PortfolioTables) -> DataFrame:
    """Loans by the month of their first payout and by month end: how many there are, and how much
    of their balance is non-performing. Loans without a known start form the null vintage."""
    starts = tables.loan_accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.trunc(F.min(F.coalesce("first_disbursement_date", "open_date")), "month").alias("vintage"))
    npl, balance = F.col("debt_group").isin(*NPL_GROUPS), F.coalesce("balance", F.lit(0))
    sums = current_loan_rows(tables).join(starts, "account_id", "left").groupBy("vintage", "snapshot_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(balance).cast("decimal(29,2)").alias("exposure"),
        F.count(F.when(npl, 1)).alias("npl_accounts"),
        F.coalesce(F.sum(F.when(npl, balance)), F.lit(0)).cast("decimal(29,2)").alias("npl_exposure"))
    months = 12 * (F.year("snapshot_date") - F.year("vintage")) + F.month("snapshot_date") - F.month("vintage")
    share = F.col("npl_exposure").cast("double") / F.col("exposure").cast("double")
    return sums.select("vintage", "snapshot_date", months.cast("int").alias("months_on_book"), "accounts", "exposure",
                       "npl_accounts", "npl_exposure", F.when(F.col("exposure") != 0, share).alias("npl_ratio"))
