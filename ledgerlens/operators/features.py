"""Per-customer features at an as-of date.

Everything here derives from one frame, the *account positions*: both account books in one
union with a ``book`` column, aggregated to account keys ``(customer_id, book, account_id)``
and left-joined once to the as-of balance facts on ``(book, account_id)``. Both sides are
aggregated before the join and combined on the map side: repeated snapshot rows are summed
per account, and repeated account rows, as well as all rows without an account id, collapse
per key, so neither a hot account nor the null account id can overload one task.

The keys then roll up to customers with plain sums and conditional counts (no distinct
counts, so no row-multiplying ``Expand``), combined on the map side, so a customer that owns
a large share of all accounts does not overload one task either.

For several dates at once, what moves is the account, not the account at each date. An account's
snapshot rows and a customer's accounts are then combined where they meet, except those of customers
with very many accounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions.columns import ratio
from ledgerlens.operators.snapshots import book_accounts, book_snapshots, date_literal
from ledgerlens.sources.tables import PortfolioTables

MONEY_SUM = "decimal(29,2)"
MONEY_TOTAL = "decimal(30,2)"
FACTS = ("f_balance", "f_quarter", "f_year", "f_debt_group", "f_rows")
#: Customers with more account rows than this are summed in several tasks.
MOST_ACCOUNTS = 100_000


def as_of_facts(snapshots: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Per ``(book, account_id)``: the sums of the three balances (null as 0), the worst
    debt group (null as 0) and the number of snapshot rows on ``as_of``."""
    return (snapshots
            .filter(F.col("snapshot_date") == date_literal(as_of))
            .groupBy("book", "account_id")
            .agg(F.sum(F.coalesce("balance", F.lit(0))).alias("f_balance"),
                 F.sum(F.coalesce("avg_balance_quarter", F.lit(0))).alias("f_quarter"),
                 F.sum(F.coalesce("avg_balance_year", F.lit(0))).alias("f_year"),
                 F.max(F.coalesce("debt_group", F.lit(0))).alias("f_debt_group"),
                 F.count(F.lit(1)).alias("f_rows")))


def as_of_facts_by_date(snapshots: DataFrame, dates: list[dt.date]) -> DataFrame:
    """:func:`as_of_facts` for several as-of dates at once: per ``(book, account_id)`` a map
    ``facts`` from each date that has rows to its facts."""
    by_date = (snapshots
               .filter(F.col("snapshot_date").isin(*dates) & F.col("account_id").isNotNull())
               .select("book", "account_id", "snapshot_date", "balance", "avg_balance_quarter", "avg_balance_year", "debt_group")
               .groupBy("book", "account_id", "snapshot_date")
               .agg(F.sum(F.coalesce("balance", F.lit(0))).alias("f_balance"),
                    F.sum(F.coalesce("avg_balance_quarter", F.lit(0))).alias("f_quarter"),
                    F.sum(F.coalesce("avg_balance_year", F.lit(0))).alias("f_year"),
                    F.max(F.coalesce("debt_group", F.lit(0))).alias("f_debt_group"),
                    F.count(F.lit(1)).alias("f_rows")))
    return by_date.groupBy("book", "account_id").agg(F.map_from_entries(F.collect_list(
        F.struct("snapshot_date", F.struct(*FACTS)))).alias("facts"))


def _date_keys(df: DataFrame) -> list[str]:
    """``as_of_date`` when the frame carries several as-of dates, else nothing."""
    return ["as_of_date"] if "as_of_date" in df.columns else []


def _as_of_column(df: DataFrame, as_of: dt.date | None) -> Column:
    return F.col("as_of_date") if _date_keys(df) else date_literal(as_of)


def _with_facts_of_days(accounts: DataFrame) -> DataFrame:
    """Each account once for each of its ``days``, with the facts of that day."""
    day = accounts.withColumn("as_of_date", F.explode("days")).withColumn("fact", F.try_element_at("facts", "as_of_date"))
    return day.select("*", *[F.col("fact").getField(name).alias(name) for name in FACTS]).drop("days", "facts", "fact")


def _null_facts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "f_balance": F.lit(None).cast(MONEY_SUM), "f_quarter": F.lit(None).cast(MONEY_SUM),
        "f_year": F.lit(None).cast(MONEY_SUM), "f_debt_group": F.lit(None).cast("int"),
        "f_rows": F.lit(None).cast("bigint")})


def account_keys(accounts: DataFrame, facts: DataFrame | None, as_of: dt.date | None,
                 config: SegmentationConfig = DEFAULT_CONFIG, accounts_once: bool = False) -> DataFrame:
    """The account positions: one row per ``(customer_id, book, account_id)`` with its as-of
    facts; null account ids form one key per customer and book.

    Account rows are aggregated to keys first, combined on the map side, so repeated rows
    and all rows without an account id collapse before any shuffle. Only keys with an
    account id can pair with facts; keys without one are spread over the join's tasks by a
    salted key, so they never gather in a single null-key task. A key's balances are its account's
    fact sums times its number of rows: every account row pairs with every fact row. With
    ``accounts_once`` they count once, however often the account is listed.
    """
    return _positions(_paired_accounts(accounts, facts, config), as_of, config, accounts_once)


def _paired_accounts(accounts: DataFrame, facts: DataFrame | None, config: SegmentationConfig) -> DataFrame:
    """One row per account key with its facts, of one date or as the map of several."""
    days = [c for c in accounts.columns if c == "days"]
    with_groups = "product_groups" in accounts.columns
    code = F.col("product_code")
    close = F.col("close_date")
    secured_code = code.isNotNull() & ~code.isin(*config.unsecured_loan_codes)
    rows = accounts.groupBy("customer_id", "book", "account_id", *days).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(secured_code, 1).otherwise(0)).alias("secured_code"),
        F.min(F.coalesce("first_disbursement_date", "open_date")).alias("start_date"),
        F.max(close.isNull()).alias("open_ended"),
        F.collect_set(close).alias("close_dates"),
        # The key's product codes; at most one per account row.
        F.sort_array(F.collect_set(code)).alias("all_codes"),
        *([F.sort_array(F.array_distinct(F.flatten(F.collect_set("product_groups")))).alias("all_groups")]
          if with_groups else []))
    if facts is None:
        return _null_facts(rows)
    # Keys without an account id never pair. They join on a key spread by customer hash, so they do
    # not gather in one join task, and lose what they may meet there.
    spread = F.coalesce(F.col("account_id"), -1 - F.pmod(F.xxhash64("customer_id"), F.lit(1 << 20)))
    paired = rows.withColumn("_join_id", spread).join(
        facts.withColumnRenamed("account_id", "_join_id"), ["book", "_join_id"], "left").drop("_join_id")
    return paired.withColumns({
        c: F.when(F.col("account_id").isNotNull(), F.col(c)) for c in facts.columns if c not in ("book", "account_id")})


def _positions(paired: DataFrame, as_of: dt.date | None, config: SegmentationConfig, accounts_once: bool) -> DataFrame:
    """The account positions at ``as_of``, or at each row's ``as_of_date``."""
    a, dates = _as_of_column(paired, as_of), _date_keys(paired)
    recent_start = F.date_sub(a, config.recent_closure_days)
    with_groups = "all_groups" in paired.columns
    reporting = F.col("f_rows").isNotNull()
    n = F.lit(1) if accounts_once else F.col("rows")
    no_codes = F.array().cast(paired.schema["all_codes"].dataType)
    return paired.select(
        *dates, "customer_id", "book", "account_id",
        (F.col("f_balance") * n).alias("balance"),
        (F.col("f_quarter") * n).alias("quarter"),
        (F.col("f_year") * n).alias("year"),
        F.when(reporting, 1).otherwise(0).alias("reporting"),
        F.col("f_debt_group").alias("debt_group"),
        F.when(reporting, F.col("secured_code")).alias("secured"),
        "start_date",
        F.when(F.col("open_ended") | F.exists("close_dates", lambda d: d > a), 1).otherwise(0).alias("active"),
        F.when(F.exists("close_dates", lambda d: (d > recent_start) & (d <= a)), 1).otherwise(0).alias("closed_recently"),
        F.when(reporting, F.col("all_codes")).otherwise(no_codes).alias("codes"),
        *([F.when(reporting, F.col("all_groups")).otherwise(F.array().cast("array<string>")).alias("groups")]
          if with_groups else []))


def _in_book(book: str, col: str | Column) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.col("book") == book, col)


def customer_rollup(keys: DataFrame) -> DataFrame:
    """Per customer id (null included): balances, account counts, worst debt group,
    collateral, first start date and activity, from the account keys."""
    reporting = F.col("reporting") == 1
    return keys.groupBy(*_date_keys(keys), "customer_id").agg(
        F.sum(_in_book("deposit", "balance")).alias("current_deposit_balance"),
        F.sum(_in_book("deposit", "quarter")).alias("avg_deposit_balance_90d"),
        F.sum(_in_book("deposit", "year")).alias("avg_deposit_balance_365d"),
        F.sum(_in_book("loan", "balance")).alias("current_loan_balance"),
        F.sum(_in_book("loan", "quarter")).alias("avg_loan_balance_90d"),
        F.sum(_in_book("loan", "year")).alias("avg_loan_balance_365d"),
        F.count(_in_book("deposit", F.when(reporting, 1))).alias("num_deposit_accounts"),
        F.count(_in_book("loan", F.when(reporting, 1))).alias("num_loan_accounts"),
        F.count(_in_book("loan", F.col("account_id"))).alias("num_historical_loan_accounts"),
        F.max(_in_book("loan", F.coalesce("debt_group", F.lit(0)))).alias("worst_debt_group"),
        F.max(_in_book("loan", "secured")).alias("has_collateral_loan"),
        F.min("start_date").alias("first_relationship_date"),
        F.count(F.when(F.col("active") == 1, 1)).alias("num_active_accounts"),
        F.count(F.when(F.col("closed_recently") == 1, 1)).alias("num_closed_accounts_90d"),
        # Distinct code sets of the customer's keys: bounded by the product catalogue, not
        # by the number of accounts, and merged on the map side.
        F.collect_set(F.when(reporting, F.struct(*[c for c in ("codes", "groups") if c in keys.columns]))).alias("held"),
    )


def customer_rollup_by_date(accounts: DataFrame, facts: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                            accounts_once: bool = False, crowded: Collection = ()) -> DataFrame:
    """:func:`customer_rollup` at each date in the array ``days`` of ``accounts``. Accounts move to
    their facts and then to their owner once, not once per date. The customers in ``crowded`` have
    too many accounts for one task; theirs are combined before they move."""
    def rollup(paired: DataFrame) -> DataFrame:
        return customer_rollup(_positions(_with_facts_of_days(paired), None, config, accounts_once))

    paired, apart = _paired_accounts(accounts, facts, config), F.col("customer_id").isin(list(crowded))
    if not crowded:
        return rollup(paired.repartition("customer_id"))
    return rollup(paired.where(~apart).repartition("customer_id")).unionByName(rollup(paired.where(apart)))


def crowded_customers(accounts: DataFrame) -> list:
    """The few customers with more than ``MOST_ACCOUNTS`` account rows."""
    counts = accounts.groupBy("customer_id").count().where(F.col("count") > MOST_ACCOUNTS)
    return [row["customer_id"] for row in counts.collect()]


def product_holdings_from(keys: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_code) over reporting account rows with a product code,
    taken from the account keys so the inputs are scanned only once."""
    return (keys.select(*_date_keys(keys), "customer_id", F.explode("codes").alias("product_code"))
            .distinct())


def product_metrics_from(holdings: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: distinct products and distinct non-null product groups. A code missing
    from the catalogue adds a product but no group."""
    return (with_product_groups(holdings, products)
            .groupBy(*_date_keys(holdings), "customer_id")
            .agg(F.count(F.lit(1)).alias("num_products"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("product_groups")))).cast("bigint")
                 .alias("num_product_group")))


def with_product_groups(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Accounts with ``product_groups``, the distinct non-null groups of their product code in
    the catalogue; null if it has none. Repeated codes never repeat an account."""
    groups = products.groupBy("product_code").agg(F.collect_set("product_group").alias("product_groups"))
    return accounts.join(groups, "product_code", "left")


# --- the individual feature queries ------------------------------------------------------

def _keys(tables: PortfolioTables, as_of, books=("deposit", "loan"), with_facts=True,
          config: SegmentationConfig = DEFAULT_CONFIG):
    accounts = book_accounts(tables).filter(F.col("book").isin(*books))
    facts = None
    if with_facts:
        facts = as_of_facts(book_snapshots(tables).filter(F.col("book").isin(*books)), as_of)
    return account_keys(accounts, facts, as_of, config)


def _money(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(MONEY_SUM).alias(col)


def deposit_metrics(tables: PortfolioTables, as_of: dt.date | None,
                    config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    rollup = customer_rollup(_keys(tables, as_of, ("deposit",), config=config))
    return rollup.select("customer_id", _money("current_deposit_balance"),
                         _money("avg_deposit_balance_90d"), _money("avg_deposit_balance_365d"),
                         "num_deposit_accounts")


def loan_metrics(tables: PortfolioTables, as_of: dt.date | None,
                 config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    rollup = customer_rollup(_keys(tables, as_of, ("loan",), config=config))
    return rollup.select("customer_id", _money("current_loan_balance"),
                         _money("avg_loan_balance_90d"), _money("avg_loan_balance_365d"),
                         "num_loan_accounts", "num_historical_loan_accounts",
                         F.coalesce("worst_debt_group", F.lit(0)).alias("worst_debt_group"))


def collateral_flag(tables: PortfolioTables, as_of: dt.date | None,
                    config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    rollup = customer_rollup(_keys(tables, as_of, ("loan",), config=config))
    return (rollup.filter(F.col("has_collateral_loan").isNotNull())
            .select("customer_id", F.col("has_collateral_loan").cast("int")))


def product_holdings(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    return product_holdings_from(_keys(tables, as_of))


def product_metrics(tables: PortfolioTables, as_of: dt.date | None) -> DataFrame:
    return product_metrics_from(product_holdings(tables, as_of), tables.products)


def tenure_metrics(tables: PortfolioTables, as_of: dt.date | None,
                   config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    rollup = customer_rollup(_keys(tables, as_of, with_facts=False, config=config))
    return (rollup.filter(F.col("first_relationship_date").isNotNull())
            .select("customer_id", "first_relationship_date",
                    F.datediff(date_literal(as_of), "first_relationship_date")
                    .alias("relationship_tenure_days")))


def account_activity(tables: PortfolioTables, as_of: dt.date | None,
                     config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    rollup = customer_rollup(_keys(tables, as_of, with_facts=False, config=config))
    return rollup.select("customer_id", "num_active_accounts", "num_closed_accounts_90d")


# --- position and trend ratios -------------------------------------------------------------

def position_ratio_columns(d: Column, l: Column) -> dict[str, Column]:
    """Total value T = D + L, net position D - L, and the balance ratio |D - L| / T and the
    deposit and loan shares D / T and L / T, each 0 unless T is above 0."""
    t = (d + l).cast(MONEY_TOTAL)
    return {
        "total_relationship_value": t,
        "net_position": (d - l).cast(MONEY_TOTAL),
        "balance_ratio": ratio(F.abs(d - l), t, F.lit(0.0)),
        "deposit_share": ratio(d, t, F.lit(0.0)),
        "loan_share": ratio(l, t, F.lit(0.0)),
    }


def trend_ratio_columns(deposit_90d: Column, deposit_365d: Column,
                        loan_90d: Column, loan_365d: Column) -> dict[str, Column]:
    """Quarter average over year average for deposits, for loans and for both together;
    null unless the divisor is above 0."""
    return {
        "deposit_trend_ratio": ratio(deposit_90d, deposit_365d),
        "loan_trend_ratio": ratio(loan_90d, loan_365d),
        "relationship_trend_ratio": ratio(deposit_90d + loan_90d, deposit_365d + loan_365d),
    }


def position_ratios(features: DataFrame) -> DataFrame:
    """Add the position columns to a frame with current deposit and loan balances."""
    return features.withColumns(position_ratio_columns(
        F.col("current_deposit_balance"), F.col("current_loan_balance")))


def trend_ratios(features: DataFrame) -> DataFrame:
    """Add the three trend ratios to a frame with the quarter and year averages."""
    return features.withColumns(trend_ratio_columns(
        F.col("avg_deposit_balance_90d"), F.col("avg_deposit_balance_365d"),
        F.col("avg_loan_balance_90d"), F.col("avg_loan_balance_365d")))


# --- the feature table ---------------------------------------------------------------------

FEATURE_COLUMNS = (
    "customer_id", "risk_score", "current_deposit_balance", "avg_deposit_balance_90d",
    "avg_deposit_balance_365d", "current_loan_balance", "avg_loan_balance_90d",
    "avg_loan_balance_365d", "worst_debt_group", "num_deposit_accounts", "num_loan_accounts",
    "have_borrowed", "num_products", "num_product_group", "first_relationship_date",
    "relationship_tenure_days", "num_active_accounts", "num_closed_accounts_90d",
    "has_collateral_loan", "total_relationship_value", "net_position", "balance_ratio",
    "deposit_share", "loan_share", "deposit_trend_ratio", "loan_trend_ratio",
    "relationship_trend_ratio",
)


def customer_feature_frame(tables: PortfolioTables, as_of: dt.date | None,
                           config: SegmentationConfig = DEFAULT_CONFIG,
                           dates: list[dt.date] | None = None, accounts_once: bool = False,
                           scope: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """Every ``customers`` row with all its customer columns and the feature columns.

    Customers without accounts get zero sums, counts and flags; their first relationship
    date stays null and their tenure is 0. Accounts of owners missing from ``customers``
    fall out at the left join.

    With ``dates`` the frame holds one row per customer and date (column ``as_of_date``), all from
    one job. Accounts and customers are moved once, not once per date: they are repeated for the
    dates where they meet their facts. ``scope`` ``(as_of_date, customer_id)`` restricts the result
    to some customers at each date. ``snapshots`` of both books replace those of ``tables``.
    """
    # Accounts without an owner belong to no row of the result.
    accounts = with_product_groups(book_accounts(tables).where(F.col("customer_id").isNotNull()), tables.products)
    customers = tables.customers
    if dates:
        crowded = crowded_customers(book_accounts(tables).where(F.col("customer_id").isNotNull()))
        if scope is None:
            days = F.array(*map(date_literal, dates))
            accounts, customers = accounts.withColumn("days", days), customers.withColumn("days", days)
        else:
            days = scope.where(F.col("as_of_date").isin(dates)).groupBy("customer_id").agg(
                F.sort_array(F.collect_set("as_of_date")).alias("days"))
            accounts, customers = accounts.join(days, "customer_id"), customers.join(days, "customer_id")
        if snapshots is None:
            snapshots = book_snapshots(tables).repartition("book", "account_id")
        facts = as_of_facts_by_date(snapshots, dates)
        rollup = customer_rollup_by_date(accounts, facts, config, accounts_once, crowded)
    else:
        facts = as_of_facts(book_snapshots(tables) if snapshots is None else snapshots, as_of)
        rollup = customer_rollup(account_keys(accounts, facts, as_of, config, accounts_once))
    rollup = rollup.withColumns({
        "num_products": F.size(F.array_distinct(F.flatten("held.codes"))).cast("bigint"),
        "num_product_group": F.size(F.array_distinct(F.flatten("held.groups"))).cast("bigint"),
    }).drop("held")
    joined = customers.join(rollup, "customer_id", "left")
    if dates:
        # A customer with accounts has a row for each day by now, and one without accounts a single row.
        joined = joined.withColumn("as_of_date", F.explode(
            F.when(F.col("as_of_date").isNull(), F.col("days")).otherwise(F.array("as_of_date")))).drop("days")
    a = _as_of_column(joined, as_of)
    zero = F.lit(0)
    money = {c: F.coalesce(F.col(c), zero).cast(MONEY_SUM) for c in (
        "current_deposit_balance", "avg_deposit_balance_90d", "avg_deposit_balance_365d",
        "current_loan_balance", "avg_loan_balance_90d", "avg_loan_balance_365d")}
    counts = {c: F.coalesce(F.col(c), zero).cast("bigint") for c in (
        "num_deposit_accounts", "num_loan_accounts", "num_historical_loan_accounts",
        "num_products", "num_product_group", "num_active_accounts", "num_closed_accounts_90d")}
    d, l = money["current_deposit_balance"], money["current_loan_balance"]
    derived = {
        **money,
        **counts,
        "worst_debt_group": F.coalesce("worst_debt_group", zero).cast("int"),
        "has_collateral_loan": F.coalesce("has_collateral_loan", zero).cast("int"),
        "relationship_tenure_days": F.coalesce(
            F.datediff(a, "first_relationship_date"), zero).cast("int"),
        "have_borrowed": F.when(counts["num_loan_accounts"] > 0, 1).otherwise(0),
        **position_ratio_columns(d, l),
        **trend_ratio_columns(money["avg_deposit_balance_90d"], money["avg_deposit_balance_365d"],
                              money["avg_loan_balance_90d"], money["avg_loan_balance_365d"]),
    }
    # One projection for all derived columns keeps plan analysis to a single pass.
    return joined.select(*[c for c in joined.columns if c not in derived],
                         *[expr.alias(name) for name, expr in derived.items()])


def customer_features(tables: PortfolioTables, as_of: dt.date | None,
                      config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    return customer_feature_frame(tables, as_of, config).select(*FEATURE_COLUMNS)
