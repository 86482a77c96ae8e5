"""Laws and hand-worked cases of the cube, the balance bridge, loan vintages, product offers, the star
schema, the month-end run and the withdrawal model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import cross_sell, portfolio, profile, risk, withdrawals
from ledgerlens.operators.snapshots import resolve_as_of
from ledgerlens.plans import month_end, star_schema
from ledgerlens.plans.segmentation import segment_customers
from ledgerlens.sources.tables import SchemaMismatch, read_table
from tests.conftest import data_dir
from tests.test_hand_worked import DECEMBER, NOVEMBER, _customer, _snapshot, _tables


def test_cube_total_equals_the_headline_figures(spark, tables_odd):
    as_of = resolve_as_of(tables_odd)
    cube = portfolio.portfolio_cube(tables_odd, as_of, ("district", "book")).cache()
    total = cube.where("grouped_by = ''").drop("grouped_by", "district", "book").collect()
    assert total == portfolio.portfolio_kpis(segment_customers(tables_odd), as_of).drop("as_of_date").collect()
    assert {r[0] for r in cube.select("grouped_by").distinct().collect()} == {"", "district", "book", "district,book"}


def test_customers_with_several_products_count_once(spark):
    account = {"customer_id": 1, "open_date": NOVEMBER}
    tables = _tables(
        spark, customers=[_customer(1), _customer(2)], products=[{"product_code": c, "product_group": g} for c, g in ((10, "A"), (11, "A"), (12, "B"))],
        deposit_accounts=[account | {"account_id": 100 + c, "product_code": c} for c in (10, 11, 12)],
        deposit_snapshots=[_snapshot(100 + c, DECEMBER, "5") for c in (10, 11, 12)])
    rows = {(r.grouped_by, r.product_group): (r.customers, r.active_customers, r.total_value) for r in
            portfolio.portfolio_cube(tables, DECEMBER, ("product_group",)).collect()}
    assert rows == {("", None): (2, 1, 15), ("product_group", "A"): (1, 1, 10), ("product_group", "B"): (1, 1, 5),
                    ("product_group", None): (1, 0, 0)}


@pytest.mark.parametrize("period", ["month", "quarter", "year"])
def test_balance_changes_add_up(tables_odd, period):
    rows = risk.balance_bridge(tables_odd, period).collect()
    for book in ("deposit", "loan"):
        own = sorted((r for r in rows if r.book == book), key=lambda r: r.period_start)
        assert own[0].opening_balance is None is own[0].new_accounts
        for before, row in zip(own[:-1], own[1:], strict=True):
            assert row.opening_balance == before.closing_balance
            assert row.opening_balance + row.new_accounts + row.departed_accounts + row.increases + row.decreases == row.closing_balance


def test_balance_changes_by_kind(spark):
    before = [_snapshot(1, NOVEMBER, "10"), _snapshot(2, NOVEMBER, "20"), _snapshot(3, NOVEMBER, "-4")]
    after = [_snapshot(1, DECEMBER, "7"), _snapshot(3, DECEMBER, "1"), _snapshot(4, DECEMBER, "9")]
    row = risk.balance_bridge(_tables(spark, deposit_snapshots=before + after), "month").where(F.col("period_start") == "2025-12-01").first()
    assert (row.opening_balance, row.new_accounts, row.departed_accounts, row.increases, row.decreases, row.closing_balance) == (
        26, 9, -20, 5, -3, 17)
    assert row.gap is None


def test_vintages_add_up_to_the_loan_book(tables_odd):
    sums = risk.loan_vintages(tables_odd).groupBy("snapshot_date").agg(
        F.sum("exposure"), F.sum("npl_exposure"), F.sum("npl_accounts")).collect()
    trend = risk.npl_ratio_trend(tables_odd).select("snapshot_date", "exposure", "npl_exposure", "npl_accounts").collect()
    assert sorted(map(tuple, sums)) == sorted(map(tuple, trend))


def test_offers_follow_ties_and_spare_high_risk_customers_loans(spark):
    held = {1: [10, 20], 2: [10, 30], 3: [10], 4: [10], 5: [99, 40]}  # 99 is in no catalogue
    holdings = spark.createDataFrame([(c, p) for c, own in held.items() for p in own], "customer_id bigint, product_code bigint")
    flags = spark.createDataFrame([(c, "High Risk Identified" if c == 4 else None) for c in held], "customer_id bigint, risk_flag string")
    products = spark.createDataFrame([(10, "DEPOSIT"), (20, "DEPOSIT"), (30, "LOAN"), (40, "DEPOSIT")], "product_code bigint, book string")
    rows = cross_sell.next_best_products(holdings, flags, products, 2).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 30, 10, 0.25), (2, 1, 20, 10, 0.25), (3, 1, 20, 10, 0.25), (3, 2, 30, 10, 0.25), (4, 1, 20, 10, 0.25)]


def test_star_schema_loses_and_doubles_nothing(spark, tables_odd, scratch):
    facts = star_schema.build_star_schema(tables_odd, scratch)
    joined = facts
    for name, key in star_schema.DIMENSIONS.items():
        joined = joined.join(spark.read.parquet(f"{scratch}/{name}").select(key), key)
    totals = [df.groupBy("book", "snapshot_date").agg(F.count("*"), F.sum("balance")).collect() for df in (facts, joined)]
    assert sorted(totals[0]) == sorted(totals[1])
    statuses = {r[0] for r in spark.read.parquet(f"{scratch}/dim_customer").select("status").distinct().collect()}
    assert statuses <= {None, "Active", "Inactive", "Closed", "Dormant"}


def test_star_schema_check_finds_missing_and_repeated_keys(spark, scratch):
    tables = _tables(spark, customers=[_customer(1)], branches=[{"branch_code": "B"}],
                     deposit_accounts=[{"account_id": 1, "customer_id": 1}], deposit_snapshots=[_snapshot(1, DECEMBER, "5")])
    assert star_schema.build_star_schema(tables, scratch).first()["branch_code"] == star_schema.UNKNOWN_BRANCH
    for kept, fault in (("customer_id = 1", "repeats"), ("customer_id < 0", "lacks")):
        rows = star_schema.customer_dimension(tables.customers).where(kept)
        (rows.union(rows) if fault == "repeats" else rows).write.mode("overwrite").parquet(f"{scratch}/dim_customer")
        with pytest.raises(star_schema.StarSchemaError, match=fault):
            star_schema.check_star_schema(spark, scratch)


@pytest.fixture(scope="module")
def month(spark):
    account = {"customer_id": 1, "product_code": 10, "open_date": dt.date(2025, 1, 1), "account_id": 100}
    return {"customers": [_customer(1), _customer(2)], "deposit_accounts": [account, account | {"close_date": dt.date(2026, 2, 1)}],
            "deposit_snapshots": [_snapshot(100, DECEMBER, "50"), _snapshot(100, DECEMBER, "60", loaded=dt.datetime(2026, 1, 9)),
                                  _snapshot(999, DECEMBER, "1")]}


def test_month_end_counts_restated_and_repeated_rows_once(spark, month, scratch):
    for number, rows in enumerate((month, {name: own * 2 if name != "customers" else own for name, own in month.items()})):
        target = f"{scratch}/{number}"
        assert month_end.month_end_segmentation(_tables(spark, **rows), target) == DECEMBER
        segments = month_end.read_month_end(spark, target, month_end.SEGMENTS, DECEMBER).collect()
        assert {r.customer_id: r.current_deposit_balance for r in segments} == {1: Decimal(60), 2: 0}
        aside = month_end.read_month_end(spark, target, month_end.QUARANTINE, DECEMBER)
        assert {(r.account_id, r.reason) for r in aside.collect()} == {(999, "orphan_account")}


def test_month_end_tables_change_together(spark, month, scratch, monkeypatch):
    def balances():
        return [month_end.read_month_end(spark, scratch, table, DECEMBER).agg(F.sum(column)).first()[0]
                for table, column in ((month_end.CURRENT, "balance"), (month_end.SEGMENTS, "current_deposit_balance"))]

    month_end.month_end_segmentation(_tables(spark, **month), scratch)
    later = month | {"deposit_snapshots": [*month["deposit_snapshots"], _snapshot(100, DECEMBER, "70", loaded=dt.datetime(2026, 1, 20))]}
    with monkeypatch.context() as patch:  # the run stops after its snapshots are written
        patch.setattr(month_end, "segment_frame", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            month_end.month_end_segmentation(_tables(spark, **later), scratch)
    assert balances() == [60, 60]
    for _ in range(2):
        month_end.month_end_segmentation(_tables(spark, **later), scratch)
        assert balances() == [70, 70]


def test_withdrawal_risk_ranks_customers_and_ignores_later_snapshots(spark, tables_odd):
    cutoff = dt.date(2025, 9, 30)
    found = jobs.deposit_decline_risk(spark, data_dir("odd"), cutoff).toPandas()
    earlier = tables_odd.replace(deposit_snapshots=tables_odd.deposit_snapshots.where(F.col("snapshot_date") <= cutoff))
    again = withdrawals.deposit_decline_risk(earlier, cutoff).toPandas()
    both = found.merge(again, on=["customer_id", "deposit_balance"])
    assert len(both) == len(found) == len(again) and (both.probability_x - both.probability_y).abs().mean() < 0.02
    outcome = withdrawals.customer_months(withdrawals.monthly_deposits(tables_odd, dt.date(2025, 12, 31)), [cutoff]).toPandas()
    rows = found.merge(outcome, on="customer_id")
    fell, others = rows[rows.withdrew == 1].probability.values, rows[rows.withdrew == 0].probability.values
    assert ((fell[:, None] > others).mean() + (fell[:, None] == others).mean() / 2) >= 0.7
    assert abs(rows.probability.mean() - rows.withdrew.mean()) < 0.05


def test_withdrawal_risk_without_any_history(spark):
    tables = _tables(spark, customers=[_customer(1)], deposit_accounts=[{"account_id": 1, "customer_id": 1}],
                     deposit_snapshots=[_snapshot(1, DECEMBER, "5")])
    assert [tuple(r) for r in withdrawals.deposit_decline_risk(tables, DECEMBER).collect()] == [(1, Decimal(5), 0.0)]


def test_accounts_of_a_large_owner_stay_in_several_tasks(spark, tables_odd, monkeypatch):
    as_of, owner = resolve_as_of(tables_odd), jobs.PROFILE_IDS[0]
    expected = sorted(map(str, profile.account_breakdown(tables_odd, as_of).collect()))
    monkeypatch.setattr(profile, "LARGE_OWNER", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = profile.account_breakdown(tables_odd, as_of)
        assert sorted(map(str, rows.collect())) == expected
        tasks = rows.where(F.col("customer_id") == owner).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 2


def test_tables_are_read_with_their_declared_columns(spark, scratch):
    spark.range(3).selectExpr("int(id) AS code", "'n' AS product_name", "'g' AS product_group", "'LOAN' AS book", "'x' AS extra").write.parquet(
        f"{scratch}/products.parquet")
    rows = read_table(spark, scratch, "products", {"code": "product_code"})
    assert rows.dtypes[0] == ("product_code", "bigint") and len(rows.columns) == 4 and rows.agg(F.sum("product_code")).first()[0] == 3
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products")
