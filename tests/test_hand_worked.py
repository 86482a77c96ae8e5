"""Small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features, risk
from ledgerlens.operators.snapshots import resolve_as_of
from ledgerlens.plans import curation, history
from ledgerlens.plans.segmentation import segment_customers
from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.sinks import publish_segments
from ledgerlens.sources.tables import SchemaMismatch, conform, tables_from_frames
from ledgerlens.streaming import snapshots as streams

NOVEMBER, DECEMBER = dt.date(2025, 11, 30), dt.date(2025, 12, 31)


def _tables(spark, **rows):
    """Portfolio tables from rows given as dictionaries; missing columns are null."""
    return tables_from_frames({
        name: spark.createDataFrame([{f.name: row.get(f.name) for f in schema} for row in rows.get(name, [])], schema)
        for name, schema in TABLE_SCHEMAS.items()})


def _snapshot(account, day, balance, group=None, loaded=None):
    row = {"account_id": account, "snapshot_date": day, "balance": Decimal(balance),
           "loaded_at": loaded or dt.datetime(day.year, day.month, day.day, 12)}
    return row | ({"debt_group": group} if group else {})


def _customer(number):
    return {"customer_id": number, "customer_class": "Individual"}


@pytest.fixture(scope="module")
def bank(spark):
    account = {"customer_id": 1, "product_code": 10, "open_date": dt.date(2025, 1, 1)}
    return _tables(
        spark,
        customers=[_customer(1), _customer(2)],
        products=[{"product_code": 10, "product_group": "A"}, {"product_code": 10, "product_group": "B"},
                  {"product_code": 7000, "product_group": "A"}],
        deposit_accounts=[
            account | {"account_id": 100}, account | {"account_id": 100},  # the same row twice
            account | {"account_id": None},
            account | {"account_id": 101, "close_date": dt.date(2025, 12, 1)}],
        loan_accounts=[account | {"account_id": 200, "product_code": 7000}, account | {"account_id": 201, "product_code": 5501}],
        deposit_snapshots=[_snapshot(100, DECEMBER, "50.00"), _snapshot(100, DECEMBER, "60.00"), _snapshot(101, NOVEMBER, "7.00")],
        loan_snapshots=[_snapshot(200, DECEMBER, "30.00", 2), _snapshot(201, NOVEMBER, "9.00", 4)])


def test_features_of_repeated_and_closed_accounts(bank):
    row = {r["customer_id"]: r for r in features.customer_features(bank, resolve_as_of(bank)).collect()}
    # Two account rows pair with two snapshot rows each: 2 x (50 + 60).
    assert row[1]["current_deposit_balance"] == Decimal("220.00")
    assert row[1]["current_loan_balance"] == Decimal("30.00")
    assert row[1]["worst_debt_group"] == 2
    assert row[1]["has_collateral_loan"] == 1
    # Code 10 stands for two groups of the catalogue; the loan adds a product but no group.
    assert (row[1]["num_products"], row[1]["num_product_group"]) == (2, 2)
    assert row[2]["current_deposit_balance"] == 0 and row[2]["num_products"] == 0


def test_run_date_follows_the_slower_book(spark):
    days = {"deposit_snapshots": [_snapshot(1, DECEMBER, "1")], "loan_snapshots": [_snapshot(2, NOVEMBER, "1")]}
    assert resolve_as_of(_tables(spark, **days)) == NOVEMBER
    assert resolve_as_of(_tables(spark, deposit_snapshots=days["deposit_snapshots"])) == DECEMBER
    assert resolve_as_of(_tables(spark)) is None


def test_tenure_starts_with_the_first_account_or_payout(spark):
    loan = {"customer_id": 1, "account_id": 5, "open_date": dt.date(2024, 12, 1)}
    tables = _tables(
        spark, deposit_accounts=[{"customer_id": 1, "account_id": 1, "open_date": dt.date(2025, 12, 21)}, {"customer_id": 2, "account_id": 2}],
        loan_accounts=[loan | {"first_disbursement_date": dt.date(2025, 12, 11)}])
    rows = features.tenure_metrics(tables, DECEMBER).collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2025, 12, 11), 20)]  # the loan counts from its payout


def test_products_and_groups_held(bank):
    # Codes 10 (groups A and B) and 7000 (group A) report in December; 5501 does not.
    assert [tuple(r) for r in features.product_metrics(bank, DECEMBER).collect()] == [(1, 2, 2)]


def test_customers_without_any_snapshot_are_segmented(spark):
    empty = _tables(spark, customers=[_customer(1), _customer(2)])
    assert segment_customers(empty).count() == 2


def test_published_partition_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(0, 8000, 1, 4).withColumn("as_of_date", F.lit(DECEMBER))
    publish_segments(rows, f"{scratch}/segments")
    assert len(spark.read.parquet(f"{scratch}/segments").inputFiles()) == 4


def test_rows_that_arrive_later_on_a_merged_day_are_kept(spark, scratch):
    early = [_snapshot(1, DECEMBER, "5.00")]
    late = [_snapshot(2, DECEMBER, "6.00", loaded=dt.datetime(2025, 12, 31, 18))]
    curation.upsert_snapshots(_tables(spark, deposit_snapshots=early), f"{scratch}/curated")
    merged = curation.upsert_snapshots(_tables(spark, deposit_snapshots=early + late), f"{scratch}/curated")
    assert sorted((r["account_id"], r["balance"]) for r in merged.collect()) == [(1, Decimal("5.00")), (2, Decimal("6.00"))]


def test_change_feed_rerun_without_changes_is_empty(spark, scratch):
    schema = "customer_id bigint, current_priority int"
    for rows in ([(1, 2)], []):
        history.publish_change_feed(spark.createDataFrame(rows, schema), scratch, DECEMBER)
    assert spark.read.schema(f"{schema}, as_of_date date").parquet(scratch).count() == 0


def test_provision_keeps_five_decimals_of_a_rate(bank):
    row = risk.npl_provision(bank, DECEMBER, {2: 0.12345}).first()
    assert row["provision"] == Decimal("3.70")  # 30 x 0.12345 = 3.7035
    large = risk.npl_provision(bank, DECEMBER, {2: 0.33335}).first()
    assert large["provision"] == Decimal("10.00")  # 10.0005, where 0.3334 would give 10.002


def test_forecast_drops_repaid_loans_and_keeps_new_groups(spark):
    loans = [_snapshot(1, NOVEMBER, "100", 1), _snapshot(2, NOVEMBER, "100", 1),
             _snapshot(1, DECEMBER, "100", 1), _snapshot(3, DECEMBER, "40", 5)]
    rows = risk.npl_provision_forecast(_tables(spark, loan_snapshots=loans), months=1).collect()
    # One of two loans in group 1 was repaid, so half stays; group 5 has no history yet.
    assert {r["debt_group"]: round(float(r["exposure"]), 2) for r in rows} == {1: 50.0, 5: 40.0}


def test_identifiers_keep_their_form(spark):
    codes = spark.createDataFrame([("007",), ("7",), ("A-17",)], "product_code string").select(
        "product_code", F.lit("n").alias("product_name"), F.lit("g").alias("product_group"), F.lit("LOAN").alias("book"))
    assert {r[0] for r in conform(codes, "products").select("product_code").collect()} == {"007", "7", "A-17"}
    numbers = codes.withColumn("product_code", F.lit(7))
    assert conform(numbers, "products", id_type=codes.schema["product_code"].dataType).first()[0] == "7"
    with pytest.raises(SchemaMismatch):
        conform(codes, "products", id_type=TABLE_SCHEMAS["products"]["product_code"].dataType)


def test_stream_reads_folders_and_emits_each_alert_once(spark, scratch):
    loans = f"{scratch}/loan_snapshots.parquet"
    schema = TABLE_SCHEMAS["loan_snapshots"]

    def arrive(*rows):
        spark.createDataFrame([{f.name: row.get(f.name) for f in schema} for row in rows], schema).coalesce(1).write.mode(
            "append").parquet(loans)
        streams.run_snapshot_stream(spark, None, loans, f"{scratch}/state", [streams.alert_hook(owners)])

    owners = spark.createDataFrame([(1, 9), (2, 9)], "account_id bigint, customer_id bigint")
    arrive(_snapshot(1, NOVEMBER, "5", 3), _snapshot(2, NOVEMBER, "5", 1))
    arrive(_snapshot(1, DECEMBER, "5", 4), _snapshot(2, DECEMBER, "5", 1))  # the alert stays as it was
    assert spark.read.parquet(f"{scratch}/state/alerts").count() == 1
    arrive(_snapshot(1, NOVEMBER, "5", 1, dt.datetime(2026, 1, 5)))  # restated: the first date moves
    sink = spark.read.parquet(f"{scratch}/state/alerts")
    assert sink.count() == 2 and not sink.filter("withdrawn").count()
    assert streams.read_alerts(spark, f"{scratch}/state").first()["first_npl_date"] == DECEMBER
