"""Helpers and approximate operators against brute force."""

from __future__ import annotations

import contextlib
import io
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.frames import brief_shuffles, with_position
from ledgerlens.operators import quality, risk
from ledgerlens.sources.tables import SchemaMismatch, conform


def test_brief_shuffles_leave_no_files(spark):
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files():
        return {path for folder in folders for path in Path(folder).rglob("shuffle_*")}

    before = files()
    with brief_shuffles(spark):
        assert spark.range(1000).groupBy(F.col("id") % 7).count().checkpoint().count() == 7
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before


def test_with_position_matches_sorting(spark):
    rng = random.Random(7)
    # Made-up rows: one group holds a third of them, and some keys are null.
    rows = [(i, "hot" if i % 3 == 0 else rng.choice(["a", "b", None]), rng.randint(0, 50))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, grp string, v int").repartition(7)
    out = with_position(df, [F.col("v").desc(), F.col("id")], "pos", partition_by=("grp",)).collect()
    by_group = {}
    for r in sorted(rows, key=lambda r: (-r[2], r[0])):
        by_group.setdefault(r[1], []).append(r[0])
    expected = {(g, i): n + 1 for g, ids in by_group.items() for n, i in enumerate(ids)}
    assert {(r["grp"], r["id"]): r["pos"] for r in out} == expected
    whole = with_position(df, [F.col("id")], "pos").collect()
    assert [r["pos"] for r in whole] == list(range(1, 3001))
    assert [r["id"] for r in whole] == list(range(3000))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_conform_checks_names_and_types(spark):
    good = spark.createDataFrame([("7", "x", 1)], "id string, name string, g int")
    with pytest.raises(SchemaMismatch):
        conform(good, "products")
    renamed = conform(spark.createDataFrame([("7", "p", "g", "LOAN")],
                                            "code string, product_name string, product_group string, book string"),
                      "products", {"code": "product_code"})
    assert renamed.schema["product_code"].dataType == T.StringType()
    assert renamed.first()["product_code"] == "7"
    wrong = spark.createDataFrame([(1.5, "p", "g", "LOAN")],
                                  "product_code double, product_name string, product_group string, book string")
    with pytest.raises(SchemaMismatch):
        conform(wrong, "products")


def test_monthly_active_customers_within_tolerance(spark, tables_odd):
    approx = {(r[0], r[1]): r[2] for r in quality.monthly_active_customers_approx(tables_odd).collect()}
    from ledgerlens.operators.snapshots import book_accounts, book_snapshots
    owners = (book_accounts(tables_odd).filter(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
              .select("book", "account_id", "customer_id"))
    exact = (book_snapshots(tables_odd).filter(F.col("balance") > 0)
             .join(owners, ["book", "account_id"])
             .groupBy("book", "snapshot_date").agg(F.countDistinct("customer_id")).collect())
    assert len(exact) == len(approx)
    for book, day, n in exact:
        got = approx[(book, day)]
        assert got == n if n < 100 else abs(got - n) <= 0.05 * n


def test_quartiles_within_rank_tolerance(spark, tables_odd):
    got = risk.risk_score_quartiles_approx(tables_odd.customers).collect()
    scores = {}
    for r in tables_odd.customers.filter(F.col("risk_score").isNotNull()).collect():
        scores.setdefault(r["tier_name"], []).append(r["risk_score"])
    assert {r["tier_name"] for r in got} == set(scores)
    for r in got:
        values = scores[r["tier_name"]]
        assert r["n"] == len(values)
        for p, x in ((0.25, r["q1_approx"]), (0.5, r["median_approx"]), (0.75, r["q3_approx"])):
            assert x in values
            assert sum(v < x for v in values) / len(values) <= p + 0.01
            assert sum(v <= x for v in values) / len(values) >= p - 0.01


def test_quality_gate_fails_on_repeated_customer_keys(spark, tables_small):
    doubled = tables_small.replace(customers=tables_small.customers.unionByName(
        tables_small.customers.limit(2)))
    report = quality.input_quality_report(doubled)
    with pytest.raises(quality.InputQualityError):
        quality.enforce_quality_gate(report)
    assert quality.enforce_quality_gate(quality.input_quality_report(tables_small)) is not None


def test_forecast_keeps_exposure_bounded(spark, tables_small):
    out = risk.npl_provision_forecast(tables_small, months=3).collect()
    start = risk.current_loan_rows(tables_small)
    latest = start.agg(F.max("snapshot_date")).first()[0]
    total = start.filter(F.col("snapshot_date") == F.lit(latest)).agg(
        F.sum(F.coalesce("balance", F.lit(0)))).first()[0]
    for month in (1, 2, 3):
        exposure = sum(r["exposure"] for r in out if r["months_ahead"] == month)
        assert 0 <= exposure <= total + len(out)
    assert {r["months_ahead"] for r in out} == {1, 2, 3}
