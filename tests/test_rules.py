"""Classifier rules on hand-built feature rows, including rows exactly on each threshold."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.operators.segments import classify

B = Decimal("1000000000")
M = Decimal("1000000")

BASE = dict(D=M, L=Decimal(0), score=600, dg=0, secured=0, groups=2, products=2, active=1,
            closed=0, tenure=1000, status="Active", dq=Decimal(100), dy=Decimal(100),
            lq=Decimal(0), ly=Decimal(0))
EMPTY = dict(D=Decimal(0), L=Decimal(0), dq=Decimal(0), dy=Decimal(0), groups=0, products=0)


def trend(x: str) -> dict:
    return {"dq": Decimal(100) * Decimal(x)}


# (changes from the base row, expected priority)
CASES = [
    (dict(L=M, dg=3, score=None), 1),
    (dict(L=10 * B, score=490), 1),
    (dict(L=M, score=490), 2),
    (dict(L=10 * B, score=490, secured=1), 3),
    (dict(score=490), 4),
    ({**EMPTY, "score": 490}, 5),
    ({"D": 10 * B, **trend("0.84")}, 6),
    ({"D": 10 * B, **trend("0.94"), "closed": 1}, 6),
    (dict(D=10 * B, groups=1, products=1), 7),
    ({"D": 10 * B, **trend("0.95"), "closed": 1}, 8),
    ({"D": 10 * B, **trend("0.40"), "score": None}, 8),
    ({"tenure": 90, **trend("1.21")}, 9),
    (dict(groups=1, products=1), 10),
    ({**EMPTY, "tenure": 91}, 11),
    ({**EMPTY, "tenure": 90}, 12),
    ({"tenure": 365, **trend("1.20")}, 12),
    ({"tenure": 366, **trend("1.20")}, 13),
    (dict(groups=3, products=4), 14),
    (dict(D=Decimal(600), L=Decimal(400)), 15),
    (dict(score=491), 16),
    (dict(D=Decimal(100), L=Decimal(900)), 17),
    (dict(D=Decimal(0), L=M, score=490, secured=1), 17),
    (EMPTY, 18),
    ({**EMPTY, "status": "Inactive"}, 19),
    ({**EMPTY, "active": 0}, 19),
    ({**EMPTY, "status": " active  "}, 19),
    ({**EMPTY, "status": "ACTIVE  "}, 18),
    (dict(D=Decimal(300), L=Decimal(700)), 20),
]


def feature_frame(spark, rows):
    data = []
    for i, row in enumerate(rows):
        r = {**BASE, **row}
        data.append((i, r["D"], r["L"], r["D"] + r["L"], r["score"], r["dg"], r["secured"],
                     r["groups"], r["products"], r["active"], r["closed"], r["tenure"],
                     r["status"], r["dq"], r["dy"], r["lq"], r["ly"]))
    schema = ("case int, current_deposit_balance decimal(29,2), current_loan_balance decimal(29,2), "
              "total_relationship_value decimal(30,2), risk_score int, worst_debt_group int, "
              "has_collateral_loan int, num_product_group bigint, num_products bigint, "
              "num_active_accounts bigint, num_closed_accounts_90d bigint, "
              "relationship_tenure_days int, status string, avg_deposit_balance_90d decimal(29,2), "
              "avg_deposit_balance_365d decimal(29,2), avg_loan_balance_90d decimal(29,2), "
              "avg_loan_balance_365d decimal(29,2)")
    return spark.createDataFrame(data, schema)


def test_priorities(spark):
    out = classify(feature_frame(spark, [c for c, _ in CASES])).orderBy("case").collect()
    got = [r["final_segmentation_priority"] for r in out]
    assert got == [p for _, p in CASES]
    for r in out:
        assert r["final_segmentation"] == L.FINAL_SEGMENT_LABELS[r["final_segmentation_priority"] - 1]


@pytest.mark.parametrize("changes, column, expected", [
    (dict(D=10 * B, L=Decimal(0)), "value_segment", L.MEDIUM_RELATIONSHIP),
    (dict(D=10 * B, L=Decimal(0)), "value_flag", L.HIGH_VALUE),
    (dict(D=10 * B + Decimal("0.01")), "value_segment", L.HIGH_RELATIONSHIP),
    (dict(D=100 * B + Decimal("0.01"), L=100 * B + Decimal("0.01")), "value_segment", L.LARGE_DUAL),
    (dict(D=Decimal(100) * M + Decimal("0.01")), "value_segment", L.MASS_RELATIONSHIP),
    (dict(D=Decimal(100) * M), "value_segment", L.VERY_LOW_RELATIONSHIP),
    (dict(D=Decimal(600), L=Decimal(400)), "relationship_segment", L.BALANCED),
    (dict(D=Decimal(601), L=Decimal(399)), "relationship_segment", L.LIQUIDITY_SURPLUS),
    (dict(D=Decimal(599), L=Decimal(401)), "relationship_segment", L.BALANCED),
    (dict(D=Decimal(300), L=Decimal(700)), "relationship_segment", L.DUAL),
    (dict(D=Decimal(800), L=Decimal(200)), "relationship_segment", L.LIQUIDITY_SURPLUS),
    (dict(D=Decimal(100), L=Decimal(900)), "relationship_segment", L.LEVERAGE_ORIENTED),
    (dict(D=Decimal(-5), L=Decimal(0)), "relationship_segment", L.NO_FINANCIAL),
    (dict(D=Decimal(5), L=Decimal(-1)), "relationship_segment", L.NO_FINANCIAL),
    (dict(groups=0, products=3), "product_segment", L.SHALLOW_GROUP),
    (dict(groups=0, products=2), "product_segment", L.NO_PRODUCT),
    (dict(groups=3, products=3), "product_segment", L.STANDARD_PRODUCT),
    (trend("1.20"), "life_cycle_segment", L.GROWING),
    (trend("1.1999"), "life_cycle_segment", L.STABLE),
    (trend("0.85"), "life_cycle_segment", L.STABLE),
    (trend("0.50"), "life_cycle_segment", L.SHRINKING),
    (trend("0.4999"), "life_cycle_segment", L.SHARPLY_DECLINING),
    (dict(dy=Decimal(-100)), "life_cycle_segment", L.UNDETERMINED),
    (dict(tenure=-3), "life_cycle_segment", L.NEW_TO_BANK),
    (dict(score=491), "risk_flag", L.LOW_RISK),
    (dict(score=490), "risk_flag", L.HIGH_RISK),
    (dict(score=None, dg=3), "risk_flag", L.HIGH_RISK),
    (dict(score=None), "risk_flag", L.NO_RISK_SCORE),
    (dict(score=None), "risk_segment", L.UNSCORED_RISK),
    (dict(score=None, D=10 * B), "risk_segment", L.UNSCORED_RISK),
    (dict(score=700, D=10 * B), "risk_segment", L.HIGH_VALUE_LOW_RISK),
    (dict(score=300, D=10 * B), "risk_segment", L.HIGH_VALUE_HIGH_RISK),
    (dict(score=300), "risk_segment", L.LOW_VALUE_HIGH_RISK),
    (dict(score=700), "risk_segment", L.LOW_VALUE_LOW_RISK),
])
def test_threshold_cases(spark, changes, column, expected):
    row = classify(feature_frame(spark, [changes])).select(F.col(column)).first()
    assert row[0] == expected


def test_position_and_trend_ratio_guards(spark):
    from ledgerlens.operators.features import position_ratios, trend_ratios
    rows = [(1, "600", "400", "120", "100", "0", "0"),
            (2, "0", "0", "0", "0", "0", "0"),
            (3, "-50", "10", "10", "-5", "5", "5")]
    df = spark.createDataFrame(rows, "id int, d string, l string, dq string, dy string, lq string, ly string")
    money = "decimal(29,2)"
    df = df.select("id", *[df[c].cast(money).alias(n) for c, n in (
        ("d", "current_deposit_balance"), ("l", "current_loan_balance"),
        ("dq", "avg_deposit_balance_90d"), ("dy", "avg_deposit_balance_365d"),
        ("lq", "avg_loan_balance_90d"), ("ly", "avg_loan_balance_365d"))])
    out = {r["id"]: r for r in trend_ratios(position_ratios(df)).collect()}
    assert out[1]["balance_ratio"] == pytest.approx(0.2) and out[1]["deposit_share"] == pytest.approx(0.6)
    assert out[1]["deposit_trend_ratio"] == pytest.approx(1.2) and out[1]["loan_trend_ratio"] is None
    assert out[1]["relationship_trend_ratio"] == pytest.approx(1.2)
    assert (out[2]["balance_ratio"], out[2]["deposit_share"], out[2]["loan_share"]) == (0.0, 0.0, 0.0)
    assert out[2]["relationship_trend_ratio"] is None
    assert out[3]["deposit_share"] == 0.0 and out[3]["deposit_trend_ratio"] is None
    assert out[3]["relationship_trend_ratio"] is None
