"""Segment classifiers. Each adds one column to the feature frame with a first-match rule
chain; all of them are projections, so the whole segmentation runs inside one stage after
the feature joins.

Ratio thresholds are tested by exact cross-multiplication on the decimal amounts (for
example ``Q >= 1.20 * Y`` as ``5 * Q >= 6 * Y``), so a ratio sitting exactly on a threshold
is classified the same way whatever the rounding of a quotient would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, SegmentationConfig
from ledgerlens.functions import labels as L
from ledgerlens.functions.columns import first_match, money


def _balances() -> tuple[Column, Column, Column]:
    """Current deposits D, current loans L and their total T."""
    return (F.col("current_deposit_balance"), F.col("current_loan_balance"),
            F.col("total_relationship_value"))


def value_segment_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    d, ln, t = _balances()
    big, high = money(config.large_value), money(config.high_value)
    medium, low, mass = money(config.medium_value), money(config.low_value), money(config.mass_value)
    return first_match([
        ((d > big) & (ln > big), L.LARGE_DUAL),
        (d > big, L.LARGE_DEPOSIT),
        (ln > big, L.LARGE_LOAN),
        (t > big, L.LARGE_RELATIONSHIP),
        (t > high, L.HIGH_RELATIONSHIP),
        (t > medium, L.MEDIUM_RELATIONSHIP),
        (t > low, L.LOW_RELATIONSHIP),
        (t > mass, L.MASS_RELATIONSHIP),
    ], L.VERY_LOW_RELATIONSHIP)


def relationship_segment_expr() -> Column:
    d, ln, t = _balances()
    both = (d > 0) & (ln > 0)
    return first_match([
        ((d > 0) & (ln == 0), L.DEPOSIT_ONLY),
        ((d == 0) & (ln > 0), L.LOAN_ONLY),
        (both & (F.abs(d - ln) * 5 <= t), L.BALANCED),            # |D - L| <= 0.20 T
        (both & (d * 5 >= t * 3), L.LIQUIDITY_SURPLUS),           # D >= 0.60 T
        (both & (ln * 10 >= t * 9), L.LEVERAGE_ORIENTED),         # L >= 0.90 T
        (both, L.DUAL),
    ], L.NO_FINANCIAL)


def product_segment_expr() -> Column:
    g, p = F.col("num_product_group"), F.col("num_products")
    return first_match([
        ((g >= 3) & (p >= 4), L.MULTI_PRODUCT),
        ((g == 1) & (p <= 2), L.SINGLE_GROUP),
        ((g <= 2) & (p >= 3), L.SHALLOW_GROUP),
        ((g == 0) | (p == 0), L.NO_PRODUCT),
    ], L.STANDARD_PRODUCT)


def _trend_sums() -> tuple[Column, Column]:
    q = F.col("avg_deposit_balance_90d") + F.col("avg_loan_balance_90d")
    y = F.col("avg_deposit_balance_365d") + F.col("avg_loan_balance_365d")
    return q, y


def life_cycle_segment_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    n, t = F.col("num_active_accounts"), F.col("relationship_tenure_days")
    q, y = _trend_sums()
    return first_match([
        (n == 0, L.CLOSED_ACCOUNT),
        (t <= config.new_customer_days, L.NEW_TO_BANK),
        (t.between(config.new_customer_days + 1, config.forming_customer_days), L.FORMING),
        (y == 0, L.DORMANT),
        ((y > 0) & (q * 5 >= y * 6), L.GROWING),                  # Q >= 1.20 Y
        ((y > 0) & (q * 20 >= y * 17), L.STABLE),                 # Q >= 0.85 Y
        ((y > 0) & (q * 2 >= y), L.SHRINKING),                    # Q >= 0.50 Y
        ((y > 0) & (q * 2 < y), L.SHARPLY_DECLINING),
    ], L.UNDETERMINED)


def _high_risk(config: SegmentationConfig) -> Column:
    return ((F.col("worst_debt_group") >= config.bad_debt_group)
            | (F.col("risk_score") < config.risk_score_cutoff))


def risk_flag_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    return first_match([
        (_high_risk(config), L.HIGH_RISK),
        (F.col("risk_score").isNull(), L.NO_RISK_SCORE),
    ], L.LOW_RISK)


def value_flag_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    t = _balances()[2]
    return F.when(t >= money(config.high_value_flag), L.HIGH_VALUE).otherwise(L.LOW_VALUE)


def risk_segment_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    t = _balances()[2]
    risky, big = _high_risk(config), t >= money(config.high_value_flag)
    low_risk = ((F.col("worst_debt_group") < config.bad_debt_group)
                & (F.col("risk_score") >= config.risk_score_cutoff))
    return first_match([
        (risky & big, L.HIGH_VALUE_HIGH_RISK),
        (risky, L.LOW_VALUE_HIGH_RISK),
        (low_risk & big, L.HIGH_VALUE_LOW_RISK),
        (F.col("risk_score").isNull(), L.UNSCORED_RISK),
    ], L.LOW_VALUE_LOW_RISK)


def final_priority_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    """Priority 1-20 of the first action rule that holds (null comparisons fail).

    Needs the feature columns and the seven classification columns.
    """
    c = F.col
    loans, deposits = c("current_loan_balance"), c("current_deposit_balance")
    high_risk = c("risk_flag") == L.HIGH_RISK
    low_risk = c("risk_flag") == L.LOW_RISK
    high_value = c("value_flag") == L.HIGH_VALUE
    active = c("num_active_accounts") > 0
    narrow = c("product_segment").isin(L.SINGLE_GROUP, L.SHALLOW_GROUP)
    life = c("life_cycle_segment")
    young = life.isin(L.NEW_TO_BANK, L.FORMING)
    secured = c("has_collateral_loan") == 1
    deposit_leaning = c("relationship_segment").isin(L.DEPOSIT_ONLY, L.LIQUIDITY_SURPLUS)
    loan_leaning = c("relationship_segment").isin(L.LOAN_ONLY, L.LEVERAGE_ORIENTED)
    high_value_high_risk = c("risk_segment") == L.HIGH_VALUE_HIGH_RISK
    q, y = _trend_sums()
    # relationship trend < 0.95, a missing trend counting as 1
    trend_below_095 = (y > 0) & (q * 20 < y * 19)

    def above_1_2(q_col: Column, y_col: Column) -> Column:
        return (y_col > 0) & (q_col * 5 > y_col * 6)

    any_trend_above_1_2 = (
        above_1_2(c("avg_deposit_balance_90d"), c("avg_deposit_balance_365d"))
        | above_1_2(c("avg_loan_balance_90d"), c("avg_loan_balance_365d"))
        | above_1_2(q, y))
    status_active = F.lower(F.rtrim(c("status"))) == "active"
    declining = life.isin(L.SHRINKING, L.SHARPLY_DECLINING) | (
        (c("num_closed_accounts_90d") > 0) & trend_below_095)
    return first_match([
        ((loans > 0) & ((c("worst_debt_group") >= config.bad_debt_group)
                        | (high_value_high_risk & ~secured)), 1),
        ((loans > 0) & ~secured & high_risk, 2),
        (high_value_high_risk & (loans > 0) & secured, 3),
        (high_risk & (loans == 0) & deposit_leaning, 4),
        (high_risk & (loans == 0), 5),
        (high_value & active & low_risk & declining, 6),
        (high_value & active & narrow & low_risk, 7),
        (high_value, 8),
        (active & young & low_risk & any_trend_above_1_2, 9),
        (active & narrow & low_risk, 10),
        (active & low_risk & (life == L.FORMING) & (c("product_segment") == L.NO_PRODUCT), 11),
        (active & young & low_risk, 12),
        (active & (life == L.GROWING), 13),
        (active & (c("product_segment") == L.MULTI_PRODUCT), 14),
        (active & (c("relationship_segment") == L.BALANCED), 15),
        (active & deposit_leaning, 16),
        (active & loan_leaning, 17),
        (active & (life == L.DORMANT) & status_active, 18),
        ((~active & (deposits == 0) & (loans == 0)) | (life == L.DORMANT), 19),
    ], 20)


def final_label_expr(priority: Column | str = "final_segmentation_priority") -> Column:
    """The label of a priority, looked up in the one ordered label list."""
    priority = F.col(priority) if isinstance(priority, str) else priority
    return F.element_at(F.array(*[F.lit(x) for x in L.FINAL_SEGMENT_LABELS]), priority)


def classify(features: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the seven classification columns, the final priority and its label."""
    segmented = features.withColumns({
        "value_segment": value_segment_expr(config),
        "relationship_segment": relationship_segment_expr(),
        "product_segment": product_segment_expr(),
        "life_cycle_segment": life_cycle_segment_expr(config),
        "risk_flag": risk_flag_expr(config),
        "value_flag": value_flag_expr(config),
        "risk_segment": risk_segment_expr(config),
    })
    priority = final_priority_expr(config).cast("int")
    # Spark evaluates the repeated priority expression once per row (common subexpressions).
    return segmented.withColumns({"final_segmentation_priority": priority,
                                  "final_segmentation": final_label_expr(priority)})
