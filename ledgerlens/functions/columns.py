"""Column expressions shared by the operators. All of them are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(value: Decimal | int) -> Column:
    """A decimal literal, so comparisons with decimal balances stay exact."""
    return F.lit(Decimal(value))


def ratio(numerator: Column, denominator: Column, when_invalid: Column | None = None) -> Column:
    """numerator / denominator as a double when the denominator is above zero.

    Otherwise ``when_invalid`` (null by default). The guard keeps ANSI mode from raising
    on a zero divisor.
    """
    value = numerator.cast("double") / denominator.cast("double")
    out = F.when(denominator > 0, value)
    return out.otherwise(when_invalid) if when_invalid is not None else out


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Fold (condition, value) pairs into one CASE WHEN: the first true condition wins.

    A condition that evaluates to null is not true, as in SQL.
    """
    expr = None
    for condition, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(condition, value_col) if expr is None else expr.when(condition, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)
