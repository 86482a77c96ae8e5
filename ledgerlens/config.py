"""Thresholds and lists that parameterise the segmentation.

All money thresholds are exact decimals in the book currency; they enter Spark plans as
decimal literals so comparisons against decimal balances stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class SegmentationConfig:
    # Value bands: "large" is above 100 billion, "high" above 10 billion, "medium" above
    # 5 billion, "low" above 1 billion and "mass" above 100 million.
    large_value: Decimal = Decimal("100000000000")
    high_value: Decimal = Decimal("10000000000")
    medium_value: Decimal = Decimal("5000000000")
    low_value: Decimal = Decimal("1000000000")
    mass_value: Decimal = Decimal("100000000")
    # A total relationship value at or above this marks a high-value customer.
    high_value_flag: Decimal = Decimal("10000000000")
    # Credit scores below this are high risk; debt groups at or above the next are non-performing.
    risk_score_cutoff: int = 491
    bad_debt_group: int = 3
    # Life-cycle day limits: new up to 90 days of tenure, forming up to 365.
    new_customer_days: int = 90
    forming_customer_days: int = 365
    # Accounts closed within this many days before the as-of date count as recent closures.
    recent_closure_days: int = 90
    # Loan product codes that carry no collateral.
    unsecured_loan_codes: tuple[int, ...] = (5501, 5502, 5528, 6000, 6300)
    # Provision rate per debt group: groups 1 to 5 at 0, 5, 20, 50 and 100 percent.
    provision_rates: dict[int, float] = field(
        default_factory=lambda: {1: 0.0, 2: 0.05, 3: 0.20, 4: 0.50, 5: 1.00}
    )


DEFAULT_CONFIG = SegmentationConfig()
