"""Segment labels, spelled exactly as downstream reports expect them."""

# Value bands, from the largest relationship to the smallest.
LARGE_DUAL = "Large Dual Relationship"
LARGE_DEPOSIT = "Large Deposit Customer"
LARGE_LOAN = "Large Loan Customer"
LARGE_RELATIONSHIP = "Large Relationship"
HIGH_RELATIONSHIP = "High Relationship"
MEDIUM_RELATIONSHIP = "Medium Relationship"
LOW_RELATIONSHIP = "Low Relationship"
MASS_RELATIONSHIP = "Mass Relationship"
VERY_LOW_RELATIONSHIP = "Very Low Relationship"

# Balance mix.
DEPOSIT_ONLY = "Deposit Only"
LOAN_ONLY = "Loan Only"
BALANCED = "Balanced Relationship"
LIQUIDITY_SURPLUS = "Liquidity Surplus Customer"
LEVERAGE_ORIENTED = "Leverage-Oriented Customer"
DUAL = "Dual Relationship"
NO_FINANCIAL = "No Financial Relationship"

# Product depth.
MULTI_PRODUCT = "Multi-Product Relationship"
SINGLE_GROUP = "Single Product Group Customer"
SHALLOW_GROUP = "Shallow Product Group Customer"
NO_PRODUCT = "No Product Customer"
STANDARD_PRODUCT = "Standard Relationship"

# Life cycle.
CLOSED_ACCOUNT = "Closed Account"
NEW_TO_BANK = "New to Bank"
FORMING = "Forming Relationship"
DORMANT = "Dormant Relationship"
GROWING = "Growing"
STABLE = "Stable / Maintaining"
SHRINKING = "Shrinking"
SHARPLY_DECLINING = "Sharply Declining"
UNDETERMINED = "Undetermined"

# Risk flag.
HIGH_RISK = "High Risk Identified"
NO_RISK_SCORE = "No Risk Score"
LOW_RISK = "Low Risk Identified"

# Value flag.
HIGH_VALUE = "High Value Identified"
LOW_VALUE = "Low Value Identified"

# Risk segment.
HIGH_VALUE_HIGH_RISK = "High Value - High Risk"
LOW_VALUE_HIGH_RISK = "Low Value - High Risk"
HIGH_VALUE_LOW_RISK = "High Value - Low Risk"
UNSCORED_RISK = "Unscored Risk"
LOW_VALUE_LOW_RISK = "Low Value - Low Risk"

# The twenty final action segments, in priority order 1 to 20.
FINAL_SEGMENT_LABELS = (
    "Risk - Needs Bad Debt Provision",
    "Risk - Needs Re-appraisal",
    "Risk with Collateral - Needs Control",
    "Potential Risk - Deposit Customer",
    "Potential Risk - No Product Relationship",
    "High Value Customer - Needs Retention",
    "High Value Customer - Needs Relationship Expansion",
    "Stable High Value Customer",
    "High Potential New Customer",
    "Cross-sell Potential Customer",
    "Passive Customer - No Product Used",
    "New Customer - Building Relationship",
    "Mature Customer",
    "Deep Relationship Customer - Needs Maintenance",
    "Stable Balanced Relationship Customer",
    "Deposit-Leaning Customer",
    "Loan-Leaning Customer",
    "Dormant Relationship Customer",
    "Closed / Inactive",
    "Base Customer / Standard Relationship",
)

# Priorities grouped by the care action they trigger.
AT_RISK_PRIORITIES = (1, 2, 3, 4, 5)
RETENTION_PRIORITIES = (6,)
CROSS_SELL_PRIORITIES = (7, 10)
ACTIVATION_PRIORITIES = (11, 18)
DORMANT_PRIORITIES = (18, 19)

# The seven classification columns of the segment table.
CLASSIFICATION_COLUMNS = (
    "value_segment",
    "relationship_segment",
    "product_segment",
    "life_cycle_segment",
    "risk_flag",
    "value_flag",
    "risk_segment",
)

BOOKS = ("deposit", "loan")
