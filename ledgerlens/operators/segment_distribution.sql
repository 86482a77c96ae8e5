-- Customers, share and balances for all twenty final segments.
WITH pr AS (SELECT CAST(range + 1 AS INTEGER) AS priority FROM range(20)),
agg AS (SELECT final_segmentation_priority AS priority, count(*) AS n,
               sum(current_deposit_balance) AS d, sum(current_loan_balance) AS l
        FROM segments GROUP BY 1)
SELECT pr.priority, (['Risk - Needs Bad Debt Provision', 'Risk - Needs Re-appraisal', 'Risk with Collateral - Needs Control', 'Potential Risk - Deposit Customer', 'Potential Risk - No Product Relationship', 'High Value Customer - Needs Retention', 'High Value Customer - Needs Relationship Expansion', 'Stable High Value Customer', 'High Potential New Customer', 'Cross-sell Potential Customer', 'Passive Customer - No Product Used', 'New Customer - Building Relationship', 'Mature Customer', 'Deep Relationship Customer - Needs Maintenance', 'Stable Balanced Relationship Customer', 'Deposit-Leaning Customer', 'Loan-Leaning Customer', 'Dormant Relationship Customer', 'Closed / Inactive', 'Base Customer / Standard Relationship'])[pr.priority] AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS customers,
       CASE WHEN sum(coalesce(n, 0)) OVER () > 0
            THEN coalesce(n, 0) / sum(coalesce(n, 0)) OVER () END AS share,
       CAST(coalesce(d, 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(l, 0) AS DECIMAL(38,2)) AS loan_balance
FROM pr LEFT JOIN agg ON agg.priority = pr.priority
