-- At-risk customers over the five risk priorities.
WITH pr AS (SELECT CAST(range + 1 AS INTEGER) AS priority FROM range(5)),
agg AS (SELECT final_segmentation_priority AS priority, count(*) AS n, sum(current_loan_balance) AS l
        FROM segments WHERE final_segmentation_priority BETWEEN 1 AND 5 GROUP BY 1)
SELECT pr.priority,
       (['Risk - Needs Bad Debt Provision', 'Risk - Needs Re-appraisal',
         'Risk with Collateral - Needs Control', 'Potential Risk - Deposit Customer',
         'Potential Risk - No Product Relationship'])[pr.priority] AS label,
       CAST(coalesce(n, 0) AS BIGINT) AS customers,
       CAST(coalesce(l, 0) AS DECIMAL(38,2)) AS loan_balance,
       CASE WHEN sum(coalesce(n, 0)) OVER () > 0 THEN coalesce(n, 0) / sum(coalesce(n, 0)) OVER () END AS share
FROM pr LEFT JOIN agg ON agg.priority = pr.priority
