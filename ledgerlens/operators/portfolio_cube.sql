-- Customers and balances for every subset of tier, area and product group.
WITH pairs AS (
    SELECT a.customer_id, a.product_code, coalesce(s.balance, 0) AS deposit, 0 AS loan
    FROM deposit_accounts a JOIN deposit_snapshots s ON s.account_id = a.account_id AND s.snapshot_date = $as_of
    UNION ALL
    SELECT a.customer_id, a.product_code, 0, coalesce(s.balance, 0)
    FROM loan_accounts a JOIN loan_snapshots s ON s.account_id = a.account_id AND s.snapshot_date = $as_of),
active AS (
    SELECT customer_id FROM deposit_accounts WHERE close_date IS NULL OR close_date > $as_of
    UNION SELECT customer_id FROM loan_accounts WHERE close_date IS NULL OR close_date > $as_of),
lines AS (
    SELECT c.customer_id, CASE WHEN v.customer_id IS NOT NULL THEN c.customer_id END AS active_id, c.tier_name, b.area,
           p.product_group, x.deposit, x.loan
    FROM customers c LEFT JOIN branches b ON b.branch_code = c.branch LEFT JOIN pairs x ON x.customer_id = c.customer_id
    LEFT JOIN products p ON p.product_code = x.product_code LEFT JOIN active v ON v.customer_id = c.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(tier_name) = 0 THEN 'tier_name' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(product_group) = 0 THEN 'product_group' END) AS grouped_by,
       tier_name, area, product_group, count(DISTINCT customer_id) AS customers, count(DISTINCT active_id) AS active_customers,
       CAST(coalesce(sum(deposit), 0) AS DECIMAL(38,2)) AS deposit_balance, CAST(coalesce(sum(loan), 0) AS DECIMAL(38,2)) AS loan_balance,
       CAST(coalesce(sum(deposit + loan), 0) AS DECIMAL(38,2)) AS total_value
FROM lines GROUP BY CUBE (tier_name, area, product_group)
