-- Secured reporting loans of priority-3 customers with product group and as-of balance.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
loans AS (
    SELECT a.customer_id, a.account_id, max(a.product_code) AS product_code
    FROM loan_accounts a
    WHERE a.account_id IN (SELECT s.account_id FROM loan_snapshots s, run WHERE s.snapshot_date = run.as_of)
      AND a.product_code IS NOT NULL AND a.product_code NOT IN (5501, 5502, 5528, 6000, 6300)
      AND a.customer_id IN (SELECT customer_id FROM segments WHERE final_segmentation_priority = 3)
    GROUP BY a.customer_id, a.account_id),
bal AS (SELECT s.account_id, sum(coalesce(s.balance, 0)) AS b FROM loan_snapshots s, run
        WHERE s.snapshot_date = run.as_of GROUP BY s.account_id)
SELECT l.customer_id, l.account_id, l.product_code, p.product_group,
       CAST(coalesce(bal.b, 0) AS DECIMAL(29,2)) AS balance
FROM loans l LEFT JOIN bal ON bal.account_id = l.account_id
LEFT JOIN products p ON p.product_code = l.product_code
