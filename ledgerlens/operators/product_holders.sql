-- Holders and penetration of each held product.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
holdings AS (
    SELECT customer_id, product_code FROM deposit_accounts
    WHERE product_code IS NOT NULL
      AND account_id IN (SELECT s.account_id FROM deposit_snapshots s, run WHERE s.snapshot_date = run.as_of)
    UNION
    SELECT customer_id, product_code FROM loan_accounts
    WHERE product_code IS NOT NULL
      AND account_id IN (SELECT s.account_id FROM loan_snapshots s, run WHERE s.snapshot_date = run.as_of)),
known AS (SELECT * FROM holdings WHERE customer_id IN (SELECT customer_id FROM customers))
SELECT k.product_code, p.product_group, p.product_name, count(DISTINCT k.customer_id) AS holders,
       count(DISTINCT k.customer_id) / (SELECT count(*) FROM customers) AS penetration
FROM known k LEFT JOIN products p ON p.product_code = k.product_code
GROUP BY k.product_code, p.product_group, p.product_name
