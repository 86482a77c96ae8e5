-- Distinct (customer, product) pairs held through reporting accounts of either book.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of)
SELECT customer_id, product_code FROM deposit_accounts
WHERE product_code IS NOT NULL
  AND account_id IN (SELECT s.account_id FROM deposit_snapshots s, run WHERE s.snapshot_date = run.as_of)
UNION
SELECT customer_id, product_code FROM loan_accounts
WHERE product_code IS NOT NULL
  AND account_id IN (SELECT s.account_id FROM loan_snapshots s, run WHERE s.snapshot_date = run.as_of)
