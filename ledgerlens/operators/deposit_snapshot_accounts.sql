-- Distinct deposit account tuples reporting at the as-of date.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of)
SELECT DISTINCT a.customer_id, a.account_id, a.product_code, a.open_date, a.close_date
FROM deposit_accounts a
WHERE a.account_id IN (SELECT s.account_id FROM deposit_snapshots s, run WHERE s.snapshot_date = run.as_of)
