-- Co-holding of every ordered product pair among known customers.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
holdings AS (
    SELECT customer_id, product_code FROM deposit_accounts
    WHERE product_code IS NOT NULL
      AND account_id IN (SELECT s.account_id FROM deposit_snapshots s, run WHERE s.snapshot_date = run.as_of)
    UNION
    SELECT customer_id, product_code FROM loan_accounts
    WHERE product_code IS NOT NULL
      AND account_id IN (SELECT s.account_id FROM loan_snapshots s, run WHERE s.snapshot_date = run.as_of)),
known AS (SELECT * FROM holdings WHERE customer_id IN (SELECT customer_id FROM customers)),
pairs AS (SELECT a.product_code AS row_product, b.product_code AS col_product, count(*) AS both_holders
          FROM known a JOIN known b ON a.customer_id = b.customer_id GROUP BY 1, 2),
rows AS (SELECT product_code, count(*) AS row_holders FROM known GROUP BY 1)
SELECT p.row_product, p.col_product, p.both_holders, r.row_holders, p.both_holders / r.row_holders AS share
FROM pairs p JOIN rows r ON r.product_code = p.row_product
