-- Holders of each product lacking each other product.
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
rows AS (SELECT product_code, count(*) AS row_holders FROM known GROUP BY 1),
pairs AS (SELECT a.product_code AS row_product, b.product_code AS col_product, count(*) AS both_holders
          FROM known a JOIN known b ON a.customer_id = b.customer_id GROUP BY 1, 2)
SELECT r.product_code AS row_product, c.product_code AS col_product, r.row_holders,
       r.row_holders - coalesce(p.both_holders, 0) AS lacking,
       (r.row_holders - coalesce(p.both_holders, 0)) / r.row_holders AS lacking_share
FROM rows r JOIN rows c ON c.product_code <> r.product_code
LEFT JOIN pairs p ON p.row_product = r.product_code AND p.col_product = c.product_code
