-- Catalogue product groups that cross-sell customers do not hold yet.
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
groups AS (SELECT product_group, CASE WHEN count(DISTINCT book) = 1 THEN max(book) ELSE 'mixed' END AS book
           FROM products WHERE product_group IS NOT NULL GROUP BY product_group),
held AS (SELECT DISTINCT h.customer_id, p.product_group FROM holdings h
         JOIN products p ON p.product_code = h.product_code WHERE p.product_group IS NOT NULL),
targets AS (SELECT customer_id FROM segments WHERE final_segmentation_priority IN (7, 10))
SELECT t.customer_id, g.product_group, g.book
FROM targets t, groups g
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.customer_id = t.customer_id AND h.product_group = g.product_group)
