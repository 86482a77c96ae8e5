-- The three products most often held with what a customer has; no loans for high-risk customers.
WITH held AS (
    SELECT customer_id, product_code FROM deposit_accounts
    WHERE account_id IN (SELECT account_id FROM deposit_snapshots WHERE snapshot_date = $as_of)
    UNION SELECT customer_id, product_code FROM loan_accounts
    WHERE account_id IN (SELECT account_id FROM loan_snapshots WHERE snapshot_date = $as_of)),
known AS (SELECT * FROM held WHERE product_code IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
holders AS (SELECT product_code, count(*) AS n FROM known GROUP BY ALL),
ties AS (
    SELECT a.product_code AS because_of, b.product_code, count(*) / any_value(h.n) AS strength
    FROM known a JOIN known b USING (customer_id) JOIN holders h ON h.product_code = a.product_code GROUP BY ALL),
offers AS (
    SELECT k.customer_id, t.product_code, t.because_of, t.strength
    FROM known k JOIN ties t ON t.because_of = k.product_code JOIN products p ON p.product_code = t.product_code
    JOIN segments s ON s.customer_id = k.customer_id
    WHERE NOT (p.book = 'LOAN' AND s.risk_flag = 'High Risk Identified')
      AND (k.customer_id, t.product_code) NOT IN (SELECT (customer_id, product_code) FROM known)
    QUALIFY row_number() OVER (PARTITION BY k.customer_id, t.product_code ORDER BY t.strength DESC, t.because_of) = 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY strength DESC, product_code) AS INTEGER) AS rank,
       product_code, because_of, strength
FROM offers QUALIFY rank <= 3
