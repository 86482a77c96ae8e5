-- Balance facts with the owner, product and branch that each account leads to.
WITH rows AS (
    SELECT 'deposit' AS book, account_id, snapshot_date, balance, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots
    UNION ALL SELECT 'loan', account_id, snapshot_date, balance, debt_group, loaded_at FROM loan_snapshots),
current AS (
    SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY book, account_id, snapshot_date
                                                  ORDER BY loaded_at DESC, balance DESC NULLS LAST, debt_group DESC NULLS LAST) = 1),
accounts AS (
    SELECT 'deposit' AS book, account_id, customer_id, product_code FROM deposit_accounts
    UNION ALL SELECT 'loan', account_id, customer_id, product_code FROM loan_accounts),
owners AS (
    SELECT book, account_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN any_value(customer_id) END AS customer_id,
           CASE WHEN count(DISTINCT product_code) = 1 THEN any_value(product_code) END AS product_code
    FROM accounts GROUP BY ALL)
SELECT r.book, r.account_id, r.snapshot_date, coalesce(c.customer_id, -1) AS customer_id, coalesce(p.product_code, -1) AS product_code,
       coalesce(b.branch_code, 'UNKNOWN') AS branch_code, r.balance, r.debt_group
FROM current r LEFT JOIN owners o ON o.book = r.book AND o.account_id = r.account_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN products p ON p.product_code = o.product_code
LEFT JOIN branches b ON b.branch_code = c.branch
