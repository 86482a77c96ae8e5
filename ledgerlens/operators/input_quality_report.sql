-- Offending row counts per input table and check.
WITH
cust AS (SELECT customer_id, count(*) AS n FROM customers GROUP BY customer_id),
acct AS (
    SELECT 'deposit_accounts' AS t, account_id, customer_id, product_code, open_date, close_date FROM deposit_accounts
    UNION ALL SELECT 'loan_accounts', account_id, customer_id, product_code, open_date, close_date FROM loan_accounts),
acct_rows AS (
    SELECT 'deposit_accounts' AS t,
           (SELECT count(*) FROM deposit_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deposit_accounts)) AS rep
    UNION ALL
    SELECT 'loan_accounts',
           (SELECT count(*) FROM loan_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_accounts))),
snap AS (
    SELECT 'deposit_snapshots' AS t, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year,
           CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots
    UNION ALL SELECT 'loan_snapshots', account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year,
           debt_group, loaded_at FROM loan_snapshots),
keys AS (SELECT t, account_id, snapshot_date, count(*) AS n,
                count(DISTINCT (balance, avg_balance_quarter, avg_balance_year, debt_group)) AS versions
         FROM snap GROUP BY 1, 2, 3),
known AS (SELECT DISTINCT 'deposit_snapshots' AS t, account_id FROM deposit_accounts WHERE account_id IS NOT NULL
          UNION SELECT DISTINCT 'loan_snapshots', account_id FROM loan_accounts WHERE account_id IS NOT NULL),
snap_rows AS (
    SELECT 'deposit_snapshots' AS t,
           (SELECT count(*) FROM deposit_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deposit_snapshots)) AS rep
    UNION ALL
    SELECT 'loan_snapshots',
           (SELECT count(*) FROM loan_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_snapshots)))
SELECT 'customers' AS table_name, 'null_key' AS "check",
       CAST(coalesce((SELECT sum(n) FROM cust WHERE customer_id IS NULL), 0) AS BIGINT) AS violations
UNION ALL SELECT 'customers', 'repeated_key', CAST(coalesce((SELECT sum(n - 1) FROM cust WHERE customer_id IS NOT NULL), 0) AS BIGINT)
UNION ALL
SELECT t, c, CAST(v AS BIGINT) FROM (
    SELECT t,
           count(CASE WHEN account_id IS NULL THEN 1 END) AS null_account_id,
           count(CASE WHEN customer_id IS NULL THEN 1 END) AS null_customer_id,
           count(CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 1 END)
               AS orphan_customer,
           count(CASE WHEN product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products) THEN 1 END)
               AS unknown_product,
           count(CASE WHEN close_date < open_date THEN 1 END) AS close_before_open
    FROM acct GROUP BY t) x
UNPIVOT (v FOR c IN (null_account_id, null_customer_id, orphan_customer, unknown_product, close_before_open))
UNION ALL SELECT t, 'repeated_row', CAST(rep AS BIGINT) FROM acct_rows
UNION ALL SELECT t, 'repeated_row', CAST(rep AS BIGINT) FROM snap_rows
UNION ALL
SELECT t, c, CAST(v AS BIGINT) FROM (
    SELECT k.t,
           sum(k.n - 1) AS repeated_key,
           coalesce(sum(CASE WHEN k.versions > 1 THEN k.n END), 0) AS restated,
           coalesce(sum(CASE WHEN kn.account_id IS NULL THEN k.n END), 0) AS orphan_account
    FROM keys k LEFT JOIN known kn ON kn.t = k.t AND kn.account_id = k.account_id GROUP BY k.t) y
UNPIVOT (v FOR c IN (repeated_key, restated, orphan_account))
UNION ALL
SELECT t, c, CAST(v AS BIGINT) FROM (
    SELECT t, count(CASE WHEN balance IS NULL THEN 1 END) AS null_balance,
           count(CASE WHEN loaded_at >= CAST(snapshot_date + INTERVAL 2 DAY AS TIMESTAMP) THEN 1 END) AS late
    FROM snap GROUP BY t) z
UNPIVOT (v FOR c IN (null_balance, late))
