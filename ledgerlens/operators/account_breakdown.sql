-- One row per account of a known customer with its as-of balance and share.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
acc AS (SELECT 'deposit' AS book, account_id, customer_id, product_code, open_date, close_date, maturity_date
        FROM deposit_accounts
        UNION ALL SELECT 'loan', account_id, customer_id, product_code, open_date, close_date, maturity_date
        FROM loan_accounts),
a AS (SELECT book, account_id, max(customer_id) AS customer_id, max(product_code) AS product_code,
             max(open_date) AS open_date,
             CASE WHEN count(*) = count(close_date) THEN max(close_date) END AS close_date,
             max(maturity_date) AS maturity_date
      FROM acc WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
      GROUP BY book, account_id),
facts AS (SELECT 'deposit' AS book, account_id, sum(coalesce(balance, 0)) AS bal FROM deposit_snapshots
          WHERE snapshot_date = (SELECT as_of FROM run) GROUP BY account_id
          UNION ALL SELECT 'loan', account_id, sum(coalesce(balance, 0)) FROM loan_snapshots
          WHERE snapshot_date = (SELECT as_of FROM run) GROUP BY account_id),
b AS (SELECT a.*, CAST(coalesce(f.bal, 0) AS DECIMAL(29,2)) AS balance
      FROM a LEFT JOIN facts f ON f.book = a.book AND f.account_id = a.account_id)
SELECT b.customer_id, b.book, b.account_id, b.product_code, p.product_group, b.open_date, b.close_date,
       b.maturity_date, b.balance,
       CASE WHEN sum(b.balance) OVER (PARTITION BY b.customer_id) <> 0
            THEN CAST(b.balance AS DOUBLE) / CAST(sum(b.balance) OVER (PARTITION BY b.customer_id) AS DOUBLE)
       END AS share_of_customer,
       b.close_date IS NULL OR b.close_date > (SELECT as_of FROM run) AS is_active
FROM b LEFT JOIN products p ON p.product_code = b.product_code
