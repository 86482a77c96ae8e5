-- Final per-customer positions at each book's latest month end.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book, account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM (SELECT 'deposit' AS book, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots UNION ALL SELECT 'loan', account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, debt_group, loaded_at FROM loan_snapshots) u) x WHERE rn = 1),
latest AS (SELECT book, max(snapshot_date) AS d FROM cur GROUP BY book),
owners AS (SELECT DISTINCT 'deposit' AS book, account_id, customer_id FROM deposit_accounts
           WHERE customer_id IN (SELECT customer_id FROM customers)
           UNION SELECT DISTINCT 'loan', account_id, customer_id FROM loan_accounts
           WHERE customer_id IN (SELECT customer_id FROM customers)),
owned AS (SELECT o.customer_id, c.book, c.balance FROM cur c
          JOIN latest l ON l.book = c.book AND l.d = c.snapshot_date
          JOIN owners o ON o.book = c.book AND o.account_id = c.account_id)
SELECT customer_id,
       (SELECT d FROM latest WHERE book = 'deposit') AS deposit_date,
       CAST(coalesce(sum(CASE WHEN book = 'deposit' THEN coalesce(balance, 0) END), 0) AS DECIMAL(29,2)) AS deposit_balance,
       (SELECT d FROM latest WHERE book = 'loan') AS loan_date,
       CAST(coalesce(sum(CASE WHEN book = 'loan' THEN coalesce(balance, 0) END), 0) AS DECIMAL(29,2)) AS loan_balance
FROM owned GROUP BY customer_id
