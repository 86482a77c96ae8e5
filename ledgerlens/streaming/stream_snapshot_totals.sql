-- Final per-date book totals once every snapshot row has arrived.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book, account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM (SELECT 'deposit' AS book, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots UNION ALL SELECT 'loan', account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, debt_group, loaded_at FROM loan_snapshots) u) x WHERE rn = 1),
counts AS (SELECT book, snapshot_date, count(*) AS rows_received FROM (
               SELECT 'deposit' AS book, snapshot_date FROM deposit_snapshots
               UNION ALL SELECT 'loan', snapshot_date FROM loan_snapshots) u GROUP BY 1, 2)
SELECT c.book, c.snapshot_date, n.rows_received, count(*) AS accounts,
       CAST(sum(coalesce(c.balance, 0)) AS DECIMAL(29,2)) AS balance
FROM cur c JOIN counts n ON n.book = c.book AND n.snapshot_date = c.snapshot_date
GROUP BY c.book, c.snapshot_date, n.rows_received
