-- The curated snapshot table: one current version per book, account and month end.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book, account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM (SELECT 'deposit' AS book, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots UNION ALL SELECT 'loan', account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, debt_group, loaded_at FROM loan_snapshots) u) x WHERE rn = 1)
SELECT book, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, debt_group, loaded_at
FROM cur
