-- One alert per loan account first seen non-performing, from current versions.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book, account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM (SELECT 'deposit' AS book, account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots UNION ALL SELECT 'loan', account_id, snapshot_date, balance, avg_balance_quarter, avg_balance_year, debt_group, loaded_at FROM loan_snapshots) u) x WHERE rn = 1),
npl AS (SELECT account_id, snapshot_date, debt_group, balance,
               row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date) AS r
        FROM cur WHERE book = 'loan' AND debt_group IN (3, 4, 5)),
owner AS (SELECT account_id, CASE WHEN count(DISTINCT customer_id) = 1 THEN max(customer_id) END AS customer_id
          FROM loan_accounts WHERE account_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY account_id)
SELECT n.account_id, n.snapshot_date AS first_npl_date, n.debt_group, n.balance, o.customer_id
FROM npl n LEFT JOIN owner o ON o.account_id = n.account_id
WHERE n.r = 1
