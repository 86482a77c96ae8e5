-- Customers and loans by worst debt group at every loan month end (current versions).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM loan_snapshots) x WHERE rn = 1),
owners AS (SELECT DISTINCT account_id, customer_id FROM loan_accounts
           WHERE account_id IS NOT NULL AND customer_id IS NOT NULL),
per_customer AS (
    SELECT c.snapshot_date, o.customer_id, max(coalesce(c.debt_group, 0)) AS worst,
           sum(coalesce(c.balance, 0)) AS bal
    FROM cur c JOIN owners o ON o.account_id = c.account_id
    GROUP BY c.snapshot_date, o.customer_id)
SELECT snapshot_date, CAST(worst AS INTEGER) AS worst_debt_group, count(*) AS customers,
       CAST(sum(bal) AS DECIMAL(38,2)) AS loan_balance
FROM per_customer GROUP BY snapshot_date, worst
