-- Loan accounts and balances moving between debt groups across consecutive month ends.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM loan_snapshots) x WHERE rn = 1),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM cur) x)
SELECT n.snapshot_date, CAST(coalesce(p.debt_group, 0) AS INTEGER) AS from_group,
       CAST(coalesce(n.debt_group, 0) AS INTEGER) AS to_group, count(*) AS accounts,
       CAST(sum(coalesce(n.balance, 0)) AS DECIMAL(29,2)) AS balance
FROM cur n JOIN dates d ON d.snapshot_date = n.snapshot_date AND d.prev IS NOT NULL
JOIN cur p ON p.account_id = n.account_id AND p.snapshot_date = d.prev
GROUP BY 1, 2, 3
