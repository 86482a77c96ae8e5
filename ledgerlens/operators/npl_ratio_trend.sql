-- Non-performing share of the loan book at every loan month end (current versions).
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM loan_snapshots) x WHERE rn = 1),
d AS (SELECT snapshot_date,
             CAST(sum(coalesce(balance, 0)) AS DECIMAL(29,2)) AS exposure,
             CAST(coalesce(sum(CASE WHEN debt_group IN (3, 4, 5) THEN coalesce(balance, 0) END), 0) AS DECIMAL(29,2))
                 AS npl_exposure,
             count(CASE WHEN debt_group IN (3, 4, 5) THEN 1 END) AS npl_accounts
      FROM cur GROUP BY snapshot_date)
SELECT snapshot_date, exposure, npl_exposure,
       CASE WHEN exposure <> 0 THEN CAST(npl_exposure AS DOUBLE) / CAST(exposure AS DOUBLE) END AS npl_ratio,
       npl_accounts
FROM d
