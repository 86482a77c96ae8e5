-- Exposure and provision per debt group at the as-of date, with the non-performing share.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY loaded_at DESC, balance DESC NULLS LAST, avg_balance_quarter DESC NULLS LAST, avg_balance_year DESC NULLS LAST, debt_group DESC NULLS LAST) AS rn FROM loan_snapshots) x WHERE rn = 1),
g AS (SELECT c.debt_group, count(*) AS accounts, CAST(sum(coalesce(c.balance, 0)) AS DECIMAL(29,2)) AS exposure
      FROM cur c, run WHERE c.snapshot_date = run.as_of GROUP BY c.debt_group),
r AS (SELECT * FROM (VALUES (1, 0.0), (2, 0.05), (3, 0.20), (4, 0.50), (5, 1.00)) t(debt_group, rate))
SELECT g.debt_group, g.accounts, g.exposure, CAST(r.rate AS DOUBLE) AS rate,
       CAST(round(g.exposure * CAST(r.rate AS DECIMAL(10,4)), 2) AS DECIMAL(29,2)) AS provision,
       CASE WHEN sum(g.exposure) OVER () <> 0
            THEN CAST(g.exposure AS DOUBLE) / CAST(sum(g.exposure) OVER () AS DOUBLE) END AS exposure_share,
       CASE WHEN sum(g.exposure) OVER () <> 0
            THEN CAST(coalesce(sum(CASE WHEN g.debt_group IN (3, 4, 5) THEN g.exposure END) OVER (), 0) AS DOUBLE)
                 / CAST(sum(g.exposure) OVER () AS DOUBLE) END AS npl_share
FROM g LEFT JOIN r ON r.debt_group = g.debt_group
