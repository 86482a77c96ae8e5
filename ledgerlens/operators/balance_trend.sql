-- Monthly deposit and loan totals on each book's last month end, their gap and sign changes.
WITH cur AS (
    SELECT * FROM (
        SELECT book, account_id, snapshot_date, balance,
               row_number() OVER (PARTITION BY book, account_id, snapshot_date
                                  ORDER BY loaded_at DESC, balance DESC NULLS LAST,
                                           avg_balance_quarter DESC NULLS LAST,
                                           avg_balance_year DESC NULLS LAST,
                                           debt_group DESC NULLS LAST) AS rn
        FROM (SELECT 'deposit' AS book, account_id, snapshot_date, balance, avg_balance_quarter,
                     avg_balance_year, CAST(NULL AS INTEGER) AS debt_group, loaded_at FROM deposit_snapshots
              UNION ALL
              SELECT 'loan', account_id, snapshot_date, balance, avg_balance_quarter,
                     avg_balance_year, debt_group, loaded_at FROM loan_snapshots) u) x
    WHERE rn = 1),
per_date AS (SELECT book, snapshot_date, sum(coalesce(balance, 0)) AS total FROM cur GROUP BY 1, 2),
latest AS (SELECT book, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, max(snapshot_date) AS d
           FROM per_date GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM latest),
m AS (
    SELECT months.month, dl.d AS deposit_date, CAST(dp.total AS DECIMAL(29,2)) AS deposit_balance,
           ll.d AS loan_date, CAST(lp.total AS DECIMAL(29,2)) AS loan_balance
    FROM months
    LEFT JOIN latest dl ON dl.month = months.month AND dl.book = 'deposit'
    LEFT JOIN per_date dp ON dp.book = 'deposit' AND dp.snapshot_date = dl.d
    LEFT JOIN latest ll ON ll.month = months.month AND ll.book = 'loan'
    LEFT JOIN per_date lp ON lp.book = 'loan' AND lp.snapshot_date = ll.d),
g AS (SELECT *, CAST(deposit_balance - loan_balance AS DECIMAL(30,2)) AS gap FROM m),
p AS (SELECT *, last_value(gap IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS prev_gap FROM g)
SELECT month, deposit_date, deposit_balance, loan_date, loan_balance, gap,
       CASE WHEN gap IS NULL THEN false
            WHEN prev_gap IS NULL THEN NULL
            ELSE sign(gap) * sign(prev_gap) < 0 END AS sign_change
FROM p
