-- Closing balances by quarter and the accounts behind each change.
WITH rows AS (
    SELECT 'deposit' AS book, account_id, snapshot_date, balance, loaded_at FROM deposit_snapshots
    UNION ALL SELECT 'loan', account_id, snapshot_date, balance, loaded_at FROM loan_snapshots),
current AS (
    SELECT book, account_id, snapshot_date, coalesce(balance, 0) AS balance FROM rows
    QUALIFY row_number() OVER (PARTITION BY book, account_id, snapshot_date ORDER BY loaded_at DESC, rows.balance DESC NULLS LAST) = 1),
closings AS (
    SELECT book, CAST(date_trunc('quarter', snapshot_date) AS DATE) AS period_start, max(snapshot_date) AS closing_date
    FROM rows GROUP BY ALL),
steps AS (SELECT *, lag(closing_date) OVER (PARTITION BY book ORDER BY period_start) AS opening_date FROM closings),
sides AS (
    SELECT s.book, s.period_start, c.account_id, c.balance AS now, NULL AS before
    FROM steps s JOIN current c ON c.book = s.book AND c.snapshot_date = s.closing_date
    UNION ALL
    SELECT s.book, s.period_start, c.account_id, NULL, c.balance
    FROM steps s JOIN current c ON c.book = s.book AND c.snapshot_date = s.opening_date),
moves AS (SELECT book, period_start, account_id, sum(now) AS now, sum(before) AS before FROM sides GROUP BY ALL),
sums AS (
    SELECT book, period_start, coalesce(sum(before), 0) AS opening, coalesce(sum(now) FILTER (before IS NULL), 0) AS arrived,
           -coalesce(sum(before) FILTER (now IS NULL), 0) AS departed, coalesce(sum(now - before) FILTER (now > before), 0) AS up,
           coalesce(sum(now - before) FILTER (now < before), 0) AS down, coalesce(sum(now), 0) AS closing
    FROM moves GROUP BY ALL)
SELECT s.book, s.period_start, s.closing_date,
       CASE WHEN opening_date IS NOT NULL THEN CAST(x.opening AS DECIMAL(29,2)) END AS opening_balance,
       CASE WHEN opening_date IS NOT NULL THEN CAST(x.arrived AS DECIMAL(29,2)) END AS new_accounts,
       CASE WHEN opening_date IS NOT NULL THEN CAST(x.departed AS DECIMAL(29,2)) END AS departed_accounts,
       CASE WHEN opening_date IS NOT NULL THEN CAST(x.up AS DECIMAL(29,2)) END AS increases,
       CASE WHEN opening_date IS NOT NULL THEN CAST(x.down AS DECIMAL(29,2)) END AS decreases,
       CAST(x.closing AS DECIMAL(29,2)) AS closing_balance,
       CAST((SELECT closing FROM sums d WHERE d.book = 'deposit' AND d.period_start = s.period_start)
            - (SELECT closing FROM sums l WHERE l.book = 'loan' AND l.period_start = s.period_start) AS DECIMAL(30,2)) AS gap
FROM steps s JOIN sums x USING (book, period_start)
