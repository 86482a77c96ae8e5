-- Loans by first payout month and month end, with their non-performing part.
WITH current AS (
    SELECT * FROM loan_snapshots
    QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date
                               ORDER BY loaded_at DESC, balance DESC NULLS LAST, debt_group DESC NULLS LAST) = 1),
starts AS (
    SELECT account_id, CAST(date_trunc('month', min(coalesce(first_disbursement_date, open_date))) AS DATE) AS vintage
    FROM loan_accounts GROUP BY account_id),
sums AS (
    SELECT s.vintage, c.snapshot_date, count(*) AS accounts, CAST(sum(coalesce(c.balance, 0)) AS DECIMAL(29,2)) AS exposure,
           count(*) FILTER (c.debt_group IN (3, 4, 5)) AS npl_accounts,
           CAST(coalesce(sum(c.balance) FILTER (c.debt_group IN (3, 4, 5)), 0) AS DECIMAL(29,2)) AS npl_exposure
    FROM current c LEFT JOIN starts s USING (account_id) GROUP BY ALL)
SELECT vintage, snapshot_date, CAST(datediff('month', vintage, snapshot_date) AS INTEGER) AS months_on_book, accounts, exposure,
       npl_accounts, npl_exposure, CASE WHEN exposure <> 0 THEN CAST(npl_exposure AS DOUBLE) / CAST(exposure AS DOUBLE) END AS npl_ratio
FROM sums
