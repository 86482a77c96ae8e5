-- Open accounts without a snapshot row on one of their book's month ends.
WITH acc AS (SELECT 'deposit' AS book, account_id, customer_id, open_date, close_date FROM deposit_accounts
             UNION ALL SELECT 'loan', account_id, customer_id, open_date, close_date FROM loan_accounts),
snaps AS (SELECT DISTINCT 'deposit' AS book, account_id, snapshot_date FROM deposit_snapshots
          UNION SELECT DISTINCT 'loan', account_id, snapshot_date FROM loan_snapshots),
dates AS (SELECT DISTINCT book, snapshot_date FROM snaps),
expected AS (
    SELECT a.book, a.account_id, d.snapshot_date, max(a.customer_id) AS customer_id
    FROM acc a JOIN dates d ON d.book = a.book
    WHERE a.account_id IS NOT NULL AND a.open_date IS NOT NULL AND a.open_date <= d.snapshot_date
      AND (a.close_date IS NULL OR a.close_date > d.snapshot_date)
    GROUP BY 1, 2, 3)
SELECT e.book, e.account_id, e.snapshot_date, e.customer_id FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM snaps s WHERE s.book = e.book AND s.account_id = e.account_id
                                         AND s.snapshot_date = e.snapshot_date)
