-- Snapshot rows failing a check, with the first reason that applies.
WITH u AS (SELECT 'deposit' AS book, account_id, snapshot_date, balance, loaded_at FROM deposit_snapshots
           UNION ALL SELECT 'loan', account_id, snapshot_date, balance, loaded_at FROM loan_snapshots),
known AS (SELECT DISTINCT 'deposit' AS book, account_id FROM deposit_accounts WHERE account_id IS NOT NULL
          UNION SELECT DISTINCT 'loan', account_id FROM loan_accounts WHERE account_id IS NOT NULL),
r AS (SELECT u.book, u.account_id, u.snapshot_date, u.loaded_at,
             CASE WHEN k.account_id IS NULL THEN 'orphan_account'
                  WHEN u.snapshot_date <> last_day(u.snapshot_date) THEN 'not_month_end'
                  WHEN u.balance IS NULL THEN 'null_balance' END AS reason
      FROM u LEFT JOIN known k ON k.book = u.book AND k.account_id = u.account_id)
SELECT * FROM r WHERE reason IS NOT NULL
