-- Keys delivered with more than one balance, with the first and final delivery.
WITH u AS (SELECT 'deposit' AS book, account_id, snapshot_date, balance, loaded_at FROM deposit_snapshots
           UNION ALL SELECT 'loan', account_id, snapshot_date, balance, loaded_at FROM loan_snapshots),
k AS (SELECT book, account_id, snapshot_date,
             count(DISTINCT balance) + max(CASE WHEN balance IS NULL THEN 1 ELSE 0 END) AS versions,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM u GROUP BY 1, 2, 3),
f AS (SELECT book, account_id, snapshot_date, balance,
             row_number() OVER (PARTITION BY book, account_id, snapshot_date
                                ORDER BY loaded_at ASC, balance DESC NULLS LAST) AS first_rank,
             row_number() OVER (PARTITION BY book, account_id, snapshot_date
                                ORDER BY loaded_at DESC, balance DESC NULLS LAST) AS last_rank
      FROM u)
SELECT k.book, k.account_id, k.snapshot_date, CAST(k.versions AS BIGINT) AS versions,
       k.first_loaded_at, k.last_loaded_at, a.balance AS first_balance, b.balance AS last_balance
FROM k
JOIN f a ON a.book = k.book AND a.account_id = k.account_id AND a.snapshot_date = k.snapshot_date AND a.first_rank = 1
JOIN f b ON b.book = k.book AND b.account_id = k.account_id AND b.snapshot_date = k.snapshot_date AND b.last_rank = 1
WHERE k.versions > 1
