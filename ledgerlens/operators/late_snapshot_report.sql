-- Rows, late rows and the latest load per book and month end.
SELECT book, snapshot_date, count(*) AS rows,
       count(CASE WHEN loaded_at >= CAST(snapshot_date + INTERVAL 2 DAY AS TIMESTAMP) THEN 1 END) AS late_rows,
       CAST(datediff('day', snapshot_date, CAST(max(loaded_at) AS DATE)) AS INTEGER) AS max_delay_days,
       max(loaded_at) AS last_loaded_at
FROM (SELECT 'deposit' AS book, snapshot_date, loaded_at FROM deposit_snapshots
      UNION ALL SELECT 'loan', snapshot_date, loaded_at FROM loan_snapshots) u
GROUP BY book, snapshot_date
