-- High-value customers' active accounts maturing within 90 days.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of),
acc AS (
    SELECT book, account_id, min(customer_id) AS customer_id, max(customer_id) AS max_customer,
           count(*) AS n, count(customer_id) AS owned,
           max(CASE WHEN close_date IS NULL OR close_date > (SELECT as_of FROM run) THEN 1 ELSE 0 END) AS active,
           max(maturity_date) AS maturity_date
    FROM (SELECT 'deposit' AS book, account_id, customer_id, close_date, maturity_date FROM deposit_accounts
          UNION ALL
          SELECT 'loan', account_id, customer_id, close_date, maturity_date FROM loan_accounts) u
    WHERE account_id IS NOT NULL GROUP BY book, account_id),
facts AS (
    SELECT 'deposit' AS book, account_id, sum(coalesce(balance, 0)) AS bal FROM deposit_snapshots
    WHERE snapshot_date = (SELECT as_of FROM run) GROUP BY account_id
    UNION ALL
    SELECT 'loan', account_id, sum(coalesce(balance, 0)) FROM loan_snapshots
    WHERE snapshot_date = (SELECT as_of FROM run) GROUP BY account_id),
maturing AS (
    SELECT a.customer_id, a.book, a.account_id, a.maturity_date,
           CAST(coalesce(f.bal, 0) AS DECIMAL(29,2)) AS balance
    FROM acc a LEFT JOIN facts f ON f.book = a.book AND f.account_id = a.account_id
    WHERE a.customer_id = a.max_customer AND a.n = a.owned AND a.active = 1
      AND a.maturity_date > (SELECT as_of FROM run)
      AND a.customer_id IN (SELECT customer_id FROM customers)
      AND a.maturity_date <= (SELECT as_of FROM run) + INTERVAL 90 DAY)
SELECT m.customer_id, c.relationship_manager, m.book, m.account_id, m.maturity_date,
       CAST(datediff('day', (SELECT as_of FROM run), m.maturity_date) AS INTEGER) AS days_to_maturity,
       m.balance, s.final_segmentation_priority
FROM maturing m JOIN segments s ON s.customer_id = m.customer_id
JOIN customers c ON c.customer_id = m.customer_id
WHERE s.value_flag = 'High Value Identified'
