-- Headline portfolio figures at the as-of date.
WITH run AS (SELECT CAST($as_of AS DATE) AS as_of)
SELECT min(run.as_of) AS as_of_date, count(s.customer_id) AS customers,
       count(CASE WHEN s.num_active_accounts > 0 THEN 1 END) AS active_customers,
       CAST(coalesce(sum(s.current_deposit_balance), 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(sum(s.current_loan_balance), 0) AS DECIMAL(38,2)) AS loan_balance,
       CAST(coalesce(sum(s.total_relationship_value), 0) AS DECIMAL(38,2)) AS total_value
FROM run LEFT JOIN segments s ON true
