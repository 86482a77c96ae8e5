-- Customers and active accounts to activate per department, with share and rank.
WITH d AS (SELECT c.department, count(*) AS customers, CAST(sum(s.num_active_accounts) AS BIGINT) AS active_accounts
      FROM segments s JOIN customers c ON c.customer_id = s.customer_id
      WHERE s.final_segmentation_priority IN (11, 18) GROUP BY c.department)
SELECT department, customers, active_accounts, customers / sum(customers) OVER () AS share,
       CAST(rank() OVER (ORDER BY customers DESC) AS INTEGER) AS rank
FROM d
