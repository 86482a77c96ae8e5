-- Customers, balances and managers behind each care action.
WITH t AS (SELECT CASE WHEN s.final_segmentation_priority = 6 THEN 'retention'
                  WHEN s.final_segmentation_priority IN (7, 10) THEN 'cross_sell'
                  ELSE 'activation' END AS action,
             s.current_deposit_balance AS d, s.current_loan_balance AS l, c.relationship_manager AS rm
      FROM segments s JOIN customers c ON c.customer_id = s.customer_id
      WHERE s.final_segmentation_priority IN (6, 7, 10, 11, 18)),
a AS (SELECT * FROM (VALUES ('retention'), ('cross_sell'), ('activation')) v(action))
SELECT a.action, count(t.action) AS customers,
       CAST(coalesce(sum(t.d), 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(sum(t.l), 0) AS DECIMAL(38,2)) AS loan_balance,
       count(DISTINCT t.rm) AS managers
FROM a LEFT JOIN t ON t.action = a.action GROUP BY a.action
