-- Each relationship manager's customers, balances and care-action counts.
SELECT c.relationship_manager, count(*) AS customers,
       CAST(coalesce(sum(s.current_deposit_balance), 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(sum(s.current_loan_balance), 0) AS DECIMAL(38,2)) AS loan_balance,
       count(CASE WHEN s.final_segmentation_priority BETWEEN 1 AND 5 THEN 1 END) AS at_risk,
       count(CASE WHEN s.final_segmentation_priority = 6 THEN 1 END) AS retention,
       count(CASE WHEN s.final_segmentation_priority IN (7, 10) THEN 1 END) AS cross_sell,
       count(CASE WHEN s.final_segmentation_priority IN (11, 18) THEN 1 END) AS activation
FROM segments s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY c.relationship_manager
