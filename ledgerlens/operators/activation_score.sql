-- Activation score of passive and dormant customers.
SELECT s.customer_id, s.final_segmentation_priority, c.department,
       CAST(least(50, floor(s.relationship_tenure_days / 73)) + 10 * least(s.num_active_accounts, 3)
            + CASE WHEN s.risk_flag = 'Low Risk Identified' THEN 20 ELSE 0 END AS INTEGER) AS activation_score
FROM segments s JOIN customers c ON c.customer_id = s.customer_id
WHERE s.final_segmentation_priority IN (11, 18)
