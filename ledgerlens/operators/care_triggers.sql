-- One care action per customer in a retention, cross-sell or activation priority.
SELECT s.customer_id, s.final_segmentation_priority,
       CASE WHEN s.final_segmentation_priority = 6 THEN 'retention'
            WHEN s.final_segmentation_priority IN (7, 10) THEN 'cross_sell'
            ELSE 'activation' END AS action,
       c.relationship_manager, c.branch, c.department
FROM segments s JOIN customers c ON c.customer_id = s.customer_id
WHERE s.final_segmentation_priority IN (6, 7, 10, 11, 18)
