-- At-risk, provision and collateral headline figures.
SELECT count(CASE WHEN final_segmentation_priority BETWEEN 1 AND 5 THEN 1 END) AS at_risk_customers,
       CAST(coalesce(sum(CASE WHEN final_segmentation_priority BETWEEN 1 AND 5 THEN current_loan_balance END), 0)
            AS DECIMAL(38,2)) AS at_risk_loan_balance,
       count(CASE WHEN final_segmentation_priority = 1 THEN 1 END) AS provision_customers,
       CAST(coalesce(sum(CASE WHEN final_segmentation_priority = 1 THEN current_loan_balance END), 0)
            AS DECIMAL(38,2)) AS provision_loan_balance,
       count(CASE WHEN final_segmentation_priority BETWEEN 1 AND 5 AND has_collateral_loan = 1 THEN 1 END)
           AS collateral_customers,
       CAST(coalesce(sum(CASE WHEN final_segmentation_priority BETWEEN 1 AND 5 AND has_collateral_loan = 1
                              THEN current_loan_balance END), 0) AS DECIMAL(38,2)) AS collateral_loan_balance
FROM segments
