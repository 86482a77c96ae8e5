-- Profiles of customer 3099999999 and of customers whose name contains 'lâm nguyệt'.
SELECT s.customer_id, s.customer_name, s.tier_name, s.age_group, s.occupation, s.district,
       c.relationship_manager, c.branch, c.department, s.risk_score, s.current_deposit_balance,
       s.current_loan_balance, s.deposit_trend_ratio, s.loan_trend_ratio, s.relationship_trend_ratio,
       s.final_segmentation_priority, s.final_segmentation
FROM segments s JOIN customers c ON c.customer_id = s.customer_id
WHERE s.customer_id IN (3099999999)
   OR contains(lower(trim(regexp_replace(nfc_normalize(s.customer_name), '\s+', ' ', 'g'))), 'lâm nguyệt')
