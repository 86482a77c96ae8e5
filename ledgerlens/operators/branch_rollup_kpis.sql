-- Customers and balances per branch, with area subtotals and a grand total.
WITH rows AS (SELECT c.branch, b.area, s.current_deposit_balance AS d, s.current_loan_balance AS l,
                s.final_segmentation_priority AS p
         FROM segments s JOIN customers c ON c.customer_id = s.customer_id
         LEFT JOIN branches b ON b.branch_code = c.branch)
SELECT CASE GROUPING(area, branch) WHEN 0 THEN 'branch' WHEN 1 THEN 'area' ELSE 'total' END AS level,
       area, branch, count(*) AS customers,
       CAST(coalesce(sum(d), 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(sum(l), 0) AS DECIMAL(38,2)) AS loan_balance,
       count(CASE WHEN p BETWEEN 1 AND 5 THEN 1 END) AS at_risk_customers
FROM rows GROUP BY ROLLUP (area, branch)
