-- Customers and balances for all six value-flag and risk-flag pairs.
WITH grid AS (SELECT v AS value_flag, r AS risk_flag
         FROM (VALUES ('High Value Identified'), ('Low Value Identified')) a(v),
              (VALUES ('High Risk Identified'), ('Low Risk Identified'), ('No Risk Score')) b(r)),
agg AS (SELECT value_flag, risk_flag, count(*) AS n, sum(current_deposit_balance) AS d,
               sum(current_loan_balance) AS l FROM segments GROUP BY 1, 2)
SELECT g.value_flag, g.risk_flag, CAST(coalesce(n, 0) AS BIGINT) AS customers,
       CAST(coalesce(d, 0) AS DECIMAL(38,2)) AS deposit_balance,
       CAST(coalesce(l, 0) AS DECIMAL(38,2)) AS loan_balance,
       CASE WHEN sum(coalesce(n, 0)) OVER () > 0 THEN coalesce(n, 0) / sum(coalesce(n, 0)) OVER () END AS share
FROM grid g LEFT JOIN agg a ON a.value_flag = g.value_flag AND a.risk_flag = g.risk_flag
