-- Five radar axes per customer, min-max scaled over the portfolio.
WITH long AS (
    SELECT customer_id, 'deposits' AS axis, CAST(current_deposit_balance AS DOUBLE) AS raw_value FROM segments
    UNION ALL SELECT customer_id, 'loans', CAST(current_loan_balance AS DOUBLE) FROM segments
    UNION ALL SELECT customer_id, 'products', CAST(num_products AS DOUBLE) FROM segments
    UNION ALL SELECT customer_id, 'tenure', CAST(relationship_tenure_days AS DOUBLE) FROM segments
    UNION ALL SELECT customer_id, 'score', CAST(risk_score AS DOUBLE) FROM segments),
b AS (SELECT axis, min(raw_value) AS lo, max(raw_value) AS hi FROM long GROUP BY axis)
SELECT l.customer_id, l.axis, l.raw_value,
       CASE WHEN l.raw_value IS NULL THEN NULL
            WHEN b.hi = b.lo THEN 0.0
            ELSE (l.raw_value - b.lo) / (b.hi - b.lo) END AS scaled
FROM long l JOIN b ON b.axis = l.axis
