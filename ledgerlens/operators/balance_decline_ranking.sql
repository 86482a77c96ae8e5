-- The twenty high-value customers with the steepest deposit decline.
SELECT CAST(row_number() OVER (ORDER BY deposit_trend_ratio, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, current_deposit_balance, deposit_trend_ratio,
       (deposit_trend_ratio - 1) * 100 AS decline_pct
FROM segments
WHERE value_flag = 'High Value Identified' AND deposit_trend_ratio < 1
ORDER BY deposit_trend_ratio, customer_id
LIMIT 20
