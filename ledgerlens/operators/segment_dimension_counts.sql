-- Customer counts and shares for every label of the seven classification columns.
WITH long AS (
    SELECT 'value_segment' AS dimension, value_segment AS label FROM segments
    UNION ALL SELECT 'relationship_segment', relationship_segment FROM segments
    UNION ALL SELECT 'product_segment', product_segment FROM segments
    UNION ALL SELECT 'life_cycle_segment', life_cycle_segment FROM segments
    UNION ALL SELECT 'risk_flag', risk_flag FROM segments
    UNION ALL SELECT 'value_flag', value_flag FROM segments
    UNION ALL SELECT 'risk_segment', risk_segment FROM segments)
SELECT dimension, label, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM long GROUP BY dimension, label
