-- Customer shares by product segment, activity and dormancy.
WITH long AS (
    SELECT 'product_segment' AS dimension, product_segment AS label FROM segments
    UNION ALL SELECT 'activity', CASE WHEN num_active_accounts > 0 THEN 'active' ELSE 'inactive' END FROM segments
    UNION ALL SELECT 'dormancy', CASE WHEN final_segmentation_priority IN (18, 19) THEN 'dormant'
                                      ELSE 'not dormant' END FROM segments)
SELECT dimension, label, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM long GROUP BY dimension, label
