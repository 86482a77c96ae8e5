-- Box-and-whisker statistics of activation scores per department.
WITH v AS (SELECT c.department AS g,
             CAST(least(50, floor(s.relationship_tenure_days / 73)) + 10 * least(s.num_active_accounts, 3)
                  + CASE WHEN s.risk_flag = 'Low Risk Identified' THEN 20 ELSE 0 END AS INTEGER) AS x
      FROM segments s JOIN customers c ON c.customer_id = s.customer_id
      WHERE s.final_segmentation_priority IN (11, 18)),
s AS (SELECT g, count(*) AS n, min(x) AS mn, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3, max(x) AS mx FROM v GROUP BY g)
SELECT s.g AS department, s.n, CAST(s.mn AS INTEGER) AS min, CAST(s.q1 AS DOUBLE) AS q1,
       CAST(s.med AS DOUBLE) AS median, CAST(s.q3 AS DOUBLE) AS q3, CAST(s.mx AS INTEGER) AS max,
       CAST(min(CASE WHEN v.x >= s.q1 - 1.5 * (s.q3 - s.q1) THEN v.x END) AS INTEGER) AS lower_whisker,
       CAST(max(CASE WHEN v.x <= s.q3 + 1.5 * (s.q3 - s.q1) THEN v.x END) AS INTEGER) AS upper_whisker,
       count(CASE WHEN v.x < s.q1 - 1.5 * (s.q3 - s.q1) OR v.x > s.q3 + 1.5 * (s.q3 - s.q1) THEN 1 END) AS outliers
FROM s JOIN v ON v.g IS NOT DISTINCT FROM s.g
GROUP BY s.g, s.n, s.mn, s.q1, s.med, s.q3, s.mx
