-- MAE and RMSE of the rate-per-mile baseline per split.
WITH splits AS (
  SELECT 'primary' AS split, DATE '2025-08-31' AS train_end, DATE '2025-09-01' AS vs, DATE '2025-10-31' AS ve
  UNION ALL SELECT 'sensitivity', DATE '2025-09-30', DATE '2025-10-01', DATE '2025-10-31'
), rpm AS (
  SELECT s.split, r.equipment, r.posted_rate / r.distance AS q FROM rated_loads r JOIN splits s ON r.date <= s.train_end
  WHERE r.posted_rate IS NOT NULL AND r.distance IS NOT NULL AND r.distance <> 0
), e AS (SELECT split, equipment, quantile_cont(q, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY split, equipment),
g AS (SELECT split, quantile_cont(q, 0.5) AS m FROM rpm GROUP BY split),
scored AS (
  SELECT s.split, v.posted_rate, v.distance * coalesce(e.m, g.m) AS p
  FROM rated_loads v JOIN splits s ON v.date BETWEEN s.vs AND s.ve
  LEFT JOIN e ON e.split = s.split AND v.equipment = e.equipment JOIN g ON g.split = s.split
)
SELECT split, count(*) AS rows, avg(abs(posted_rate - p)) AS mae, sqrt(avg((posted_rate - p) * (posted_rate - p))) AS rmse
FROM scored WHERE posted_rate IS NOT NULL AND p IS NOT NULL GROUP BY split
