-- Rate-per-mile prices of every open load, with counts of unusable prices.
WITH rpm AS (
  SELECT equipment, posted_rate / distance AS r FROM rated_loads
  WHERE date <= DATE '2025-10-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL AND distance <> 0
), e AS (SELECT equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment),
g AS (SELECT quantile_cont(r, 0.5) AS m FROM rpm),
p AS (SELECT o.distance * coalesce(e.m, g.m) AS p FROM open_loads o LEFT JOIN e ON o.equipment = e.equipment CROSS JOIN g),
c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE p IS NULL OR NOT isfinite(p)) AS non_finite,
         count(*) FILTER (WHERE isfinite(p) AND p <= 0) AS non_positive
  FROM p
)
SELECT rows, non_finite, non_positive, non_finite = 0 AND non_positive = 0 AS passed FROM c
