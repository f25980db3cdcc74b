-- Error and bias of the rate-per-mile baseline on hard segments of the primary split.
WITH rpm AS (
  SELECT equipment, posted_rate / distance AS r FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL AND distance <> 0
), e AS (SELECT equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment),
g AS (SELECT quantile_cont(r, 0.5) AS m FROM rpm),
scored AS (
  SELECT v.distance, v.posted_rate AS y, v.distance * coalesce(e.m, g.m) AS p
  FROM rated_loads v LEFT JOIN e ON v.equipment = e.equipment CROSS JOIN g
  WHERE v.date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
), ok AS (SELECT * FROM scored WHERE y IS NOT NULL AND p IS NOT NULL),
cut AS (SELECT quantile_cont(y, 0.99) AS c FROM ok),
seg AS (
  SELECT 'all' AS segment, y, p FROM ok
  UNION ALL SELECT 'long_haul', y, p FROM ok WHERE distance >= 2000
  UNION ALL SELECT 'rate_over_5000', y, p FROM ok WHERE y > 5000
  UNION ALL SELECT 'top_1pct', y, p FROM ok CROSS JOIN cut WHERE y >= cut.c
), names AS (SELECT * FROM (VALUES ('all'), ('long_haul'), ('rate_over_5000'), ('top_1pct')) t(segment))
SELECT n.segment, count(s.y) AS rows, avg(abs(s.y - s.p)) AS mae, avg(s.p - s.y) AS bias
FROM names n LEFT JOIN seg s ON s.segment = n.segment GROUP BY n.segment
