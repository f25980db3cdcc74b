-- Sep-Oct loads priced at distance times the Jan-Aug median rate per mile of their equipment.
WITH rpm AS (
  SELECT equipment, posted_rate / distance AS r FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL AND distance <> 0
), e AS (SELECT equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment),
g AS (SELECT quantile_cont(r, 0.5) AS m FROM rpm)
SELECT v.load_id, v.posted_at, v.equipment, v.distance, v.posted_rate, v.distance * coalesce(e.m, g.m) AS predicted_rate
FROM rated_loads v LEFT JOIN e ON v.equipment = e.equipment CROSS JOIN g
WHERE v.date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
