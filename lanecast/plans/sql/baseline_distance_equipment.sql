-- Minimum-norm least squares on distance and one-hot equipment: shared slope, intercept per category.
WITH fit AS (
  SELECT equipment, distance AS x, posted_rate AS y FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL
), g AS (
  SELECT equipment, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS v, avg(x) AS mx, avg(y) AS my
  FROM fit GROUP BY equipment
), s AS (SELECT sum(n * c) / sum(n * v) AS b FROM g),
ic AS (SELECT g.equipment, g.my - s.b * g.mx AS c FROM g CROSS JOIN s),
unseen AS (SELECT avg(c) AS c FROM ic)
SELECT r.load_id, r.posted_at, r.equipment, r.distance, r.posted_rate,
       coalesce(ic.c, unseen.c) + s.b * r.distance AS predicted_rate
FROM rated_loads r LEFT JOIN ic ON r.equipment IS NOT DISTINCT FROM ic.equipment
CROSS JOIN s CROSS JOIN unseen
WHERE r.date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
