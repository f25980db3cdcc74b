-- MAE of the five baselines per split, ranked within the split.
WITH splits AS (
  SELECT 'primary' AS split, DATE '2025-08-31' AS train_end, DATE '2025-09-01' AS vs, DATE '2025-10-31' AS ve
  UNION ALL SELECT 'sensitivity', DATE '2025-09-30', DATE '2025-10-01', DATE '2025-10-31'
), lab AS (SELECT * FROM rated_loads WHERE posted_rate IS NOT NULL),
tr AS (SELECT s.split, l.* FROM lab l JOIN splits s ON l.date <= s.train_end),
va AS (SELECT s.split, l.* FROM lab l JOIN splits s ON l.date BETWEEN s.vs AND s.ve),
gm AS (SELECT split, quantile_cont(posted_rate, 0.5) AS m FROM tr GROUP BY split),
em AS (SELECT split, equipment, quantile_cont(posted_rate, 0.5) AS m FROM tr WHERE equipment IS NOT NULL GROUP BY split, equipment),
dl AS (
  SELECT split, regr_intercept(posted_rate, distance) AS a, regr_slope(posted_rate, distance) AS b
  FROM tr WHERE distance IS NOT NULL GROUP BY split
), de_g AS (
  SELECT split, equipment, count(*) AS n, covar_pop(distance, posted_rate) AS c, var_pop(distance) AS v,
         avg(distance) AS mx, avg(posted_rate) AS my
  FROM tr WHERE distance IS NOT NULL GROUP BY split, equipment
), de_b AS (SELECT split, sum(n * c) / sum(n * v) AS b FROM de_g GROUP BY split),
de_c AS (SELECT g.split, g.equipment, g.my - b.b * g.mx AS c FROM de_g g JOIN de_b b USING (split)),
de_u AS (SELECT split, avg(c) AS c FROM de_c GROUP BY split),
rpm AS (SELECT split, equipment, posted_rate / distance AS r FROM tr WHERE distance IS NOT NULL AND distance <> 0),
rg AS (SELECT split, quantile_cont(r, 0.5) AS m FROM rpm GROUP BY split),
re AS (SELECT split, equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY split, equipment),
preds AS (
  SELECT v.split, v.posted_rate AS y,
         gm.m AS global_median,
         coalesce(em.m, gm.m) AS equipment_median,
         dl.a + dl.b * v.distance AS distance_linear,
         coalesce(dc.c, du.c) + db.b * v.distance AS distance_equipment_linear,
         v.distance * coalesce(re.m, rg.m) AS equipment_distance_rate
  FROM va v
  JOIN gm USING (split) JOIN dl USING (split) JOIN de_b db USING (split) JOIN de_u du USING (split) JOIN rg USING (split)
  LEFT JOIN em ON em.split = v.split AND em.equipment = v.equipment
  LEFT JOIN de_c dc ON dc.split = v.split AND dc.equipment IS NOT DISTINCT FROM v.equipment
  LEFT JOIN re ON re.split = v.split AND re.equipment = v.equipment
), long AS (
  UNPIVOT preds ON global_median, equipment_median, distance_linear, distance_equipment_linear, equipment_distance_rate
  INTO NAME model VALUE p
), m AS (SELECT model, split, count(*) AS rows, avg(abs(y - p)) AS mae FROM long WHERE p IS NOT NULL GROUP BY model, split)
SELECT model, split, rows, mae, CAST(rank() OVER (PARTITION BY split ORDER BY mae) AS INTEGER) AS rank FROM m
