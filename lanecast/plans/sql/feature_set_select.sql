-- Set Q over the final training period, with weight cleaning fitted on that period.
WITH t AS (SELECT * FROM rated_loads WHERE date <= DATE '2025-10-31'),
valid AS (SELECT equipment, weight FROM t WHERE weight IS NOT NULL AND weight >= 0),
per_equipment AS (
  SELECT equipment, quantile_cont(weight, 0.5) AS m FROM valid WHERE equipment IS NOT NULL GROUP BY equipment
), overall AS (SELECT quantile_cont(weight, 0.5) AS m FROM valid)
SELECT t.load_id, t.distance,
       CASE WHEN t.weight IS NULL OR t.weight < 0 THEN coalesce(e.m, o.m) ELSE t.weight END AS weight,
       CAST(CASE WHEN t.weight IS NULL OR t.weight < 0 THEN 1 ELSE 0 END AS INTEGER) AS weight_is_missing,
       CASE WHEN t.distance IS NOT NULL THEN ln(greatest(t.distance, 1.0)) END AS log_distance,
       CASE WHEN t.distance IS NULL OR t.distance < 0 OR t.distance > 5000 THEN NULL
            WHEN t.distance <= 300 THEN 0.0 WHEN t.distance <= 600 THEN 1.0 WHEN t.distance <= 1200 THEN 2.0
            WHEN t.distance <= 2000 THEN 3.0 ELSE 4.0 END AS distance_bin,
       t.quote_signal, t.equipment
FROM t LEFT JOIN per_equipment e ON t.equipment = e.equipment CROSS JOIN overall o
