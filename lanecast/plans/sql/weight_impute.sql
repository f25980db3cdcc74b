-- Null or negative weights filled with the Jan-Aug equipment median, else the global median.
WITH valid AS (
  SELECT equipment, weight FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND weight IS NOT NULL AND weight >= 0
), per_equipment AS (
  SELECT equipment, quantile_cont(weight, 0.5) AS m FROM valid WHERE equipment IS NOT NULL GROUP BY equipment
), overall AS (SELECT quantile_cont(weight, 0.5) AS m FROM valid)
SELECT r.load_id, r.posted_at, r.equipment,
       CASE WHEN r.weight IS NULL OR r.weight < 0 THEN coalesce(e.m, o.m) ELSE r.weight END AS weight,
       CAST(CASE WHEN r.weight IS NULL OR r.weight < 0 THEN 1 ELSE 0 END AS INTEGER) AS weight_is_missing
FROM rated_loads r LEFT JOIN per_equipment e ON r.equipment = e.equipment CROSS JOIN overall o
