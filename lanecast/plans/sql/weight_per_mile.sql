-- Cleaned weight over distance; null for zero or null distance.
WITH valid AS (
  SELECT equipment, weight FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND weight IS NOT NULL AND weight >= 0
), per_equipment AS (
  SELECT equipment, quantile_cont(weight, 0.5) AS m FROM valid WHERE equipment IS NOT NULL GROUP BY equipment
), overall AS (SELECT quantile_cont(weight, 0.5) AS m FROM valid),
cleaned AS (
  SELECT r.load_id, r.posted_at, r.distance,
         CASE WHEN r.weight IS NULL OR r.weight < 0 THEN coalesce(e.m, o.m) ELSE r.weight END AS weight
  FROM rated_loads r LEFT JOIN per_equipment e ON r.equipment = e.equipment CROSS JOIN overall o
)
SELECT load_id, posted_at, weight, distance,
       CASE WHEN distance IS NULL OR distance = 0 THEN NULL ELSE weight / distance END AS weight_per_mile
FROM cleaned
