-- MAE per equipment of distance times the Jan-Aug median rate per mile, scored on Sep-Oct.
WITH rpm AS (
  SELECT equipment, posted_rate / distance AS r
  FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL
    AND distance IS NOT NULL AND distance <> 0
), per_equipment AS (
  SELECT equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment
), overall AS (
  SELECT quantile_cont(r, 0.5) AS m FROM rpm
), scored AS (
  SELECT v.equipment, v.posted_rate, v.distance * coalesce(e.m, o.m) AS p
  FROM rated_loads v
  LEFT JOIN per_equipment e ON v.equipment = e.equipment
  CROSS JOIN overall o
  WHERE v.date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
)
SELECT equipment, count(*) AS rows, avg(abs(posted_rate - p)) AS mae
FROM scored
WHERE posted_rate IS NOT NULL AND p IS NOT NULL
GROUP BY equipment
