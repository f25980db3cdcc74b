-- Every scenario day priced at distance times the rate per mile of its equipment.
WITH t AS (SELECT * FROM rated_loads WHERE date <= DATE '2025-10-31'),
s AS (
  SELECT * FROM (
    SELECT 'pickup' AS role, pickup AS city, pickup_lat AS lat, pickup_lon AS lon FROM t
    UNION ALL SELECT 'delivery', delivery, delivery_lat, delivery_lon FROM t
  ) WHERE city IS NOT NULL
), lat AS (SELECT role, city, lat, count(*) AS n FROM s WHERE lat IS NOT NULL GROUP BY role, city, lat),
lon AS (SELECT role, city, lon, count(*) AS n FROM s WHERE lon IS NOT NULL GROUP BY role, city, lon),
latm AS (SELECT role, city, lat AS latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY role, city ORDER BY n DESC, lat ASC) AS rn FROM lat) WHERE rn = 1),
lonm AS (SELECT role, city, lon AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY role, city ORDER BY n DESC, lon ASC) AS rn FROM lon) WHERE rn = 1),
pairs AS (
  SELECT c.role, c.city, latm.latitude, lonm.longitude
  FROM (SELECT DISTINCT role, city FROM s) c LEFT JOIN latm USING (role, city) LEFT JOIN lonm USING (role, city)
),
coords AS (
  SELECT city, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY CASE role WHEN 'delivery' THEN 0 ELSE 1 END) AS rn FROM pairs
  ) WHERE rn = 1
),
days AS (
  SELECT s.*, CAST(d AS DATE) AS date
  FROM scenario_specs s, generate_series(s.first_day, s.last_day, INTERVAL 1 DAY) g(d)
  WHERE s.first_day <= s.last_day
), aligned AS (
  SELECT x.scenario_id, x.pickup, x.delivery, p.latitude AS pickup_lat, p.longitude AS pickup_lon,
         d.latitude AS delivery_lat, d.longitude AS delivery_lon, x.distance, x.equipment, x.weight, x.date,
         NULL::DOUBLE AS market_index, NULL::DOUBLE AS quote_signal
  FROM days x LEFT JOIN coords p ON x.pickup = p.city LEFT JOIN coords d ON x.delivery = d.city
),
rpm AS (
  SELECT equipment, posted_rate / distance AS r FROM rated_loads
  WHERE date <= DATE '2025-10-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL AND distance <> 0
), e AS (SELECT equipment, quantile_cont(r, 0.5) AS m FROM rpm WHERE equipment IS NOT NULL GROUP BY equipment),
g AS (SELECT quantile_cont(r, 0.5) AS m FROM rpm)
SELECT a.scenario_id, a.pickup, a.delivery, a.distance, a.equipment, a.weight, a.date,
       a.distance * coalesce(e.m, g.m) AS predicted_rate
FROM aligned a LEFT JOIN e ON a.equipment = e.equipment CROSS JOIN g
