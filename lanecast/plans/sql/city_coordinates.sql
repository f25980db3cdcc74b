-- Most frequent latitude and longitude per city to 2025-10-31 (ties to the smallest), delivery side winning.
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
)
SELECT city, latitude, longitude, role FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY CASE role WHEN 'delivery' THEN 0 ELSE 1 END) AS rn FROM pairs
) WHERE rn = 1
