-- The first twenty open-load cities, in code-point order, never seen to 2025-10-31.
WITH tc AS (
  SELECT pickup AS city FROM rated_loads WHERE date <= DATE '2025-10-31'
  UNION SELECT delivery FROM rated_loads WHERE date <= DATE '2025-10-31'
), oc AS (SELECT pickup AS city FROM open_loads UNION SELECT delivery FROM open_loads),
u AS (SELECT city FROM oc WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM tc WHERE city IS NOT NULL))
SELECT city, CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position FROM u ORDER BY city LIMIT 20
