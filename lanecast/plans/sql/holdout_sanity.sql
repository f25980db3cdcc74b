-- Profile of the open loads against the training cities.
WITH tc AS (
  SELECT pickup AS city FROM rated_loads WHERE date <= DATE '2025-10-31'
  UNION SELECT delivery FROM rated_loads WHERE date <= DATE '2025-10-31'
), oc AS (SELECT pickup AS city FROM open_loads UNION SELECT delivery FROM open_loads),
u AS (SELECT count(*) AS n FROM oc WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM tc WHERE city IS NOT NULL))
SELECT count(*) AS validation_rows, min(date) AS validation_date_min, max(date) AS validation_date_max,
       any_value(u.n) AS unseen_cities_count,
       count(*) FILTER (WHERE weight IS NULL) AS validation_missing_weight,
       count(*) FILTER (WHERE market_index IS NULL) AS validation_missing_market_index
FROM open_loads CROSS JOIN u
