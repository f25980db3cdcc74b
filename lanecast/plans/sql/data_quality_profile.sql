-- Known defects of the training period and the open loads, and the share of rows with an unseen city.
WITH tr AS (SELECT * FROM rated_loads WHERE date <= DATE '2025-10-31'),
tc AS (SELECT pickup AS city FROM tr UNION SELECT delivery FROM tr)
SELECT 'train' AS dataset, count(*) AS rows, count(*) FILTER (WHERE weight IS NULL) AS null_weight,
       count(*) FILTER (WHERE weight < 0) AS negative_weight, count(*) FILTER (WHERE market_index IS NULL) AS null_market_index,
       0.0 AS unseen_city_share
FROM tr
UNION ALL
SELECT 'holdout', count(*), count(*) FILTER (WHERE weight IS NULL), count(*) FILTER (WHERE weight < 0),
       count(*) FILTER (WHERE market_index IS NULL),
       count(*) FILTER (WHERE pickup NOT IN (SELECT city FROM tc WHERE city IS NOT NULL)
                           OR delivery NOT IN (SELECT city FROM tc WHERE city IS NOT NULL)) / count(*)
FROM open_loads
