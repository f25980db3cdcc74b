-- Price histogram, price by equipment and month, market index by group, distance correlation.
WITH t AS (SELECT * FROM rated_loads WHERE date <= DATE '2025-10-31'),
g AS (
  SELECT 'histogram' AS profile, CAST(CAST(floor(posted_rate / 500) * 500 AS BIGINT) AS VARCHAR) AS grp, posted_rate, NULL::DOUBLE AS market_index, distance
  FROM t WHERE posted_rate IS NOT NULL
  UNION ALL SELECT 'equipment', equipment, posted_rate, market_index, distance FROM t
  UNION ALL SELECT 'month', CAST(month(date) AS VARCHAR), posted_rate, market_index, distance FROM t
  UNION ALL SELECT 'all', NULL, posted_rate, market_index, distance FROM t
)
SELECT profile, grp AS "group", count(posted_rate) AS rows, avg(posted_rate) AS price_mean,
       quantile_cont(posted_rate, 0.5) AS price_median, avg(market_index) AS market_index_mean,
       CASE WHEN profile = 'all' THEN corr(distance, posted_rate) END AS correlation
FROM g GROUP BY profile, grp
