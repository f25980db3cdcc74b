-- Null market indexes filled with the Jan-Aug month-of-year median, else the global median.
WITH fit AS (
  SELECT month(date) AS m, market_index FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND market_index IS NOT NULL
), per_month AS (SELECT m, quantile_cont(market_index, 0.5) AS v FROM fit GROUP BY m),
overall AS (SELECT quantile_cont(market_index, 0.5) AS v FROM fit)
SELECT r.load_id, r.posted_at, r.date,
       coalesce(r.market_index, p.v, o.v) AS market_index,
       CAST(CASE WHEN r.market_index IS NULL THEN 1 ELSE 0 END AS INTEGER) AS market_index_is_missing
FROM rated_loads r LEFT JOIN per_month p ON month(r.date) = p.m CROSS JOIN overall o
