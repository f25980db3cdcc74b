-- Imputed market index times calendar month.
WITH fit AS (
  SELECT month(date) AS m, market_index FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND market_index IS NOT NULL
), per_month AS (SELECT m, quantile_cont(market_index, 0.5) AS v FROM fit GROUP BY m),
overall AS (SELECT quantile_cont(market_index, 0.5) AS v FROM fit),
cleaned AS (
  SELECT r.load_id, r.posted_at, coalesce(r.market_index, p.v, o.v) AS market_index,
         CAST(month(r.date) AS INTEGER) AS month
  FROM rated_loads r LEFT JOIN per_month p ON month(r.date) = p.m CROSS JOIN overall o
)
SELECT load_id, posted_at, market_index, month, market_index * month AS market_index_x_month FROM cleaned
