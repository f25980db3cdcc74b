WITH sides AS (
  SELECT 'full' AS side, * EXCLUDE (posted_rate) FROM rated_loads WHERE date <= DATE '2025-10-31'
  UNION ALL BY NAME
  SELECT 'recent' AS side, * EXCLUDE (posted_rate) FROM rated_loads WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
  UNION ALL BY NAME
  SELECT 'open' AS side, * FROM open_loads
), tall AS (
  SELECT side, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
    SELECT side, unnest(['pickup_lat', 'pickup_lon', 'delivery_lat', 'delivery_lon', 'distance', 'weight', 'market_index', 'quote_signal']) AS feature,
      unnest([pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance, weight, market_index, quote_signal]) AS value
    FROM sides)
), summary AS (
  SELECT side, feature, avg((value IS NULL)::INT) AS null_share, quantile_cont(value, 0.5) AS median, count(value) AS n FROM tall GROUP BY ALL
), pairs AS (
  SELECT p.side AS period, p.feature, p.null_share AS train_null_share, h.null_share AS holdout_null_share,
    p.median AS train_median, h.median AS holdout_median, p.n AS n_train, h.n AS n_open
  FROM summary p JOIN summary h ON p.feature = h.feature AND h.side = 'open' WHERE p.side <> 'open'
), steps AS (
  SELECT p.period, p.feature, t.value, sum((t.side = p.period)::INT) AS train, sum((t.side = 'open')::INT) AS open
  FROM pairs p JOIN tall t ON t.feature = p.feature AND t.side IN (p.period, 'open') AND t.value IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT s.period, s.feature, abs(sum(train) OVER w / n_train - sum(open) OVER w / n_open) AS gap
  FROM steps s JOIN pairs p ON s.period = p.period AND s.feature = p.feature
  WINDOW w AS (PARTITION BY s.period, s.feature ORDER BY value)
)
SELECT feature, period, train_null_share, holdout_null_share, train_median, holdout_median,
  (SELECT max(gap) FROM shares s WHERE s.period = p.period AND s.feature = p.feature) AS ks
FROM pairs p
