-- Rows, date range and target statistics per split and fold.
WITH t AS (
  SELECT 'primary' AS split, CASE WHEN date <= DATE '2025-08-31' THEN 'train' ELSE 'validation' END AS fold, date, posted_rate
  FROM rated_loads WHERE date <= DATE '2025-10-31'
  UNION ALL
  SELECT 'sensitivity', CASE WHEN date <= DATE '2025-09-30' THEN 'train' ELSE 'validation' END, date, posted_rate
  FROM rated_loads WHERE date <= DATE '2025-10-31'
)
SELECT split, fold, count(*) AS rows, min(date) AS date_min, max(date) AS date_max, avg(posted_rate) AS target_mean,
       quantile_cont(posted_rate, 0.5) AS target_median, stddev_samp(posted_rate) AS target_std
FROM t GROUP BY split, fold
