-- Rows, date range and target mean and median of the final training set.
SELECT count(*) AS rows, min(date) AS date_min, max(date) AS date_max, avg(posted_rate) AS target_mean,
       quantile_cont(posted_rate, 0.5) AS target_median
FROM rated_loads WHERE date <= DATE '2025-10-31' AND posted_rate IS NOT NULL
