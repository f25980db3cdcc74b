-- Template-aligned submitted prices against the training target.
WITH c AS (SELECT line_no, load_id, CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM submitted_rates WHERE load_id IS NOT NULL),
last AS (SELECT load_id, p FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY line_no DESC) AS rn FROM c) WHERE rn = 1),
vals AS (
  SELECT 'predicted_rate' AS distribution, last.p AS v FROM load_template t JOIN last USING (load_id)
  UNION ALL SELECT 'train_posted_rate', posted_rate FROM rated_loads WHERE date <= DATE '2025-10-31'
)
SELECT distribution, count(v) AS count, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.95) AS q95, quantile_cont(v, 0.99) AS q99
FROM vals WHERE v IS NOT NULL GROUP BY distribution
