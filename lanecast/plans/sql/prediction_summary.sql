-- Count, mean, median, extremes and unusable prices of the submitted file.
WITH c AS (SELECT CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM submitted_rates)
SELECT count(*) AS count, avg(p) AS mean, quantile_cont(p, 0.5) AS median, min(p) AS min, max(p) AS max,
       count(*) FILTER (WHERE p IS NULL OR p <= 0) AS invalid_count
FROM c
