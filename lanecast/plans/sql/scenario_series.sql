-- Per submitted scenario: days, first date and its rate, and the range of rates.
WITH r AS (
  SELECT scenario_id, line_no,
         CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DATE) END AS day,
         CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate
  FROM scenario_rates
), ok AS (SELECT * FROM r WHERE day IS NOT NULL AND rate IS NOT NULL),
first AS (SELECT scenario_id, rate AS first_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY scenario_id ORDER BY day, line_no) AS rn FROM ok) WHERE rn = 1)
SELECT scenario_id, count(DISTINCT day) AS n_days, min(day) AS first_date, any_value(first.first_rate) AS first_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM ok JOIN first USING (scenario_id) GROUP BY scenario_id
