-- Per scenario, the first failing check of its submitted series, strict on dates.
WITH r AS (
  SELECT s.scenario_id, r.pickup, r.delivery, r.equipment, r.distance, r.weight,
         s.pickup AS sp, s.delivery AS sd, s.equipment AS se, s.distance AS sdist, s.weight AS sw,
         s.first_day, s.last_day,
         CASE WHEN regexp_matches(regexp_replace(r.date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN TRY_CAST(regexp_replace(r.date, '^\s+|\s+$', '', 'g') AS DATE) END AS day,
         CASE WHEN regexp_matches(regexp_replace(r.predicted_rate, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   AND isfinite(TRY_CAST(regexp_replace(r.predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(r.predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
  FROM scenario_rates r JOIN scenario_specs s USING (scenario_id)
), g AS (
  SELECT scenario_id, count(*) AS n,
         count(*) FILTER (WHERE day IS NULL) AS bad_dates,
         count(*) FILTER (WHERE NOT (distance IS NOT NULL AND isfinite(distance) AND weight IS NOT NULL
                                     AND isfinite(weight) AND price IS NOT NULL)) AS bad_numbers,
         count(day) - count(DISTINCT day) AS dup_dates,
         count(DISTINCT day) FILTER (WHERE day BETWEEN first_day AND last_day) AS in_range,
         count(*) FILTER (WHERE day IS NOT NULL AND NOT (day BETWEEN first_day AND last_day)) AS out_range,
         count(*) FILTER (WHERE NOT coalesce(pickup = sp AND delivery = sd AND equipment = se
                                             AND abs(distance - sdist) <= 1e-8 + 1e-5 * abs(sdist)
                                             AND abs(weight - sw) <= 1e-8 + 1e-5 * abs(sw), false)) AS bad_fixed,
         count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS bad_prices
  FROM r GROUP BY scenario_id
), a AS (
  SELECT s.scenario_id, greatest(datediff('day', s.first_day, s.last_day) + 1, 0) AS expected,
         coalesce(n, 0) AS n, coalesce(bad_dates, 0) AS bad_dates, coalesce(bad_numbers, 0) AS bad_numbers,
         coalesce(dup_dates, 0) AS dup_dates, coalesce(in_range, 0) AS in_range, coalesce(out_range, 0) AS out_range,
         coalesce(bad_fixed, 0) AS bad_fixed, coalesce(bad_prices, 0) AS bad_prices
  FROM scenario_specs s LEFT JOIN g USING (scenario_id)
), f AS (
  SELECT scenario_id,
         CASE WHEN bad_dates > 0 THEN 'dates'
              WHEN bad_numbers > 0 THEN 'numbers'
              WHEN dup_dates > 0 THEN 'duplicate_dates'
              WHEN NOT (in_range = expected AND out_range = 0 AND n = expected) THEN 'all_days'
              WHEN bad_fixed > 0 THEN 'fixed_inputs'
              WHEN bad_prices > 0 THEN 'rates_positive' END AS failed_check
  FROM a
)
SELECT scenario_id, CASE WHEN failed_check IS NULL THEN 'PASS' ELSE 'FAIL' END AS result, failed_check FROM f
