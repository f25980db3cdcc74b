-- The eight named checks per scenario of its submitted series.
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
         count(*) FILTER (WHERE day IS NULL) AS bad_dates, min(day) AS min_day, max(day) AS max_day,
         count(*) FILTER (WHERE NOT coalesce(pickup = sp, false)) AS bad_pickup,
         count(*) FILTER (WHERE NOT coalesce(delivery = sd, false)) AS bad_delivery,
         count(*) FILTER (WHERE NOT coalesce(equipment = se, false)) AS bad_equipment,
         count(*) FILTER (WHERE NOT coalesce(abs(distance - sdist) <= 1e-8 + 1e-5 * abs(sdist), false)) AS bad_distance,
         count(*) FILTER (WHERE NOT coalesce(abs(weight - sw) <= 1e-8 + 1e-5 * abs(sw), false)) AS bad_weight,
         count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS bad_prices
  FROM r GROUP BY scenario_id
), a AS (
  SELECT s.scenario_id, s.first_day, s.last_day, greatest(datediff('day', s.first_day, s.last_day) + 1, 0) AS expected,
         coalesce(n, 0) AS n, coalesce(bad_dates, 0) AS bad_dates, min_day, max_day,
         coalesce(bad_pickup, 0) AS bad_pickup, coalesce(bad_delivery, 0) AS bad_delivery,
         coalesce(bad_equipment, 0) AS bad_equipment, coalesce(bad_distance, 0) AS bad_distance,
         coalesce(bad_weight, 0) AS bad_weight, coalesce(bad_prices, 0) AS bad_prices
  FROM scenario_specs s LEFT JOIN g USING (scenario_id)
), checks AS (
  SELECT scenario_id, 'rows' AS "check", n = expected AS ok FROM a
  UNION ALL SELECT scenario_id, 'dates', coalesce(n > 0 AND bad_dates = 0 AND min_day = first_day AND max_day = last_day, false) FROM a
  UNION ALL SELECT scenario_id, 'pickup', bad_pickup = 0 FROM a
  UNION ALL SELECT scenario_id, 'delivery', bad_delivery = 0 FROM a
  UNION ALL SELECT scenario_id, 'distance', bad_distance = 0 FROM a
  UNION ALL SELECT scenario_id, 'equipment', bad_equipment = 0 FROM a
  UNION ALL SELECT scenario_id, 'weight', bad_weight = 0 FROM a
  UNION ALL SELECT scenario_id, 'predictions_valid', bad_prices = 0 FROM a
)
SELECT scenario_id, "check", CASE WHEN ok THEN 'PASS' ELSE 'FAIL' END AS result FROM checks
