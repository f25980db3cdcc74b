-- Submitted prices read as finite decimal or scientific numbers, with a validity flag.
WITH c AS (SELECT line_no, load_id, CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS predicted_rate FROM submitted_rates)
SELECT line_no, load_id, predicted_rate, predicted_rate IS NOT NULL AS valid FROM c
