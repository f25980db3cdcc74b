-- Template-ordered prices as written to one file and read back, numbered by line.
WITH c AS (SELECT line_no, load_id, CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM submitted_rates WHERE load_id IS NOT NULL),
last AS (SELECT load_id, p FROM (
  SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY line_no DESC) AS rn FROM c) WHERE rn = 1),
aligned AS (SELECT t.load_id, t.ordinal, last.p AS predicted_rate FROM load_template t LEFT JOIN last USING (load_id))
SELECT row_number() OVER (ORDER BY ordinal) AS line, load_id, predicted_rate FROM aligned
