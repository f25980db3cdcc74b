-- First failing check of the submitted price file and the counts behind every check.
WITH c AS (SELECT load_id, CASE WHEN regexp_matches(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(predicted_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p FROM submitted_rates),
s AS (
  SELECT count(*) AS n_rows, count(*) FILTER (WHERE load_id IS NULL) AS n_null_ids,
         count(load_id) - count(DISTINCT load_id) AS n_repeated_ids,
         count(*) FILTER (WHERE p IS NULL) AS n_invalid, count(*) FILTER (WHERE p <= 0) AS n_non_positive
  FROM c
), e AS (SELECT count(*) AS n_expected FROM load_template),
sub AS (SELECT DISTINCT load_id FROM submitted_rates WHERE load_id IS NOT NULL),
m AS (SELECT count(*) AS n_missing FROM load_template t WHERE t.load_id NOT IN (SELECT load_id FROM sub)),
x AS (SELECT count(*) AS n_extra FROM sub WHERE load_id NOT IN (SELECT load_id FROM load_template)),
a AS (SELECT * FROM s, e, m, x),
f AS (
  SELECT *, CASE WHEN n_rows <> n_expected THEN 'row_count'
                 WHEN n_null_ids > 0 OR n_repeated_ids > 0 THEN 'ids'
                 WHEN n_missing > 0 OR n_extra > 0 THEN 'id_set'
                 WHEN n_invalid > 0 THEN 'rates_finite'
                 WHEN n_non_positive > 0 THEN 'rates_positive' END AS failed_check
  FROM a
)
SELECT CASE WHEN failed_check IS NULL THEN 'PASS' ELSE 'FAIL' END AS result, failed_check,
       n_rows, n_expected, n_null_ids, n_repeated_ids, n_missing, n_extra, n_invalid, n_non_positive
FROM f
