-- Least-squares line of ln(1 + price) on distance fitted Jan-Aug; expm1 of it on Sep-Oct.
WITH f AS (
  SELECT regr_intercept(ln(1 + posted_rate), distance) AS a, regr_slope(ln(1 + posted_rate), distance) AS b
  FROM rated_loads WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL
)
SELECT load_id, posted_at, distance, posted_rate, exp(f.a + f.b * distance) - 1 AS predicted_rate
FROM rated_loads CROSS JOIN f WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
