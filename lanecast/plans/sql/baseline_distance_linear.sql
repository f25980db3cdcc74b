-- Least-squares line of price on distance fitted Jan-Aug, scored Sep-Oct.
WITH f AS (
  SELECT regr_intercept(posted_rate, distance) AS a, regr_slope(posted_rate, distance) AS b
  FROM rated_loads WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL AND distance IS NOT NULL
)
SELECT load_id, posted_at, distance, posted_rate, f.a + f.b * distance AS predicted_rate
FROM rated_loads CROSS JOIN f WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
