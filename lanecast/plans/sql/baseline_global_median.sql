-- Every Sep-Oct load priced at the Jan-Aug median price.
WITH m AS (SELECT quantile_cont(posted_rate, 0.5) AS v FROM rated_loads WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL)
SELECT load_id, posted_at, posted_rate, m.v AS predicted_rate
FROM rated_loads CROSS JOIN m WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
