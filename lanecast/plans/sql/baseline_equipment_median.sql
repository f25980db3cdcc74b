-- Sep-Oct loads priced at their equipment's Jan-Aug median price, else the global median.
WITH fit AS (SELECT equipment, posted_rate FROM rated_loads WHERE date <= DATE '2025-08-31' AND posted_rate IS NOT NULL),
e AS (SELECT equipment, quantile_cont(posted_rate, 0.5) AS v FROM fit WHERE equipment IS NOT NULL GROUP BY equipment),
g AS (SELECT quantile_cont(posted_rate, 0.5) AS v FROM fit)
SELECT r.load_id, r.posted_at, r.equipment, r.posted_rate, coalesce(e.v, g.v) AS predicted_rate
FROM rated_loads r LEFT JOIN e ON r.equipment = e.equipment CROSS JOIN g
WHERE r.date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
