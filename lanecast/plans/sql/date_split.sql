-- Primary split folds: train to 2025-08-31, validation 2025-09-01..2025-10-31.
SELECT load_id, posted_at, date,
       CASE WHEN date <= DATE '2025-08-31' THEN 'train' ELSE 'validation' END AS fold
FROM rated_loads
WHERE date <= DATE '2025-08-31' OR date BETWEEN DATE '2025-09-01' AND DATE '2025-10-31'
