-- Both named chronological splits with their folds.
SELECT load_id, posted_at, date, 'primary' AS split,
       CASE WHEN date <= DATE '2025-08-31' THEN 'train' ELSE 'validation' END AS fold
FROM rated_loads WHERE date <= DATE '2025-10-31'
UNION ALL
SELECT load_id, posted_at, date, 'sensitivity' AS split,
       CASE WHEN date <= DATE '2025-09-30' THEN 'train' ELSE 'validation' END AS fold
FROM rated_loads WHERE date <= DATE '2025-10-31'
