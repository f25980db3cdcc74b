-- Right-closed distance bands.
SELECT load_id, posted_at, distance,
       CASE WHEN distance IS NULL OR distance < 0 OR distance > 5000 THEN NULL
            WHEN distance <= 300 THEN 0.0 WHEN distance <= 600 THEN 1.0 WHEN distance <= 1200 THEN 2.0
            WHEN distance <= 2000 THEN 3.0 ELSE 4.0 END AS distance_bin
FROM rated_loads
