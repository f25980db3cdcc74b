-- ln(max(distance, 1)).
SELECT load_id, posted_at, distance, CASE WHEN distance IS NOT NULL THEN ln(greatest(distance, 1.0)) END AS log_distance FROM rated_loads
