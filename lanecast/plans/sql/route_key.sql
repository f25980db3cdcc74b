-- Directed lane text with 'nan' for a missing side.
SELECT load_id, posted_at, coalesce(pickup, 'nan') || '->' || coalesce(delivery, 'nan') AS route FROM rated_loads
