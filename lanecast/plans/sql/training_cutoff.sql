-- Loads of the final training period, to 2025-10-31.
SELECT load_id, posted_at, date, posted_rate FROM rated_loads WHERE date <= DATE '2025-10-31'
