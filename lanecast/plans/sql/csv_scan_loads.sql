-- Labelled loads with the declared columns in their declared order.
SELECT load_id, pickup, delivery, pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance, equipment,
       weight, date, market_index, quote_signal, posted_rate, posted_at
FROM rated_loads
