-- Id, the twelve raw features in order, and the target.
SELECT load_id, pickup, delivery, pickup_lat, pickup_lon, delivery_lat, delivery_lon, distance,
       equipment, weight, date, market_index, quote_signal, posted_rate
FROM rated_loads
