-- Great-circle miles between the endpoints and road distance minus it.
WITH h AS (
  SELECT load_id, posted_at, distance,
         3958.8 * 2 * asin(sqrt(
           pow(sin(radians(delivery_lat - pickup_lat) / 2), 2)
           + cos(radians(pickup_lat)) * cos(radians(delivery_lat))
             * pow(sin(radians(delivery_lon - pickup_lon) / 2), 2))) AS haversine_miles
  FROM rated_loads
)
SELECT load_id, posted_at, haversine_miles, distance - haversine_miles AS distance_vs_haversine FROM h
