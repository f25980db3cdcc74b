-- The whole cleaning and feature chain fitted on loads to 2025-08-31 and applied to every load.
WITH valid AS (
  SELECT equipment, weight FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND weight IS NOT NULL AND weight >= 0
), we AS (
  SELECT equipment, quantile_cont(weight, 0.5) AS m FROM valid WHERE equipment IS NOT NULL GROUP BY equipment
), wg AS (SELECT quantile_cont(weight, 0.5) AS m FROM valid),
mfit AS (
  SELECT month(date) AS m, market_index FROM rated_loads
  WHERE date <= DATE '2025-08-31' AND market_index IS NOT NULL
), mm AS (SELECT m, quantile_cont(market_index, 0.5) AS v FROM mfit GROUP BY m),
mg AS (SELECT quantile_cont(market_index, 0.5) AS v FROM mfit),
c AS (
  SELECT r.*,
         CASE WHEN r.weight IS NULL OR r.weight < 0 THEN coalesce(we.m, wg.m) ELSE r.weight END AS w_clean,
         CAST(CASE WHEN r.weight IS NULL OR r.weight < 0 THEN 1 ELSE 0 END AS INTEGER) AS w_missing,
         coalesce(r.market_index, mm.v, mg.v) AS m_clean,
         CAST(CASE WHEN r.market_index IS NULL THEN 1 ELSE 0 END AS INTEGER) AS m_missing,
         3958.8 * 2 * asin(sqrt(
           pow(sin(radians(r.delivery_lat - r.pickup_lat) / 2), 2)
           + cos(radians(r.pickup_lat)) * cos(radians(r.delivery_lat))
             * pow(sin(radians(r.delivery_lon - r.pickup_lon) / 2), 2))) AS hav
  FROM rated_loads r
  LEFT JOIN we ON r.equipment = we.equipment CROSS JOIN wg
  LEFT JOIN mm ON month(r.date) = mm.m CROSS JOIN mg
)
SELECT load_id, posted_at, pickup, delivery,
       coalesce(pickup, 'nan') || '->' || coalesce(delivery, 'nan') AS route,
       equipment, distance,
       CASE WHEN distance IS NOT NULL THEN ln(greatest(distance, 1.0)) END AS log_distance,
       CASE WHEN distance IS NULL OR distance < 0 OR distance > 5000 THEN NULL
            WHEN distance <= 300 THEN 0.0 WHEN distance <= 600 THEN 1.0 WHEN distance <= 1200 THEN 2.0
            WHEN distance <= 2000 THEN 3.0 ELSE 4.0 END AS distance_bin,
       w_clean AS weight, w_missing AS weight_is_missing,
       m_clean AS market_index, m_missing AS market_index_is_missing,
       m_clean * month(date) AS market_index_x_month, quote_signal,
       CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       pickup_lat, pickup_lon, delivery_lat, delivery_lon,
       hav AS haversine_miles, distance - hav AS distance_vs_haversine,
       CASE WHEN distance IS NULL OR distance = 0 THEN NULL ELSE w_clean / distance END AS weight_per_mile
FROM c
