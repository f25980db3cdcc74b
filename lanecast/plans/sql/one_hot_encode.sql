-- Equipment of open loads as indicators over the Jan-Aug categories, null category last when seen.
WITH fit AS (SELECT equipment FROM rated_loads WHERE date <= DATE '2025-08-31'),
cats AS (
  SELECT list_concat(
           coalesce(list_sort(list(DISTINCT equipment) FILTER (WHERE equipment IS NOT NULL)), []::VARCHAR[]),
           CASE WHEN count(*) FILTER (WHERE equipment IS NULL) > 0 THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END
         ) AS categories
  FROM fit
)
SELECT o.load_id, o.posted_at, o.equipment, cats.categories,
       list_transform(cats.categories,
         lambda c: CASE WHEN (c IS NULL AND o.equipment IS NULL) OR c = o.equipment THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
       ) AS equipment_vector
FROM open_loads o CROSS JOIN cats
