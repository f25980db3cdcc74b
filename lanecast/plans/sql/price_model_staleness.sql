WITH loads AS (
  SELECT equipment, date, CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
    CASE WHEN isnan(posted_rate) THEN NULL ELSE posted_rate END AS posted_rate FROM rated_loads
), cutoffs AS (
  SELECT last_day(make_date(2025, m, 1)) AS cutoff FROM range(1, 11) r(m)
), train AS (
  SELECT cutoff, equipment, posted_rate / distance AS rate FROM loads JOIN cutoffs ON date <= cutoff WHERE distance <> 0 AND posted_rate IS NOT NULL
), own AS (
  SELECT cutoff, equipment, quantile_cont(rate, 0.5) AS rate FROM train WHERE equipment IS NOT NULL GROUP BY ALL
), overall AS (
  SELECT cutoff, quantile_cont(rate, 0.5) AS rate FROM train GROUP BY ALL
), scored AS (
  SELECT c.cutoff, date_trunc('month', l.date)::DATE AS month, l.posted_rate, l.distance * coalesce(o.rate, a.rate) AS price
  FROM loads l JOIN cutoffs c ON l.date > c.cutoff
  JOIN overall a ON a.cutoff = c.cutoff LEFT JOIN own o ON o.cutoff = c.cutoff AND o.equipment = l.equipment
)
SELECT cutoff, month, date_diff('month', cutoff, month)::INT AS months_ahead, count(*) AS rows,
  avg(abs(posted_rate - price)) AS mae, avg(price - posted_rate) AS bias
FROM scored WHERE posted_rate IS NOT NULL AND price IS NOT NULL GROUP BY cutoff, month
