-- Calendar fields with Monday = 0 and ISO weeks.
SELECT load_id, posted_at, date,
       CAST(month(date) AS INTEGER) AS month, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM rated_loads
