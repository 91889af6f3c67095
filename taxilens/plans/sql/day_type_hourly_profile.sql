-- Average January 2024 trips per calendar day at each hour, for weekdays and weekends (48 rows).
WITH days AS (
  SELECT CASE WHEN isodow(d) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type, COUNT(*) AS calendar_days
  FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS d)
  GROUP BY 1
), grid AS (
  SELECT day_type, CAST(h AS INTEGER) AS hour, CAST(calendar_days AS INTEGER) AS calendar_days
  FROM days, range(24) r(h)
), c AS (
  SELECT CASE WHEN isodow(tpep_pickup_datetime) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS n
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY 1, 2
)
SELECT g.day_type, g.hour, COALESCE(c.n, 0) AS trip_count, g.calendar_days,
       COALESCE(c.n, 0) / g.calendar_days AS avg_trips_per_day
FROM grid g LEFT JOIN c ON g.day_type = c.day_type AND g.hour = c.hour
