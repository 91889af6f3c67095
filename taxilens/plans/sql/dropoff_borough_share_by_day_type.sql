-- January 2024 trips per drop-off borough on weekdays and weekends, with each borough's share.
WITH c AS (
  SELECT CASE WHEN isodow(t.tpep_pickup_datetime) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         z.Borough AS do_borough, COUNT(*) AS trip_count
  FROM trips t LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY 1, 2
)
SELECT day_type, do_borough, trip_count, trip_count / SUM(trip_count) OVER (PARTITION BY day_type) AS share FROM c
