-- Average January 2024 pickups per weekday and per weekend day for every named pickup zone (23 weekdays, 8 weekend days).
SELECT z.Zone AS pu_zone,
       COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) NOT IN (6, 7)) AS weekday_trips,
       COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) IN (6, 7)) AS weekend_trips,
       23 AS weekdays, 8 AS weekend_days,
       (COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) NOT IN (6, 7))) / 23.0 AS trips_per_weekday,
       (COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) IN (6, 7))) / 8.0 AS trips_per_weekend_day
FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  AND z.Zone IS NOT NULL
GROUP BY z.Zone
