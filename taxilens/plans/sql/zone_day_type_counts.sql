-- Weekday and weekend January 2024 trips of every pickup zone name, zero-filled.
SELECT z.Zone AS pu_zone,
       COUNT(*) AS total_trips,
       COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) NOT IN (6, 7)) AS weekday_trips,
       COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) IN (6, 7)) AS weekend_trips
FROM trips t
LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY z.Zone
