-- Ten pickup zone names with most January 2024 trips; ids missing from the lookup are left out.
SELECT z.Zone AS pu_zone, COUNT(*) AS trip_count
FROM trips t
JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY z.Zone
ORDER BY trip_count DESC, pu_zone ASC NULLS LAST
LIMIT 10
