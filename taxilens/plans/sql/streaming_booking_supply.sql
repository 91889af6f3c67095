SELECT r.ride_id, r.pickup_zone_id, r.booked_at, COUNT(t.zone) AS free_cars
FROM app_rides r
LEFT JOIN (
    SELECT DOLocationID AS zone, tpep_dropoff_datetime AS free_at
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trips)
    WHERE DOLocationID NOT IN (264, 265)
) t ON r.pickup_zone_id = t.zone AND t.free_at BETWEEN r.booked_at - INTERVAL 15 MINUTE AND r.booked_at
WHERE r.booked_at IS NOT NULL AND r.pickup_zone_id IS NOT NULL
GROUP BY ALL
