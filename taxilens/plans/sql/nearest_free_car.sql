SELECT r.ride_id, t.free_at AS last_free_at, epoch_us(r.booked_at - t.free_at) / 60000000.0 AS minutes_since
FROM app_rides r
ASOF LEFT JOIN (
    SELECT DISTINCT DOLocationID AS zone, tpep_dropoff_datetime AS free_at
    FROM trips
    WHERE tpep_dropoff_datetime IS NOT NULL AND DOLocationID NOT IN (264, 265)
) t ON r.pickup_zone_id = t.zone AND r.booked_at >= t.free_at
