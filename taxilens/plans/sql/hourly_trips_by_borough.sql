-- Trips per pickup month, pickup borough and hour of day.
SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
       z.Borough AS pu_borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS trip_count
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
