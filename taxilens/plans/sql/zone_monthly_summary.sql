-- Per pickup month and pickup zone id: trips, revenue, mean fare and distance, with the zone's labels.
SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
       t.PULocationID AS pu_location_id, z.Borough AS pu_borough, z.Zone AS pu_zone, COUNT(*) AS trip_count,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(t.fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(t.fare_amount) AS avg_fare,
       CAST(SUM(CAST(t.trip_distance AS DECIMAL(18,2))) AS DOUBLE) / COUNT(t.trip_distance) AS avg_distance
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
