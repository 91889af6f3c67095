-- Per pickup zone id: total fare over total distance for trips with positive distance and fare.
SELECT PULocationID AS pu_location_id, COUNT(*) AS trip_count,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_fare,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS total_distance,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS fare_per_mile
FROM trips WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY 1
