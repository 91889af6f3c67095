SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       PULocationID AS pu_location_id, payment_type, COUNT(*) AS trip_count,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_fare
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
