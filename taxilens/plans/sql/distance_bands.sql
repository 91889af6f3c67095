-- Trips, mean fare and revenue per pickup month and trip distance band.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CASE WHEN trip_distance < 0 THEN 'negative' WHEN trip_distance = 0 THEN 'zero'
            WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 2 THEN '1-2' WHEN trip_distance <= 5 THEN '2-5'
            WHEN trip_distance <= 10 THEN '5-10' WHEN trip_distance <= 20 THEN '10-20' WHEN trip_distance <= 50 THEN '20-50'
            WHEN trip_distance > 50 THEN '50+' END AS band,
       COUNT(*) AS trip_count,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
