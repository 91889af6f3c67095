-- Exact revenue per pickup date of January 2024.
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1
ORDER BY 1
