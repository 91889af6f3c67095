-- Mean metered fare per payment type code in January 2024.
SELECT payment_type,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY payment_type
