-- Mondays of January 2024 with at least one pickup.
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  AND isodow(tpep_pickup_datetime) = 1
ORDER BY 1
