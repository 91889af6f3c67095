-- Pickup and drop-off zone ids (NULL included) missing from the lookup, with trips and revenue.
WITH r AS (
  SELECT 'pickup' AS role, PULocationID AS location_id, total_amount FROM trips
  UNION ALL
  SELECT 'dropoff', DOLocationID, total_amount FROM trips
)
SELECT role, location_id, COUNT(*) AS trip_count, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM r WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY 1, 2
