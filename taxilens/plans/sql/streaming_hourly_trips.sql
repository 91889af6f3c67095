-- Trips and revenue per one-hour pickup window, over every row with a pickup.
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, COUNT(*) AS trip_count,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
