-- January 2024 trips and revenue by pickup borough and payment type with all subtotals.
SELECT CASE GROUPING(z.Borough, t.payment_type) WHEN 0 THEN 'cell' WHEN 1 THEN 'borough' WHEN 2 THEN 'payment' ELSE 'total' END AS level,
       z.Borough AS pu_borough, t.payment_type, COUNT(*) AS trip_count,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY CUBE (z.Borough, t.payment_type)
