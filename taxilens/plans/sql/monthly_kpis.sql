-- Headline figures per pickup month.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       COUNT(*) AS trip_count, COUNT(VendorID) AS vendor_trip_count,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(fare_amount) AS avg_fare,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       COUNT(DISTINCT PULocationID) AS pickup_zones,
       COUNT(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS active_days
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
