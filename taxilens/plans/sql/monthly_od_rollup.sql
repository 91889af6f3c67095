-- Every trip row rolled up per pickup month and pickup/drop-off zone id pair.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       PULocationID AS pu_location_id,
       DOLocationID AS do_location_id,
       COUNT(VendorID) AS trip_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips
GROUP BY 1, 2, 3, 4
