-- OD rollup over the rows each month's own file delivered for that month, 2023-11 to 2024-04.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       PULocationID AS pu_location_id,
       DOLocationID AS do_location_id,
       COUNT(VendorID) AS trip_count,
       CAST(SUM(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) / COUNT(trip_distance) AS avg_distance,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips
WHERE source_file BETWEEN 'raw/2023-11.csv' AND 'raw/2024-04.csv'
  AND strftime(tpep_pickup_datetime, 'raw/%Y-%m.csv') = source_file
GROUP BY 1, 2, 3, 4
