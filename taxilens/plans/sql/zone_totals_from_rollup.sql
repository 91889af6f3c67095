-- Monthly pickup-zone totals of the OD rollup: vendor trips, routes and revenue.
WITH rollup AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         PULocationID AS pu_location_id,
         DOLocationID AS do_location_id,
         COUNT(VendorID) AS trip_count,
         SUM(CAST(total_amount AS DECIMAL(18,2))) AS total_revenue
  FROM trips
  GROUP BY 1, 2, 3, 4
)
SELECT year, month, pu_location_id,
       CAST(SUM(trip_count) AS BIGINT) AS trip_count,
       COUNT(*) AS routes,
       CAST(SUM(total_revenue) AS DOUBLE) AS total_revenue
FROM rollup
GROUP BY 1, 2, 3
