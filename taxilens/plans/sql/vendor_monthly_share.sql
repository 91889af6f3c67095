-- Per pickup month and vendor code: trips, revenue and share of the month's trips.
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       VendorID AS vendor_id, COUNT(*) AS trip_count,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year(tpep_pickup_datetime), month(tpep_pickup_datetime)) AS trip_share
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, year(tpep_pickup_datetime), month(tpep_pickup_datetime)
