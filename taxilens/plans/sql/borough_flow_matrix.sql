-- Trips and revenue between pickup and drop-off borough per pickup month.
SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
       pz.Borough AS pu_borough, dz.Borough AS do_borough, COUNT(*) AS trip_count,
       CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE t.tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
