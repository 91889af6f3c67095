-- Trips per pickup date and drop-off borough of January 2024, with the ISO weekday.
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(isodow(t.tpep_pickup_datetime) AS INTEGER) AS iso_dow,
       z.Borough AS do_borough,
       COUNT(t.tpep_pickup_datetime) AS trip_count
FROM trips t
LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1, 2, 3
