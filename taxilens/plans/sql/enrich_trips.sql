-- Every trip row with pickup and drop-off zone labels and wall-clock calendar columns.
SELECT t.*,
       pz.Borough AS pu_borough, pz.Zone AS pu_zone, pz.service_zone AS pu_service_zone,
       dz.Borough AS do_borough, dz.Zone AS do_zone, dz.service_zone AS do_service_zone,
       CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(t.tpep_pickup_datetime AS DATE) AS trip_date,
       CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour,
       CASE CAST(isodow(t.tpep_pickup_datetime) AS INTEGER)
            WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
            WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_name,
       CAST(isodow(t.tpep_pickup_datetime) AS INTEGER) AS iso_dow,
       CASE WHEN isodow(t.tpep_pickup_datetime) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
