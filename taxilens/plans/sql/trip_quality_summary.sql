-- Per delivered file and data check: rows failing the check and the file's rows.
WITH f AS (
  SELECT t.source_file, COUNT(*) AS total_rows,
    COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NULL) AS no_pickup,
    COUNT(*) FILTER (WHERE t.tpep_pickup_datetime IS NOT NULL AND strftime(t.tpep_pickup_datetime, '%Y-%m') <> regexp_extract(t.source_file, '(\d{4}-\d{2})', 1)) AS outside_file_month,
    COUNT(*) FILTER (WHERE t.tpep_dropoff_datetime IS NULL OR (t.tpep_pickup_datetime IS NOT NULL AND t.tpep_dropoff_datetime < t.tpep_pickup_datetime)) AS bad_dropoff,
    COUNT(*) FILTER (WHERE pz.LocationID IS NULL) AS unknown_pickup_zone,
    COUNT(*) FILTER (WHERE dz.LocationID IS NULL) AS unknown_dropoff_zone,
    COUNT(*) FILTER (WHERE t.trip_distance = 0) AS zero_distance,
    COUNT(*) FILTER (WHERE t.total_amount < 0) AS negative_total,
    COUNT(*) FILTER (WHERE t.total_amount IS NULL) AS no_total
  FROM trips t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  GROUP BY 1
)
SELECT source_file, "check", failed_rows, total_rows
FROM f UNPIVOT (failed_rows FOR "check" IN (no_pickup, outside_file_month, bad_dropoff, unknown_pickup_zone,
                                             unknown_dropoff_zone, zero_distance, negative_total, no_total))
