-- Every trip row with its status and the sorted list of checks it fails.
WITH r AS (
  SELECT *, list_filter([
      CASE WHEN tpep_dropoff_datetime IS NULL OR (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime) THEN 'bad_dropoff' END,
      CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup' END,
      CASE WHEN total_amount IS NULL THEN 'no_total' END,
      CASE WHEN tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})', 1) THEN 'outside_file_month' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM trips
)
SELECT * EXCLUDE (reasons), CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'quarantined' END AS status, reasons FROM r
