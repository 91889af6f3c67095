-- Pickups per zone id over 15-minute windows sliding every 5 minutes; each pickup counts in three windows.
WITH base AS (
  SELECT PULocationID AS pu_location_id, time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) AS slot
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
), spread AS (
  SELECT pu_location_id, slot - INTERVAL (5 * k) MINUTE AS window_start FROM base, range(3) r(k)
)
SELECT pu_location_id, window_start, COUNT(*) AS trip_count FROM spread GROUP BY 1, 2
