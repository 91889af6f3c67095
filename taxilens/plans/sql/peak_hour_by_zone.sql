-- Per pickup zone id: the pickup hour with most trips (smallest on ties) and its share.
WITH h AS (
  SELECT PULocationID AS z, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, COUNT(*) AS n
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, hour ASC) AS rn, SUM(n) OVER (PARTITION BY z) AS zone_trips FROM h
)
SELECT z AS pu_location_id, hour AS peak_hour, n AS peak_trips, CAST(zone_trips AS BIGINT) AS zone_trips, n / zone_trips AS peak_share
FROM r WHERE rn = 1
