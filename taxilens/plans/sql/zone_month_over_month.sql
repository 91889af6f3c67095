-- Per pickup zone id and month: trips against the same zone's previous calendar month.
WITH c AS (
  SELECT PULocationID AS pu_location_id, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, COUNT(*) AS trip_count
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT c.pu_location_id, c.year, c.month, c.trip_count,
       COALESCE(p.trip_count, 0) AS prev_trip_count,
       c.trip_count - COALESCE(p.trip_count, 0) AS change,
       CASE WHEN COALESCE(p.trip_count, 0) > 0 THEN (c.trip_count - p.trip_count) / p.trip_count END AS growth
FROM c LEFT JOIN c p
  ON p.pu_location_id = c.pu_location_id AND p.year * 12 + p.month = c.year * 12 + c.month - 1
