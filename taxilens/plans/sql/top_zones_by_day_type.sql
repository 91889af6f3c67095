-- Ten busiest January 2024 pickup zones split into weekday and weekend trips; the NULL zone competes, then drops out.
WITH counts AS (
  SELECT z.Zone AS pu_zone,
         COUNT(*) AS overall_total_trips,
         COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) NOT IN (6, 7)) AS weekday_trips,
         COUNT(*) FILTER (WHERE isodow(t.tpep_pickup_datetime) IN (6, 7)) AS weekend_trips
  FROM trips t
  LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY z.Zone
), top AS (
  SELECT * FROM counts ORDER BY overall_total_trips DESC, pu_zone ASC NULLS LAST LIMIT 10
)
SELECT pu_zone, overall_total_trips, weekday_trips, weekend_trips
FROM top
WHERE pu_zone IS NOT NULL
ORDER BY overall_total_trips DESC, pu_zone ASC
