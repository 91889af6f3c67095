-- Mean, count and maximum trip duration in minutes per pickup hour over durations of 0 to 1440 minutes.
WITH d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
)
SELECT hour,
       COUNT(*) FILTER (WHERE us BETWEEN 0 AND 86400000000) AS trip_count,
       CAST(SUM(us) FILTER (WHERE us BETWEEN 0 AND 86400000000) AS DOUBLE)
         / COUNT(*) FILTER (WHERE us BETWEEN 0 AND 86400000000) / 60000000.0 AS avg_minutes,
       MAX(us) FILTER (WHERE us BETWEEN 0 AND 86400000000) / 60000000.0 AS max_minutes,
       COUNT(*) FILTER (WHERE NOT us BETWEEN 0 AND 86400000000) AS excluded_rows
FROM d GROUP BY 1
HAVING COUNT(*) FILTER (WHERE us BETWEEN 0 AND 86400000000) > 0
