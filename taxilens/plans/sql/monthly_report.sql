-- The five January 2024 report results stacked into one long table.
WITH m AS (
  SELECT * FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
), busiest AS (
  SELECT z.Zone AS pu_zone, COUNT(*) AS trip_count
  FROM m JOIN taxi_zones z ON m.PULocationID = z.LocationID
  GROUP BY z.Zone
  ORDER BY trip_count DESC, pu_zone ASC NULLS LAST
  LIMIT 10
)
SELECT 'daily_trips' AS report, CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(NULL AS INTEGER) AS hour,
       CAST(NULL AS VARCHAR) AS pu_zone, CAST(NULL AS INTEGER) AS payment_type, CAST(COUNT(*) AS DOUBLE) AS value
FROM m GROUP BY 2
UNION ALL
SELECT 'busiest_pickup_zones', NULL, NULL, pu_zone, NULL, CAST(trip_count AS DOUBLE) FROM busiest
UNION ALL
SELECT 'daily_revenue', CAST(tpep_pickup_datetime AS DATE), NULL, NULL, NULL,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)
FROM m GROUP BY 2
UNION ALL
SELECT 'avg_fare_by_payment', NULL, NULL, NULL, payment_type,
       CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / COUNT(fare_amount)
FROM m GROUP BY payment_type
UNION ALL
SELECT 'hourly_trips', NULL, CAST(hour(tpep_pickup_datetime) AS INTEGER), NULL, NULL, CAST(COUNT(*) AS DOUBLE)
FROM m GROUP BY 3
