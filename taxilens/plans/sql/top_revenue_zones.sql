-- Ten pickup zone names with the highest January 2024 revenue; no-name trips compete as one NULL zone.
SELECT z.Zone AS pu_zone, CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips t
LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY z.Zone
ORDER BY total_revenue DESC NULLS LAST, pu_zone ASC NULLS LAST
LIMIT 10
