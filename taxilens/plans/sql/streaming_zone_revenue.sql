-- Trips and revenue per pickup zone name over all rows; no name forms one NULL group.
SELECT z.Zone AS pu_zone, COUNT(*) AS trip_count, CAST(SUM(CAST(t.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Zone
