-- January 2024 trips and revenue per pickup zone name and day, every day present, missing days 0.
WITH named AS (
  SELECT z.Zone AS pu_zone, CAST(t.tpep_pickup_datetime AS DATE) AS d, t.total_amount
  FROM trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND t.tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
    AND z.Zone IS NOT NULL
), per_day AS (
  SELECT pu_zone, d, COUNT(*) AS n, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM named GROUP BY 1, 2
), grid AS (
  SELECT DISTINCT pu_zone, CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS trip_date
  FROM per_day
)
SELECT g.pu_zone, g.trip_date, COALESCE(p.n, 0) AS trip_count, CAST(COALESCE(p.rev, 0) AS DOUBLE) AS total_revenue
FROM grid g LEFT JOIN per_day p ON g.pu_zone = p.pu_zone AND g.trip_date = p.d
