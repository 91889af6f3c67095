-- Per pickup month: trips and revenue picked up in airport zones, and their share of all trips and revenue.
WITH m AS (
  SELECT CAST(year(t.tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(t.tpep_pickup_datetime) AS INTEGER) AS month,
         COALESCE(z.service_zone = 'Airports', false) AS airport, CAST(t.total_amount AS DECIMAL(18,2)) AS amount
  FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE t.tpep_pickup_datetime IS NOT NULL
)
SELECT year, month,
       COUNT(*) FILTER (WHERE airport) AS airport_trips,
       CAST(COALESCE(SUM(amount) FILTER (WHERE airport), 0) AS DOUBLE) AS airport_revenue,
       COUNT(*) AS total_trips,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_revenue,
       (COUNT(*) FILTER (WHERE airport)) / COUNT(*) AS airport_trip_share,
       CAST(COALESCE(SUM(amount) FILTER (WHERE airport), 0) AS DOUBLE) / NULLIF(CAST(COALESCE(SUM(amount), 0) AS DOUBLE), 0) AS airport_revenue_share
FROM m GROUP BY 1, 2
