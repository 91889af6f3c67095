-- Cars arriving in and leaving every zone per hour of January 2024, with the balance since its start.
WITH records AS (SELECT DISTINCT * EXCLUDE (source_file) FROM trips), moves AS (
    SELECT PULocationID AS location_id, tpep_pickup_datetime AS t, 0 AS a, 1 AS d FROM records
    UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 1, 0 FROM records
), hourly AS (
    SELECT location_id, date_trunc('hour', t) AS hour_start, CAST(SUM(a) AS BIGINT) AS arrivals, CAST(SUM(d) AS BIGINT) AS departures
    FROM moves WHERE location_id IS NOT NULL AND t >= TIMESTAMP '2024-01-01' AND t < TIMESTAMP '2024-02-01' GROUP BY ALL
)
SELECT *, CAST(SUM(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_start) AS BIGINT) AS balance FROM hourly
