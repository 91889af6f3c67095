-- Trips underway in every hour of January 2024: the most at one instant, and the average.
WITH rides AS (
    SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trips)
    WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 86400000000
), hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00:00', INTERVAL 1 HOUR)) AS h
), instants AS (
    SELECT h, h AS moment FROM hours
    UNION SELECT h, b FROM hours JOIN rides ON date_trunc('hour', b) = h
), counted AS (
    SELECT h, moment, COUNT(b) AS n FROM instants LEFT JOIN rides ON b <= moment AND e > moment GROUP BY ALL
), peaks AS (
    SELECT h, MAX(n) AS peak FROM counted GROUP BY h
), inside AS (
    SELECT h, SUM(date_diff('microsecond', greatest(b, h), least(e, h + INTERVAL 1 HOUR))) AS micros
    FROM hours JOIN rides ON b < h + INTERVAL 1 HOUR AND e > h GROUP BY h
)
SELECT h AS hour_start, peak AS peak_trips, CAST(COALESCE(micros, 0) AS DOUBLE) / 3600000000 AS avg_trips
FROM peaks LEFT JOIN inside USING (h)
