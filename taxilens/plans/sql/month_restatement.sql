-- What every monthly file added to each pickup month, and the month's totals up to that file.
WITH records AS (
    SELECT * EXCLUDE (source_file), MIN(source_file) AS source_file
    FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
), added AS (
    SELECT CAST(year(tpep_pickup_datetime) AS INT) AS year, CAST(month(tpep_pickup_datetime) AS INT) AS month, source_file,
           COUNT(*) AS added_trips, COALESCE(SUM(CAST(total_amount AS DECIMAL(18, 2))), 0) AS revenue
    FROM records GROUP BY ALL
)
SELECT year, month, source_file, added_trips, CAST(revenue AS DOUBLE) AS added_revenue,
       CAST(SUM(added_trips) OVER so_far AS BIGINT) AS trips_to_date,
       CAST(SUM(revenue) OVER so_far AS DOUBLE) AS revenue_to_date
FROM added WINDOW so_far AS (PARTITION BY year, month ORDER BY source_file)
