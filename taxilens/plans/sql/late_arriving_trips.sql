-- Rows whose pickup month differs from the month of their file, per file and pickup month.
SELECT source_file, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, COUNT(*) AS row_count
FROM trips
WHERE tpep_pickup_datetime IS NULL
   OR strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})', 1)
GROUP BY 1, 2, 3
