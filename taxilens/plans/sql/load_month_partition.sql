-- Trip rows whose pickup month is the month named by the file that delivered them, with that year and month.
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM trips
WHERE source_file BETWEEN 'raw/2023-11.csv' AND 'raw/2024-04.csv'
  AND strftime(tpep_pickup_datetime, 'raw/%Y-%m.csv') = source_file
