-- The published January 2024 trip partition: rows of the January file picked up in January.
SELECT *, 2024 AS year, 1 AS month
FROM trips
WHERE source_file = 'raw/2024-01.csv'
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
