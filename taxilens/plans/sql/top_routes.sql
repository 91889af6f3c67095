-- Ten busiest pickup/drop-off zone id pairs of every pickup month, ranked.
WITH routes AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, COUNT(*) AS trip_count
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
           ORDER BY trip_count DESC, pu_location_id ASC NULLS LAST, do_location_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM routes
)
SELECT year, month, rank, pu_location_id, do_location_id, trip_count FROM ranked WHERE rank <= 10
