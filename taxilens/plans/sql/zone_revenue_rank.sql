-- Pickup zone ids ranked by revenue within each pickup month; NULL revenue last.
WITH r AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         PULocationID AS pu_location_id, SUM(CAST(total_amount AS DECIMAL(18,2))) AS rev
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, month, pu_location_id, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM r
