-- Daily revenue with its month-to-date running total for every pickup date.
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS trip_count,
         COALESCE(SUM(CAST(total_amount AS DECIMAL(18,2))), 0) AS rev
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT trip_date, trip_count, CAST(rev AS DOUBLE) AS daily_revenue,
       CAST(SUM(rev) OVER (PARTITION BY year(trip_date), month(trip_date) ORDER BY trip_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS month_to_date_revenue
FROM d
