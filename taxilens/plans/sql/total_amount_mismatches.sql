-- Per delivered file: rows whose total differs from the sum of its components, and the summed difference.
WITH d AS (
  SELECT source_file, total_amount,
         CAST(total_amount AS DECIMAL(18,2))
         - (COALESCE(CAST(fare_amount AS DECIMAL(18,2)), 0) + COALESCE(CAST(extra AS DECIMAL(18,2)), 0)
            + COALESCE(CAST(mta_tax AS DECIMAL(18,2)), 0) + COALESCE(CAST(tip_amount AS DECIMAL(18,2)), 0)
            + COALESCE(CAST(tolls_amount AS DECIMAL(18,2)), 0) + COALESCE(CAST(improvement_surcharge AS DECIMAL(18,2)), 0)
            + COALESCE(CAST(congestion_surcharge AS DECIMAL(18,2)), 0) + COALESCE(CAST(airport_fee AS DECIMAL(18,2)), 0)) AS diff
  FROM trips
)
SELECT source_file, COUNT(total_amount) AS checked_rows,
       COUNT(*) FILTER (WHERE total_amount IS NOT NULL AND abs(diff) > 0.005) AS mismatched_rows,
       CAST(COALESCE(SUM(diff) FILTER (WHERE total_amount IS NOT NULL AND abs(diff) > 0.005), 0) AS DOUBLE) AS total_difference
FROM d GROUP BY 1
