-- Per delivered file: rows, distinct records, repeats in the file and records already sent in an earlier file.
WITH pf AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file, COUNT(*) AS n
  FROM trips GROUP BY ALL
), tagged AS (
  SELECT source_file, n,
         source_file > MIN(source_file) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee) AS resent
  FROM pf
)
SELECT source_file, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE resent) AS resent_records
FROM tagged GROUP BY 1
